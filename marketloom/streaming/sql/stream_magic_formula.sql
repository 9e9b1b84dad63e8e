-- uses: latest_fundamentals as magic_input, magic_ranks
SELECT ticker, snapshot_date, sector_key, earnings_yield, return_on_capital, total_rank, total_sector_rank
FROM magic_ranks
