-- uses: whole_market as magic_input, magic_ranks
SELECT company_id, ticker, sector_key, earnings_yield, return_on_capital,
    earnings_yield_rank, return_on_capital_rank, total_rank, total_sector_rank
FROM magic_ranks
