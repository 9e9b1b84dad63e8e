-- uses: whole_market as magic_input, magic_ranks
SELECT row_number() OVER (ORDER BY total_rank NULLS LAST, ticker, company_id) AS row_position,
    company_id, ticker, company_name, sector_key, earnings_yield, return_on_capital, total_rank, total_sector_rank
FROM magic_ranks
QUALIFY row_position <= 30
