-- uses: screenable_companies
SELECT row_number() OVER (ORDER BY roa DESC, ticker NULLS LAST, company_id) AS row_position,
    company_id, ticker, sector, industry, country, market_cap, roa, debt_eq, p_fcf, insider_trans
FROM screenable_companies
WHERE market_cap > 50e6 AND debt_eq < 1 AND roa > 0
