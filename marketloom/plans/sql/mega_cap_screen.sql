-- uses: screenable_companies
SELECT row_number() OVER (ORDER BY roa DESC, ticker NULLS LAST, company_id) AS row_position,
    company_id, ticker, company_name, sector, industry, market_cap, roa, debt_eq, eps_past_5y
FROM screenable_companies
WHERE market_cap >= 200e9 AND debt_eq < 0.7 AND eps_past_5y > 0 AND roa > 0 AND country = 'USA'
QUALIFY row_position <= 50
