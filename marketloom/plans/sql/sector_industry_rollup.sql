SELECT CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END AS group_level,
    sector, industry, count(*) AS company_count,
    sum(market_cap) FILTER (isfinite(market_cap)) AS total_market_cap,
    median(roa) FILTER (isfinite(roa)) AS median_roa,
    median(p_fcf) FILTER (isfinite(p_fcf)) AS median_p_fcf,
    median(debt_eq) FILTER (isfinite(debt_eq)) AS median_debt_eq
FROM companies
GROUP BY ROLLUP (sector, industry)
