WITH long AS (
    SELECT company_id, ticker, sector_key, industry,
        unnest(['roa', 'roe', 'p_fcf', 'debt_eq']) AS factor, unnest([roa, roe, p_fcf, debt_eq]) AS raw
    FROM companies
), signed AS (
    SELECT *, if(isnan(raw), NULL, raw) AS factor_value,
        if(factor IN ('roa', 'roe'), -factor_value, factor_value) AS x
    FROM long
)
SELECT company_id, factor, ticker, factor_value,
    if(x IS NULL, NULL, (rank() OVER m + count(*) OVER m) / 2) AS market_rank,
    if(x IS NULL OR sector_key IS NULL, NULL, (rank() OVER s + count(*) OVER s) / 2) AS sector_rank,
    if(x IS NULL OR industry IS NULL, NULL, (rank() OVER i + count(*) OVER i) / 2) AS industry_rank
FROM signed
WINDOW m AS (PARTITION BY factor ORDER BY x NULLS LAST),
    s AS (PARTITION BY factor, sector_key ORDER BY x NULLS LAST),
    i AS (PARTITION BY factor, industry ORDER BY x NULLS LAST)
