-- The companies with lower-case tickers and null for NaN.
SELECT company_id, lower(ticker) AS ticker, company_name, sector, sector_key, industry, country,
    if(
        isnan(COLUMNS(* EXCLUDE (company_id, ticker, company_name, sector, sector_key, industry, country))),
        NULL,
        COLUMNS(* EXCLUDE (company_id, ticker, company_name, sector, sector_key, industry, country))
    )
FROM companies
