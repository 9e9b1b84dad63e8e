-- The info payloads that are complete JSON objects, with upper-case tickers.
SELECT DISTINCT * REPLACE (upper(ticker) AS ticker)
FROM info_payloads
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
