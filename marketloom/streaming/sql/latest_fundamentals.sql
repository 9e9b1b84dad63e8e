-- Each ticker's newest row of its latest snapshot, all as one market.
SELECT * REPLACE (upper(h.ticker) AS ticker), 1 AS market
FROM company_history h
QUALIFY row_number() OVER (
    PARTITION BY upper(h.ticker) ORDER BY snapshot_date DESC, fetched_at DESC, snapshot_id DESC
) = 1
