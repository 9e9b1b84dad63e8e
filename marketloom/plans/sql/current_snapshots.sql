-- The newest row of each ticker and snapshot date, each date being a market, with the return to the next date.
WITH newest AS (
    SELECT * REPLACE (upper(h.ticker) AS ticker) FROM company_history h
    QUALIFY row_number() OVER (
        PARTITION BY upper(h.ticker), snapshot_date ORDER BY fetched_at DESC, snapshot_id DESC
    ) = 1
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS market,
        if(isfinite(current_price) AND current_price > 0, current_price, NULL) AS sound_price
    FROM newest
)
SELECT a.*, b.sound_price / a.sound_price - 1 AS forward_return
FROM numbered a LEFT JOIN numbered b ON a.ticker = b.ticker AND b.market = a.market + 1
