-- uses: keyed_lines
WITH readings AS (
    SELECT * FROM keyed_lines
    QUALIFY row_number() OVER (
        PARTITION BY ticker, statement_kind, period_end, item_key, fetched_at ORDER BY line_id DESC
    ) = 1
)
SELECT ticker, statement_kind, period_end, item_key, fetched_at AS restated_at,
    lag(amount) OVER (PARTITION BY ticker, statement_kind, period_end, item_key ORDER BY fetched_at) AS old_amount,
    amount AS new_amount
FROM readings
WHERE amount IS NOT NULL
QUALIFY old_amount <> new_amount
