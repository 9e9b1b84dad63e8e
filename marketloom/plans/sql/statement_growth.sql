-- uses: statement_items_upsert
WITH compared AS (
    SELECT *, lag(period_end) OVER w AS previous_period, lag(amount) OVER w AS previous
    FROM statement_items_upsert
    WHERE isfinite(amount)
    WINDOW w AS (PARTITION BY ticker, statement_kind, item_key ORDER BY period_end)
), runs AS (
    SELECT *,
        sum(if(amount > previous, 0, 1)) OVER (PARTITION BY ticker, statement_kind, item_key ORDER BY period_end) AS run
    FROM compared
)
SELECT ticker, statement_kind, item_key, period_end, amount, previous_period,
    (amount - previous) / nullif(abs(previous), 0) AS growth,
    (row_number() OVER (PARTITION BY ticker, statement_kind, item_key, run ORDER BY period_end) - 1)::INT
        AS rising_periods
FROM runs
