-- uses: daily_bars_upsert
WITH moves AS (
    SELECT *, ln(close_price / lag(close_price) OVER w) AS log_return, max(close_price) OVER w AS peak
    FROM daily_bars_upsert
    WHERE isfinite(close_price) AND close_price > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
)
SELECT ticker, count(*) AS close_count, min(bar_date) AS first_date, max(bar_date) AS last_date,
    arg_max(close_price, bar_date) / arg_min(close_price, bar_date) - 1 AS total_return,
    stddev_samp(log_return) * sqrt(252) AS volatility, max(1 - close_price / peak) AS max_drawdown
FROM moves
GROUP BY ticker
