-- uses: daily_bars_upsert
WITH closes AS (
    SELECT ticker, bar_date, close_price FROM daily_bars_upsert WHERE isfinite(close_price) AND close_price > 0
), trailing_figures AS (
    SELECT *,
        CASE WHEN row_number() OVER days >= 50 THEN avg(close_price) OVER (days ROWS 49 PRECEDING) END AS mean_50,
        CASE WHEN row_number() OVER days >= 200 THEN avg(close_price) OVER (days ROWS 199 PRECEDING) END AS mean_200,
        max(close_price) OVER (days RANGE INTERVAL 364 DAYS PRECEDING) AS high_52w,
        min(close_price) OVER (days RANGE INTERVAL 364 DAYS PRECEDING) AS low_52w
    FROM closes
    WINDOW days AS (PARTITION BY ticker ORDER BY bar_date)
)
SELECT t.*, base.bar_date AS base_date, t.close_price / base.close_price - 1 AS change_52w
FROM trailing_figures t
ASOF LEFT JOIN closes base ON t.ticker = base.ticker AND t.bar_date - 364 >= base.bar_date
