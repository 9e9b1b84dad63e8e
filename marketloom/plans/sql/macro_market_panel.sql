-- uses: catalog_lookup, daily_bars_upsert
WITH placed AS (
    SELECT c.*, b.open_price, b.high_price, b.low_price, b.close_price,
        unnest(['1d', '1wk', '1mo', '3mo']) AS bar_interval,
        date_trunc(unnest(['day', 'week', 'month', 'quarter']), obs_date)::DATE AS period_start
    FROM catalog_lookup c
    LEFT JOIN daily_bars_upsert b ON b.ticker = upper(c.source_code) AND b.bar_date = c.obs_date
    WHERE obs_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), periods AS (
    SELECT bar_interval, period_start, display_name, count(*) AS readings, arg_max(obs_value, obs_date) AS last_value,
        (arg_min(open_price, obs_date) + max(high_price) + min(low_price) + arg_max(close_price, obs_date)) / 4 AS mean
    FROM placed
    GROUP BY ALL
)
SELECT bar_interval, period_start, display_name, source_kind, coalesce(readings, 0) AS reading_count,
    CASE WHEN source_kind = 'macro' THEN last_value WHEN NOT isnan(mean) THEN mean END AS period_value
FROM (SELECT DISTINCT bar_interval, period_start FROM placed)
CROSS JOIN series_catalog
LEFT JOIN periods USING (bar_interval, period_start, display_name)
WHERE source_kind IN ('macro', 'market')
