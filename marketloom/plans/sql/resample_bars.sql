-- uses: daily_bars_upsert
WITH placed AS (
    SELECT *, unnest(['1mo', '3mo']) AS bar_interval,
        unnest([date_trunc('month', bar_date), date_trunc('quarter', bar_date)])::DATE AS period_start
    FROM daily_bars_upsert
)
SELECT ticker, bar_interval, period_start,
    arg_min(open_price, bar_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, bar_date) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM placed
GROUP BY ALL
