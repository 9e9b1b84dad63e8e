-- The bars of daily_input by Monday weeks.
WITH weeks AS (
    SELECT ticker, date_trunc('week', bar_date)::DATE AS week_start,
        arg_min(open_price, bar_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
        arg_max(close_price, bar_date) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS bar_count
    FROM daily_input
    GROUP BY ALL
)
SELECT *, nullif((open_price + high_price + low_price + close_price) / 4, 'NaN') AS ohlc4 FROM weeks
