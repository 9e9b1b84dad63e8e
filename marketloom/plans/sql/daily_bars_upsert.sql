SELECT upper(b.ticker) AS ticker, bar_date, if(isnan(COLUMNS('_price$')), NULL, COLUMNS('_price$')), volume,
    if(isnan(average), NULL, average) AS ohlc4, fetched_at
FROM (SELECT *, (open_price + high_price + low_price + close_price) / 4 AS average FROM price_bars) b
WHERE bar_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upper(b.ticker), bar_date ORDER BY fetched_at DESC, bar_id DESC) = 1
