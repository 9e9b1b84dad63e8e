-- uses: daily_bars_upsert
SELECT * EXCLUDE (ohlc4, fetched_at) FROM daily_bars_upsert WHERE bar_date BETWEEN '2022-12-31' AND '2024-12-31'
