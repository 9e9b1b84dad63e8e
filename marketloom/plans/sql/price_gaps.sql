-- uses: daily_bars_upsert
WITH priced AS (
    SELECT ticker, bar_date FROM daily_bars_upsert WHERE close_price IS NOT NULL
), calendar AS (
    SELECT bar_date, row_number() OVER (ORDER BY bar_date) AS day_no FROM priced WHERE ticker = '^BRDQ'
), spans AS (
    SELECT ticker, min(bar_date) AS first_date, max(bar_date) AS last_date FROM priced GROUP BY ticker
), missing AS (
    SELECT ticker, bar_date, day_no - row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS run
    FROM spans JOIN calendar ON bar_date > first_date AND bar_date < last_date
    ANTI JOIN priced USING (ticker, bar_date)
)
SELECT ticker, min(bar_date) AS gap_start, max(bar_date) AS gap_end, count(*) AS missing_days
FROM missing
GROUP BY ticker, run
