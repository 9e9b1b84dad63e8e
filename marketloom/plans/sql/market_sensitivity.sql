-- uses: price_history_weekly
WITH closes AS (
    SELECT ticker, week_start, close_price FROM price_history_weekly WHERE isfinite(close_price) AND close_price > 0
), moves AS (
    SELECT a.ticker, a.week_start, a.close_price / b.close_price - 1 AS change
    FROM closes a JOIN closes b ON a.ticker = b.ticker AND a.week_start = b.week_start + 7
)
SELECT own.ticker, display_name, count(*) AS week_count,
    if(min(m.change) < max(m.change), regr_slope(own.change, m.change), NULL) AS beta,
    if(min(m.change) < max(m.change) AND min(own.change) < max(own.change), corr(own.change, m.change), NULL)
        AS correlation
FROM series_catalog JOIN moves m ON m.ticker = upper(source_code) JOIN moves own USING (week_start)
WHERE source_kind = 'market' AND is_default
GROUP BY own.ticker, display_name
HAVING week_count >= 26
