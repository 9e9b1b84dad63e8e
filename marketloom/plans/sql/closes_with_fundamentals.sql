-- Each close, as current_price, with the fundamentals known before its day.
-- uses: daily_bars_upsert
SELECT b.ticker, bar_date, snapshot_date, close_price AS current_price, trailing_eps, book_value, earnings_growth
FROM daily_bars_upsert b JOIN company_history h ON b.ticker = upper(h.ticker) AND h.fetched_at < bar_date
WHERE close_price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY b.ticker, bar_date ORDER BY snapshot_date DESC, h.fetched_at DESC, snapshot_id DESC
) = 1
