-- uses: price_history_weekly
SELECT week_start,
    max(ohlc4) FILTER (display_name = 'Broad 400 Index') AS broad_index,
    max(ohlc4) FILTER (display_name = 'Volatility Gauge') AS volatility,
    max(ohlc4) FILTER (display_name = '10Y Bond Yield') AS bond_yield,
    max(ohlc4) FILTER (display_name = 'Bullion') AS bullion,
    max(ohlc4) FILTER (display_name = 'Oil (Coastal Crude)') AS oil,
    max(ohlc4) FILTER (display_name = 'C.U. Currency Index') AS currency_index
FROM price_history_weekly JOIN series_catalog ON ticker = upper(source_code)
WHERE source_kind = 'market' AND display_name IN (
    'Broad 400 Index', 'Volatility Gauge', '10Y Bond Yield', 'Bullion', 'Oil (Coastal Crude)', 'C.U. Currency Index'
)
GROUP BY week_start
