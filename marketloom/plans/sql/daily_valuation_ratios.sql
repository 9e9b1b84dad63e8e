-- uses: closes_with_fundamentals as price_input, price_comparisons
SELECT ticker, bar_date, snapshot_date, current_price AS close_price,
    current_price_graham_comparison AS graham_ratio, current_price_lynch_comparison AS lynch_ratio
FROM price_comparisons
