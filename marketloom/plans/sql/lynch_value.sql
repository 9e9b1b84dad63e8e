-- uses: whole_market as price_input, price_comparisons
SELECT company_id, ticker, current_price, earnings_growth AS growth_rate,
    peter_lynch_value, current_price_lynch_comparison
FROM price_comparisons
WHERE NOT isnan(trailing_eps) AND NOT isnan(earnings_growth) AND NOT isnan(current_price)
