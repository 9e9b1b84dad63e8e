-- uses: whole_market as price_input, price_comparisons
SELECT company_id, ticker, current_price, graham_number, current_price_graham_comparison
FROM price_comparisons
WHERE NOT isnan(trailing_eps) AND NOT isnan(book_value) AND NOT isnan(current_price)
