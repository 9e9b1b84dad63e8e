-- The Graham number and Lynch value of the rows of price_input, and the price as a multiple of each.
SELECT *,
    nullif(22.5 * trailing_eps * book_value, 'NaN') AS graham_square,
    sqrt(if(graham_square >= 0, abs(graham_square), NULL)) AS graham_number,
    nullif(current_price / graham_number, 'NaN') AS current_price_graham_comparison,
    nullif(trailing_eps * (earnings_growth + 1), 'NaN') AS peter_lynch_value,
    nullif(current_price / (peter_lynch_value + 0.0::DOUBLE), 'NaN') AS current_price_lynch_comparison
FROM price_input
