-- uses: statement_items_upsert
SELECT ticker, period_end,
    max(amount) FILTER (item_key = 'total_revenue') AS total_revenue,
    max(amount) FILTER (item_key = 'cost_of_revenue') AS cost_of_revenue,
    max(amount) FILTER (item_key = 'gross_profit') AS gross_profit,
    max(amount) FILTER (item_key = 'ebit') AS ebit,
    max(amount) FILTER (item_key = 'ebitda') AS ebitda,
    max(amount) FILTER (item_key = 'tax_provision') AS tax_provision,
    max(amount) FILTER (item_key = 'net_income') AS net_income
FROM statement_items_upsert
WHERE statement_kind = 'income'
GROUP BY ticker, period_end
