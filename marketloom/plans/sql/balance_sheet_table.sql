-- uses: statement_items_upsert
SELECT ticker, period_end,
    max(amount) FILTER (item_key = 'total_assets') AS total_assets,
    max(amount) FILTER (item_key = 'total_liabilities') AS total_liabilities,
    max(amount) FILTER (item_key = 'stockholders_equity') AS stockholders_equity,
    max(amount) FILTER (item_key = 'current_assets') AS current_assets,
    max(amount) FILTER (item_key = 'working_capital') AS working_capital,
    max(amount) FILTER (item_key = 'net_tangible_assets') AS net_tangible_assets,
    max(amount) FILTER (item_key = 'total_debt') AS total_debt,
    max(amount) FILTER (item_key = 'net_ppe') AS net_ppe
FROM statement_items_upsert
WHERE statement_kind = 'balance_sheet'
GROUP BY ticker, period_end
