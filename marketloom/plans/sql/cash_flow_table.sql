-- uses: statement_items_upsert
SELECT ticker, period_end,
    max(amount) FILTER (item_key = 'operating_cash_flow') AS operating_cash_flow,
    max(amount) FILTER (item_key = 'capital_expenditure') AS capital_expenditure,
    max(amount) FILTER (item_key = 'free_cash_flow') AS free_cash_flow,
    max(amount) FILTER (item_key = 'investing_cash_flow') AS investing_cash_flow,
    max(amount) FILTER (item_key = 'financing_cash_flow') AS financing_cash_flow,
    max(amount) FILTER (item_key = 'cash_dividends_paid') AS cash_dividends_paid,
    max(amount) FILTER (item_key = 'net_income') AS net_income
FROM statement_items_upsert
WHERE statement_kind = 'cash_flow'
GROUP BY ticker, period_end
