-- uses: statement_items_upsert
SELECT ticker, statement_kind, item_key, period_end, amount
FROM statement_items_upsert
QUALIFY period_end = max(period_end) OVER (PARTITION BY ticker, statement_kind)
