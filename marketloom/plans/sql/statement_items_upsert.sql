-- uses: keyed_lines
SELECT ticker, statement_kind, period_end, item_key, amount, fetched_at
FROM keyed_lines
QUALIFY row_number() OVER (
    PARTITION BY ticker, statement_kind, period_end, item_key ORDER BY fetched_at DESC, line_id DESC
) = 1
