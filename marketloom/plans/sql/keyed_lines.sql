-- The statement lines that have a period and a label, with the label snake-cased.
WITH spaced AS (
    SELECT *, regexp_replace(line_item, '([A-Z][a-z])', chr(1) || '\1', 'g') AS marked
    FROM statement_lines
    WHERE period_end IS NOT NULL AND line_item <> ''
)
SELECT line_id, ticker, statement_kind, period_end, if(isnan(amount), NULL, amount) AS amount, fetched_at,
    marked.regexp_replace('([\pL\pN_]) \x01', '\1_', 'g')
        .regexp_replace('(^|_)\x01', '\1', 'g')
        .regexp_replace('[^A-Za-z0-9]', '_', 'g')
        .lower() AS item_key
FROM spaced
