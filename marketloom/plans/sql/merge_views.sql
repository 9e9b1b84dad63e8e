WITH exported AS (
    SELECT DISTINCT row_id, list_position([111, 121, 161, 131], view_code) AS view_no, cells
    FROM view_rows
    WHERE view_code IN (111, 121, 161, 131)
), flat AS (
    SELECT row_id, view_no, unnest(cells) AS c, generate_subscripts(cells, 1) AS column_no FROM exported
), fields AS (
    SELECT row_id, view_no, replace(lower(c.header), ' ', '_') AS field_name, c.cell
    FROM flat
    WHERE c.header <> ''
    QUALIFY row_number() OVER (PARTITION BY row_id, field_name ORDER BY column_no) = 1
), listed AS (
    SELECT row_id, view_no, lower(cell) AS ticker FROM fields WHERE field_name = 'ticker' AND cell <> ''
), owners AS (
    SELECT field_name, min(view_no) AS view_no
    FROM fields SEMI JOIN listed USING (row_id)
    WHERE field_name <> 'ticker'
    GROUP BY field_name
), variants AS (
    SELECT ticker, [a.row_id, b.row_id, c.row_id, d.row_id] AS row_ids,
        row_number() OVER (PARTITION BY ticker ORDER BY a.row_id, b.row_id, c.row_id, d.row_id) AS variant_no
    FROM (FROM listed WHERE view_no = 1) a
    FULL JOIN (FROM listed WHERE view_no = 2) b USING (ticker)
    FULL JOIN (FROM listed WHERE view_no = 3) c USING (ticker)
    FULL JOIN (FROM listed WHERE view_no = 4) d USING (ticker)
), wanted AS (
    SELECT ticker, variant_no, field_name, row_ids[view_no] AS row_id FROM variants, owners
)
SELECT ticker, variant_no, field_name, cell FROM wanted LEFT JOIN fields USING (row_id, field_name)
