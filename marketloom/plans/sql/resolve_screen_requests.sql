WITH pieces AS (
    SELECT screen_id,
        string_split(regexp_extract(split_part(url, '#', 1), '(?s)\?(.*)', 1), '&') AS parts,
        unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM screen_requests
), escaped AS (
    SELECT *, regexp_replace(replace(replace(piece, '+', ' '), '%', '%25'), '%25([0-9A-Fa-f]{2})', '%\1', 'g') AS text
    FROM pieces
), parameters AS (
    SELECT screen_id, url_decode(split_part(text, '=', 1)) AS name,
        arg_min(url_decode(regexp_extract(text, '(?s)=(.*)', 1)), piece_no) AS value
    FROM escaped
    WHERE regexp_extract(text, '(?s)=(.*)', 1) <> ''
    GROUP BY ALL
), resolved AS (
    SELECT r.screen_id, row_limit,
        if(url <> '', f.value, nullif(filters, '')) AS filters,
        coalesce(if(url <> '', o.value, nullif(sort_order, '')), '-roa') AS sort_order
    FROM screen_requests r
    LEFT JOIN parameters f ON f.screen_id = r.screen_id AND f.name = 'f'
    LEFT JOIN parameters o ON o.screen_id = r.screen_id AND o.name = 'o'
)
SELECT screen_id, filters, sort_order, row_limit, filters IS NOT NULL AND coalesce(row_limit, 0) >= 0 AS is_valid,
    CASE WHEN filters IS NULL THEN 'no_filters' WHEN row_limit < 0 THEN 'negative_limit' END AS problem
FROM resolved
