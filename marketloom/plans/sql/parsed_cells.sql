-- The merged cells read in three ways: as they are, without trailing percent signs, and without any.
-- uses: merge_views
WITH patterns AS (
    SELECT *, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$' AS outer_space,
        '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number
    FROM merge_views
)
SELECT ticker, variant_no, field_name, cell,
    regexp_replace(cell, outer_space, '', 'g') AS trimmed,
    rtrim(trimmed, '%') AS stripped,
    regexp_replace(replace(cell, '%', ''), outer_space, '', 'g') AS cleared,
    if(regexp_full_match(trimmed, number), trimmed::DOUBLE, NULL) AS plain_value,
    if(regexp_full_match(stripped, number), stripped::DOUBLE, NULL) AS parsed_value,
    if(regexp_full_match(cleared, number), cleared::DOUBLE, NULL) AS percent_value
FROM patterns
