-- uses: parsed_cells
SELECT field_name, count(*) AS row_count, count(cell) AS non_null_count, count(plain_value) AS number_count,
    count(parsed_value) AS parsed_count, coalesce(bool_or(ends_with(trimmed, '%')), false) AS has_percent
FROM parsed_cells
GROUP BY field_name
