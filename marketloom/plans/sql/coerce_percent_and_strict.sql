-- uses: parsed_cells, column_profile
SELECT ticker, variant_no, field_name,
    CASE WHEN has_percent THEN 'percent' WHEN number_count = non_null_count THEN 'number' ELSE 'text' END AS typed_as,
    CASE typed_as WHEN 'percent' THEN percent_value WHEN 'number' THEN plain_value END AS num_value,
    if(typed_as = 'text', cell, NULL) AS text_value
FROM parsed_cells JOIN column_profile USING (field_name)
