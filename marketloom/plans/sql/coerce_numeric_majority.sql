-- uses: parsed_cells, column_profile
SELECT ticker, variant_no, field_name, parsed_count >= non_null_count / 2 AS is_numeric,
    if(is_numeric, parsed_value, NULL) AS num_value, if(is_numeric, NULL, cell) AS text_value
FROM parsed_cells JOIN column_profile USING (field_name)
