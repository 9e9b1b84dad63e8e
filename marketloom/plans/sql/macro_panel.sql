-- uses: macro_observations_upsert
SELECT obs_date,
    max(obs_value) FILTER (display_name = 'Broad Money Stock') AS money_stock,
    max(obs_value) FILTER (display_name = 'Household Mood Index') AS household_mood,
    max(obs_value) FILTER (display_name = 'Factory Output Index') AS factory_output
FROM macro_observations_upsert JOIN series_catalog ON series_id = source_code
WHERE source_kind = 'macro' AND obs_date BETWEEN '2023-01-01' AND '2024-12-31'
    AND display_name IN ('Broad Money Stock', 'Household Mood Index', 'Factory Output Index')
GROUP BY obs_date
