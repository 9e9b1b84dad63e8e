-- uses: macro_observations_upsert
SELECT series_id, obs_date, obs_value, (DATE '2024-12-31' - obs_date)::INT AS age_days,
    (max(obs_date) OVER () - obs_date)::INT AS days_behind
FROM macro_observations_upsert
WHERE obs_value IS NOT NULL AND obs_date BETWEEN '2023-01-01' AND '2024-12-31'
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY series_id)
