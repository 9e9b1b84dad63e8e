-- uses: macro_observations_upsert
SELECT series_id, count(*) OVER w AS observation_count, obs_date AS latest_date, obs_value AS latest_value,
    lag(obs_date) OVER w AS previous_date, lag(obs_value) OVER w AS previous_value
FROM macro_observations_upsert
WHERE obs_value IS NOT NULL
WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
QUALIFY lead(obs_date) OVER w IS NULL
