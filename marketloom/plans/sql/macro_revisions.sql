-- uses: macro_readings
WITH compared AS (
    SELECT *, obs_value <> lag(obs_value) OVER w AS is_revised, row_number() OVER w AS reading_no
    FROM macro_readings
    WHERE obs_value IS NOT NULL
    WINDOW w AS (PARTITION BY series_id, obs_date ORDER BY fetched_at, response_id)
)
SELECT series_id, obs_date, count(*) AS reading_count, count(*) FILTER (is_revised) AS revision_count,
    arg_min(obs_value, reading_no) AS first_reading, arg_max(obs_value, reading_no) AS latest_reading,
    max(fetched_at) FILTER (is_revised) AS last_revised_at
FROM compared
GROUP BY series_id, obs_date
HAVING revision_count > 0
