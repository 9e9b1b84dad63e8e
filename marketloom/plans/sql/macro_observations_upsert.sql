-- uses: macro_readings
SELECT series_id, obs_date, obs_value, fetched_at
FROM macro_readings
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at DESC, response_id DESC) = 1
