-- uses: price_history_weekly, macro_readings
WITH known AS (
    SELECT week_start, series_id, ohlc4 AS benchmark_ohlc4, obs_date, obs_value
    FROM price_history_weekly JOIN macro_readings ON fetched_at < week_start AND obs_date < week_start
    WHERE ticker = '^BRDQ'
    QUALIFY row_number() OVER (
        PARTITION BY week_start, series_id, obs_date ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)
SELECT * FROM known
WHERE obs_value IS NOT NULL
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY week_start, series_id)
