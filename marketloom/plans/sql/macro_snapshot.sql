-- uses: macro_observations_upsert
WITH requests AS (
    SELECT request_id, requested_at::DATE AS as_of,
        coalesce(look_back_years, 2) AS look_back_years, coalesce(latest_only, false) AS latest_only,
        if(len(series_list) > 0, series_list, (
            SELECT list({'display_name': display_name, 'series_id': source_code})
            FROM series_catalog WHERE is_default AND source_kind = 'macro'
        )) AS entries
    FROM macro_requests
), listed AS (
    SELECT * EXCLUDE (entries), unnest(entries, recursive := true), generate_subscripts(entries, 1) AS entry_no
    FROM requests
), wanted AS (
    SELECT * FROM listed
    WHERE display_name IS NOT NULL
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY request_id, display_name)
), found AS (
    SELECT w.*, obs_date, obs_value, max(obs_date) OVER (PARTITION BY request_id) AS last_date
    FROM wanted w LEFT JOIN macro_observations_upsert o
        ON w.series_id = o.series_id AND as_of - obs_date BETWEEN 0 AND 365 * look_back_years::BIGINT
)
SELECT request_id, display_name, series_id, look_back_years, latest_only,
    coalesce(
        list({'obs_date': obs_date, 'obs_value': obs_value} ORDER BY obs_date)
            FILTER (obs_value IS NOT NULL AND (NOT latest_only OR obs_date = last_date)),
        []
    ) AS observations
FROM found
GROUP BY ALL
