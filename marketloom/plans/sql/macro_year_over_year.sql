-- uses: macro_observations_upsert
WITH valued AS (
    SELECT *, lag(obs_value) OVER (PARTITION BY series_id ORDER BY obs_date) AS previous
    FROM macro_observations_upsert
    WHERE obs_value IS NOT NULL
)
SELECT v.series_id, v.obs_date, v.obs_value, (v.obs_value - v.previous) / nullif(abs(v.previous), 0) AS period_change,
    base.obs_date AS base_date, (v.obs_value - base.obs_value) / nullif(abs(base.obs_value), 0) AS year_change
FROM valued v ASOF LEFT JOIN valued base ON v.series_id = base.series_id AND v.obs_date - 365 >= base.obs_date
