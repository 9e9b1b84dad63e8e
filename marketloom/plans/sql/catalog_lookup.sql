-- uses: macro_observations_upsert, daily_bars_upsert
SELECT display_name, obs_date, source_kind, source_code, is_default, obs_value
FROM series_catalog JOIN macro_observations_upsert ON source_kind = 'macro' AND series_id = source_code
UNION ALL
SELECT display_name, bar_date, source_kind, source_code, is_default, ohlc4
FROM series_catalog JOIN daily_bars_upsert ON source_kind = 'market' AND ticker = upper(source_code)
