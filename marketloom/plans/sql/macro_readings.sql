-- The last entry for each real date of each readable payload.
WITH readable AS (
    SELECT DISTINCT * FROM macro_payloads
    WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.observations') = 'ARRAY' END
), entries AS (
    SELECT series_id, fetched_at, response_id,
        unnest(json_extract(body, '$.observations[*]')) AS entry,
        generate_subscripts(json_extract(body, '$.observations[*]'), 1) AS entry_no
    FROM readable
), texts AS (
    SELECT *, entry ->> '$.date' AS day,
        regexp_replace(entry ->> '$.value', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text
    FROM entries
)
SELECT series_id, fetched_at, response_id, try_cast(day AS DATE) AS obs_date,
    if(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), text::DOUBLE, NULL) AS obs_value
FROM texts
WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND obs_date >= '0001-01-01'
QUALIFY row_number() OVER (PARTITION BY response_id, obs_date ORDER BY entry_no DESC) = 1
