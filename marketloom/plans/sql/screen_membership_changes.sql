-- uses: current_snapshots
WITH figures AS (
    SELECT ticker, market, country,
        if(isnan(COLUMNS(* EXCLUDE (ticker, market, country))), NULL, COLUMNS(* EXCLUDE (ticker, market, country)))
    FROM (SELECT ticker, market, country, market_cap, debt_eq, eps_past_5y, roa FROM current_snapshots)
), tested AS (
    SELECT ticker, market, unnest(['mega_cap', 'broad']) AS preset,
        unnest([
            (market_cap >= 200e9 AND debt_eq < 0.7 AND eps_past_5y > 0 AND roa > 0 AND country = 'USA') IS TRUE,
            (market_cap > 50e6 AND debt_eq < 1 AND roa > 0) IS TRUE
        ]) AS is_member
    FROM figures
), compared AS (
    SELECT * FROM tested
    FULL JOIN (SELECT ticker, market + 1 AS market, preset, is_member AS was_member FROM tested)
        USING (ticker, market, preset)
)
SELECT preset, snapshot_date, ticker, if(is_member, 'entered', 'left') AS movement,
    is_member IS NOT NULL AND was_member IS NOT NULL AS listed_both
FROM compared JOIN (SELECT DISTINCT market, snapshot_date FROM current_snapshots) USING (market)
WHERE market > 1 AND (is_member IS TRUE) <> (was_member IS TRUE)
