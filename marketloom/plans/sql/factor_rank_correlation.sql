-- uses: current_snapshots
WITH pairs AS (
    SELECT snapshot_date, forward_return,
        unnest(['roa', 'roe', 'p_fcf', 'debt_eq', 'eps_past_5y', 'insider_trans']) AS factor,
        unnest([roa, roe, p_fcf, debt_eq, eps_past_5y, insider_trans]) AS value
    FROM current_snapshots
), ranks AS (
    SELECT snapshot_date, factor,
        (rank() OVER a + count(*) OVER a) / 2 AS x, (rank() OVER b + count(*) OVER b) / 2 AS y
    FROM pairs
    WHERE forward_return IS NOT NULL AND NOT isnan(value)
    WINDOW a AS (PARTITION BY snapshot_date, factor ORDER BY value),
        b AS (PARTITION BY snapshot_date, factor ORDER BY forward_return)
)
SELECT snapshot_date, factor, count(*) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rank_correlation
FROM ranks
GROUP BY snapshot_date, factor
