-- uses: current_snapshots as magic_input, magic_ranks
WITH members AS (
    SELECT snapshot_date, forward_return,
        10 * (row_number() OVER (PARTITION BY market ORDER BY total_rank, ticker) - 1)
            // count(*) OVER (PARTITION BY market) + 1 AS tenth
    FROM magic_ranks
    WHERE total_rank IS NOT NULL AND snapshot_date < (SELECT max(snapshot_date) FROM company_history)
)
SELECT snapshot_date, tenth::INT AS decile, count(*) AS member_count, count(forward_return) AS priced_count,
    avg(forward_return) AS mean_return, median(forward_return) AS median_return
FROM members
GROUP BY ALL
