-- uses: current_snapshots as magic_input, magic_ranks
SELECT ticker, snapshot_date, total_rank, total_sector_rank, lag(snapshot_date) OVER w AS previous_date,
    lag(total_rank) OVER w AS previous_total_rank, total_rank - previous_total_rank AS rank_change
FROM magic_ranks
WINDOW w AS (PARTITION BY ticker ORDER BY snapshot_date)
