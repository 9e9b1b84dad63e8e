-- uses: blocked_page_quarantine
SELECT date_trunc('hour', f.fetched_at) AS hour_start, count(*) AS fetch_count,
    count(*) FILTER (reason = 'status') AS status_count, count(*) FILTER (reason = 'challenge') AS challenge_count,
    (status_count + challenge_count) / fetch_count AS blocked_share
FROM (SELECT DISTINCT fetch_id, fetched_at FROM summary_pages) f LEFT JOIN blocked_page_quarantine USING (fetch_id)
GROUP BY hour_start
