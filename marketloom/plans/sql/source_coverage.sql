-- uses: readable_payloads, blocked_page_quarantine
WITH sightings AS (
    SELECT ticker, 1 AS listing FROM companies
    UNION ALL BY NAME SELECT ticker FROM summary_pages
    UNION ALL BY NAME SELECT ticker FROM info_payloads
    UNION ALL BY NAME
        SELECT ticker, fetched_at AS summary FROM summary_pages ANTI JOIN blocked_page_quarantine USING (fetch_id)
    UNION ALL BY NAME SELECT ticker, fetched_at AS info FROM readable_payloads
    UNION ALL BY NAME SELECT ticker, fetched_at AS statements FROM statement_lines
    UNION ALL BY NAME SELECT ticker, fetched_at AS prices FROM price_bars
)
SELECT upper(s.ticker) AS ticker, count(listing) AS listing_count,
    max(summary) AS summary_at, max(info) AS info_at, max(statements) AS statements_at, max(prices) AS prices_at,
    list_count([summary_at, info_at, statements_at, prices_at])::INT AS source_count
FROM sightings s
WHERE s.ticker IS NOT NULL
GROUP BY upper(s.ticker)
