SELECT DISTINCT fetch_id, upper(p.ticker) AS ticker, fetched_at, if(http_status = 200, 'challenge', 'status') AS reason,
    'https://summary.example/stock/' || upper(p.ticker) || '/summary -> '
        || if(http_status = 200, 'Cloudflare challenge', coalesce(http_status::VARCHAR, 'null')) AS detail
FROM summary_pages p
WHERE http_status IS DISTINCT FROM 200
    OR contains(body, 'Just a moment...') OR contains(body, 'cf-browser-verification')
