WITH points AS (
    SELECT company_id, industry,
        (rank() OVER a + count(*) OVER a) / 2 AS x,
        (rank() OVER b + count(*) OVER b) / 2 AS y,
        (rank() OVER c + count(*) OVER c) / 2 AS z
    FROM companies
    WHERE isfinite(market_cap) AND isfinite(roa) AND isfinite(debt_eq)
    WINDOW a AS (PARTITION BY industry ORDER BY market_cap),
        b AS (PARTITION BY industry ORDER BY roa),
        c AS (PARTITION BY industry ORDER BY debt_eq)
), pairs AS (
    SELECT p.company_id, q.company_id AS peer_company_id,
        pow(p.x - q.x, 2) + pow(p.y - q.y, 2) + pow(p.z - q.z, 2) AS rank_distance
    FROM points p JOIN points q ON p.industry = q.industry AND p.company_id <> q.company_id
)
SELECT company_id,
    (row_number() OVER (PARTITION BY company_id ORDER BY rank_distance, peer_company_id))::INT AS peer_no,
    peer_company_id, rank_distance
FROM pairs
QUALIFY peer_no <= 5
