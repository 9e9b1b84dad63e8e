-- uses: parsed_cells
WITH listings AS (
    SELECT ticker, variant_no,
        max(cell) FILTER (field_name = 'sector' AND cell <> '') AS sector,
        max(cell) FILTER (field_name = 'industry' AND cell <> '') AS industry,
        max(parsed_value) FILTER (field_name = 'roa') AS roa,
        max(parsed_value) FILTER (field_name = 'p/fcf') AS p_fcf
    FROM parsed_cells
    GROUP BY ticker, variant_no
), ranks AS (
    SELECT *,
        if(roa IS NULL, NULL, (rank() OVER a + count(*) OVER a) / 2) AS rank_roa,
        if(p_fcf IS NULL, NULL, (rank() OVER b + count(*) OVER b) / 2) AS rank_p_fcf,
        if(roa IS NULL OR industry IS NULL, NULL, (rank() OVER c + count(*) OVER c) / 2) AS industry_rank_roa,
        if(p_fcf IS NULL OR industry IS NULL, NULL, (rank() OVER d + count(*) OVER d) / 2) AS industry_rank_p_fcf
    FROM listings
    WHERE sector IS NULL OR sector NOT IN ('Financial', 'Utilities')
    WINDOW a AS (ORDER BY roa DESC NULLS LAST), b AS (ORDER BY p_fcf NULLS LAST),
        c AS (PARTITION BY industry ORDER BY roa DESC NULLS LAST),
        d AS (PARTITION BY industry ORDER BY p_fcf NULLS LAST)
), scores AS (
    SELECT *, coalesce(rank_roa, 0) + coalesce(rank_p_fcf, 0) AS score,
        coalesce(industry_rank_roa, 0) + coalesce(industry_rank_p_fcf, 0) AS industry_score
    FROM ranks
)
SELECT row_number() OVER (ORDER BY industry_score, score, ticker, variant_no) AS row_position, * FROM scores
