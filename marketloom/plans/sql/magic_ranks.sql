-- The magic formula for the rows of magic_input, each value of its column market being ranked apart.
WITH quotients AS (
    SELECT *,
        ebit / (enterprise_value + 0.0::DOUBLE) AS raw_yield,
        ebit / (working_capital + net_tangible_assets + 0.0::DOUBLE) AS raw_return
    FROM magic_input
    WHERE ticker IS NOT NULL AND sector_key IS NOT NULL
        AND NOT isnan(enterprise_value) AND NOT isnan(ebit)
        AND NOT isnan(working_capital) AND NOT isnan(net_tangible_assets)
), ratios AS (
    SELECT *, nullif(raw_yield, 'NaN') AS earnings_yield, nullif(raw_return, 'NaN') AS return_on_capital
    FROM quotients
), ranks AS (
    SELECT *,
        if(earnings_yield IS NULL, NULL, (rank() OVER y + count(*) OVER y) / 2) AS earnings_yield_rank,
        if(return_on_capital IS NULL, NULL, (rank() OVER r + count(*) OVER r) / 2) AS return_on_capital_rank,
        if(earnings_yield IS NULL OR return_on_capital IS NULL, NULL,
            (rank() OVER sy + count(*) OVER sy + rank() OVER sr + count(*) OVER sr) / 2) AS total_sector_rank
    FROM ratios
    WINDOW y AS (PARTITION BY market ORDER BY earnings_yield DESC NULLS LAST),
        r AS (PARTITION BY market ORDER BY return_on_capital DESC NULLS LAST),
        sy AS (PARTITION BY market, sector_key ORDER BY earnings_yield DESC NULLS LAST),
        sr AS (PARTITION BY market, sector_key ORDER BY return_on_capital DESC NULLS LAST)
)
SELECT *, earnings_yield_rank + return_on_capital_rank AS total_rank FROM ranks
