-- uses: current_snapshots
-- What each ticker would cost now at the medians of its own earlier multiples.
WITH multiples AS (
    SELECT ticker, snapshot_date, sound_price, unnest([1, 2, 3]) AS kind,
        unnest([
            if(isfinite(trailing_eps) AND trailing_eps > 0, sound_price / trailing_eps, NULL),
            if(isfinite(book_value) AND book_value > 0, sound_price / book_value, NULL),
            if(isfinite(p_fcf) AND p_fcf > 0, p_fcf, NULL)
        ]) AS multiple
    FROM current_snapshots
), estimates AS (
    SELECT *, sound_price / multiple * (
        SELECT median(multiple) FROM multiples earlier
        WHERE earlier.ticker = m.ticker AND earlier.kind = m.kind AND earlier.snapshot_date < m.snapshot_date
    ) AS estimate
    FROM multiples m
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM multiples own WHERE own.ticker = m.ticker)
)
SELECT ticker, snapshot_date, count(estimate)::INT AS estimate_count, avg(estimate) AS fair_value,
    max(sound_price) / avg(estimate) AS price_to_fair_value
FROM estimates
GROUP BY ticker, snapshot_date
