-- uses: clean_flux_series
WITH lags AS (SELECT unnest(range(1, 181))::INT AS lag_minutes),
pairs AS (
    SELECT lag_minutes, a.flux_log AS x, b.flux_log AS y
    FROM (SELECT *, time + to_minutes(lag_minutes) AS later FROM clean_flux_series, lags) a
    JOIN clean_flux_series b ON b.time = a.later
)
SELECT lag_minutes, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM lags LEFT JOIN pairs USING (lag_minutes)
GROUP BY lag_minutes
