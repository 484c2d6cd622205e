-- uses: minute_grid
WITH numbered AS (
    SELECT *, count(flux) OVER (ORDER BY time) AS n_before, count(flux) OVER () AS n_all
    FROM minute_grid
)
SELECT min(time) AS start_time, max(time) AS end_time, count(*) AS n_minutes,
    CASE WHEN n_before = 0 THEN 'leading' WHEN n_before = n_all THEN 'trailing' ELSE 'inner'
    END AS kind,
    least(count(*), 5 * (n_before > 0)::INT + 5 * (n_before < n_all)::INT) AS n_filled
FROM numbered
WHERE flux IS NULL
GROUP BY n_before, n_all
