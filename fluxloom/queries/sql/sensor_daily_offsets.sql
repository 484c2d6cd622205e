-- uses: minute_means
WITH logs AS (SELECT sensor_id, time, log10(flux) AS x FROM minute_means WHERE flux > 1e-10),
residuals AS (
    SELECT a.sensor_id, a.time, a.x - avg(b.x) AS residual
    FROM logs a JOIN logs b ON a.time = b.time AND a.sensor_id <> b.sensor_id
    GROUP BY a.sensor_id, a.time, a.x
)
SELECT sensor_id, time::DATE AS sample_date, count(*) AS n_minutes,
    median(residual) AS median_offset, max(abs(residual)) AS max_abs_offset
FROM residuals
GROUP BY 1, 2
