-- uses: samples = timely_samples, minute_means
SELECT sensor_id, min(time) AS start_time, max(time) AS end_time, max(flux) AS peak_flux,
    CASE WHEN peak_flux >= 1e-4 THEN 'X' ELSE 'M' END AS level
FROM (
    SELECT *, time - to_minutes(row_number() OVER (PARTITION BY sensor_id ORDER BY time)) AS spell
    FROM minute_means
    WHERE flux >= 1e-5
)
GROUP BY sensor_id, spell
