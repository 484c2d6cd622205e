-- Minute means on each sensor's complete grid.
-- uses: minute_means
SELECT sensor_id, time, coalesce(n_samples, 0) AS n_samples, flux
FROM (
    SELECT sensor_id, unnest(generate_series(min(time), max(time), INTERVAL 1 MINUTE)) AS time
    FROM minute_means
    GROUP BY sensor_id
) LEFT JOIN minute_means USING (sensor_id, time)
