-- The mean flux of every minute with a kept sample.
-- uses: kept_samples
SELECT sensor_id, date_trunc('minute', sample_time) AS time, count(flux) AS n_samples,
    avg(flux) AS flux
FROM kept_samples
GROUP BY 1, 2
