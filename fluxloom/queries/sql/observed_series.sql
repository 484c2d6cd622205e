-- The log flux of the minutes that have a mean.
-- uses: minute_means
SELECT sensor_id, time, log10(greatest(flux, 1e-10)) AS flux_log
FROM minute_means
WHERE flux IS NOT NULL
