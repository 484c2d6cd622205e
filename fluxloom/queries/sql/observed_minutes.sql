-- The minutes in which each sensor has any finite flux.
SELECT DISTINCT sensor_id, date_trunc('minute', sample_time) AS time
FROM flux_samples
WHERE sample_time IS NOT NULL AND isfinite(flux)
