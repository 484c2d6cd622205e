-- uses: samples = old_and_new_samples, sensor_clean_series
SELECT time,
    CASE WHEN o.flux_log IS NULL THEN 'added' WHEN n.flux_log IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    o.flux_log AS old_flux_log, n.flux_log AS new_flux_log
FROM (SELECT * FROM sensor_clean_series WHERE sensor_id = 0) o
FULL JOIN (SELECT * FROM sensor_clean_series WHERE sensor_id = 1) n USING (time)
WHERE coalesce(abs(o.flux_log - n.flux_log) > 1e-9, true)
