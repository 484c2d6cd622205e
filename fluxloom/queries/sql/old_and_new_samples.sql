-- The timely samples as sensor 0, and all samples as sensor 1.
-- uses: timely_samples, all_samples = samples
SELECT * REPLACE (0 AS sensor_id) FROM timely_samples
UNION ALL
SELECT * REPLACE (1 AS sensor_id) FROM all_samples
