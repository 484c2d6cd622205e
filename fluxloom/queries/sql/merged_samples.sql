-- All samples, as if they came from one sensor.
-- uses: all_samples = samples
SELECT * REPLACE (0 AS sensor_id) FROM all_samples
