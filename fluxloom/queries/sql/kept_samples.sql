-- The first sample of each sensor and instant.
-- uses: samples
SELECT * FROM samples
WHERE sample_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, sample_time ORDER BY src, ord) = 1
