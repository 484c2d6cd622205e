-- uses: samples
SELECT sensor_id, sample_time, src, ord, flux, arrived_at
FROM samples
WHERE sample_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, sample_time ORDER BY arrived_at, src, ord) = 1
