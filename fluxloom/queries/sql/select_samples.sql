-- uses: samples
SELECT sensor_id, src, ord, sample_time, flux
FROM samples JOIN sensors USING (sensor_id)
WHERE instrument = 'XRS' AND sample_time BETWEEN TIMESTAMP '2012-01-01' AND TIMESTAMP '2025-07-26'
