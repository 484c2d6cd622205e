SELECT src, sensor_id, start_time, end_time, octet_length(payload) AS n_bytes
FROM sensor_files JOIN sensors USING (sensor_id)
WHERE instrument = 'XRS'
    AND end_time >= TIMESTAMP '2012-01-01' AND start_time <= TIMESTAMP '2025-07-26'
