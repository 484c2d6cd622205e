-- uses: samples = timely_samples, sensor_clean_series
SELECT sensor_id, time, flux_log, filled FROM sensor_clean_series
