-- uses: samples = merged_samples, sensor_clean_series
SELECT time, flux_log FROM sensor_clean_series
