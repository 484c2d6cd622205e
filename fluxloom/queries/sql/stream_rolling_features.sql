-- uses: samples = timely_samples, sensor_rolling_features
SELECT * FROM sensor_rolling_features
