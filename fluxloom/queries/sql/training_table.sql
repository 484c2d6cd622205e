-- uses: samples = merged_samples, sensor_training_table
SELECT * EXCLUDE (sensor_id) FROM sensor_training_table
