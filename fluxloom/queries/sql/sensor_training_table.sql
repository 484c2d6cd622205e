-- uses: series = sensor_clean_series, features = hour_features, aligned_features
SELECT * EXCLUDE (severity), max(severity) OVER (
    PARTITION BY sensor_id ORDER BY time RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTE FOLLOWING
)::BIGINT AS label
FROM aligned_features
