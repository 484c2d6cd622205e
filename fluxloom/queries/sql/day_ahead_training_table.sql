-- uses: features = week_features, aligned_features
SELECT * EXCLUDE (sensor_id, severity), max(severity) OVER (
    ORDER BY time RANGE BETWEEN CURRENT ROW AND INTERVAL 1439 MINUTE FOLLOWING
)::BIGINT AS label
FROM aligned_features
