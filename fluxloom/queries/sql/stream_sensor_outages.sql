-- uses: observed_minutes
SELECT sensor_id, time + INTERVAL 1 MINUTE AS start_time,
    lead(time) OVER (PARTITION BY sensor_id ORDER BY time) - INTERVAL 1 MINUTE AS end_time,
    date_diff('minute', time, end_time) AS n_minutes
FROM observed_minutes
QUALIFY n_minutes > 10
