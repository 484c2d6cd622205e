-- uses: minute_means, sized_records
WITH peaks AS (
    SELECT event_peaktime, max(severity) AS severity
    FROM sized_records
    WHERE event_peaktime IS NOT NULL
    GROUP BY 1
),
timeline AS (
    SELECT sensor_id, time, lag(time) OVER (PARTITION BY sensor_id ORDER BY time) AS previous
    FROM minute_means
)
SELECT sensor_id, time,
    CASE WHEN previous IS NULL OR event_peaktime >= previous THEN event_peaktime END AS event_time,
    CASE WHEN event_time IS NULL THEN 0 ELSE peaks.severity END AS severity
FROM timeline ASOF LEFT JOIN peaks ON time >= event_peaktime
