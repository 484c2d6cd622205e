-- uses: observed_minutes, sized_records
SELECT sensor_id, time, coalesce(max(severity), 0)::BIGINT AS label
FROM observed_minutes
LEFT JOIN sized_records ON event_peaktime > time AND event_peaktime <= time + INTERVAL 60 MINUTE
GROUP BY 1, 2
