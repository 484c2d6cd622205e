-- uses: samples = merged_samples, report_events = report_events_calendar
-- uses: sensor_rolling_features, catalogue_entries
SELECT f.* EXCLUDE (sensor_id), (
    SELECT coalesce(max(severity), 0)::BIGINT FROM catalogue_entries
    WHERE datetime > time AND datetime <= time + INTERVAL 60 MINUTE
) AS label
FROM sensor_rolling_features f
WHERE flux_log_std_15min IS NOT NULL
