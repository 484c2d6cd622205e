-- uses: samples = merged_samples, minute_means
SELECT record_id, fl_goescls, max(flux) AS measured_flux,
    CASE WHEN measured_flux >= 1e-4 THEN 'X' WHEN measured_flux >= 1e-5 THEN 'M'
        WHEN measured_flux >= 1e-6 THEN 'C' WHEN measured_flux >= 1e-7 THEN 'B'
        WHEN measured_flux IS NOT NULL THEN 'A'
    END AS measured_letter,
    measured_letter = left(fl_goescls, 1) AS agrees
FROM (
    SELECT record_id, fl_goescls,
        date_trunc('minute', event_peaktime) + to_minutes(unnest(range(-5, 6))) AS time
    FROM flare_events
    WHERE event_type = 'FL' AND event_peaktime IS NOT NULL
) LEFT JOIN minute_means USING (time)
GROUP BY 1, 2
