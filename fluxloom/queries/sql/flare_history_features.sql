-- uses: clean_flux_series
WITH versions AS (
    SELECT *, CASE WHEN event_id IS NOT NULL THEN
        lead(archived_at) OVER (PARTITION BY event_id ORDER BY archived_at, record_id)
    END AS revised_at
    FROM flare_events
),
flares AS (
    SELECT event_peaktime AS peak, left(fl_goescls, 1) IN ('M', 'X') AS is_major,
        greatest(archived_at, event_peaktime) AS known_from,
        coalesce(revised_at, 'infinity') AS known_until
    FROM versions
    WHERE event_type = 'FL' AND event_peaktime IS NOT NULL
)
SELECT time,
    count(peak) FILTER (peak > time - INTERVAL 24 HOUR) AS n_flares_24h,
    count(peak) FILTER (peak > time - INTERVAL 24 HOUR AND is_major) AS n_major_24h,
    count(peak) FILTER (peak > time - INTERVAL 168 HOUR) AS n_flares_168h,
    count(peak) FILTER (peak > time - INTERVAL 168 HOUR AND is_major) AS n_major_168h,
    max(peak) FILTER (is_major) AS last_major_peak
FROM clean_flux_series
LEFT JOIN flares ON known_from <= time AND time < known_until
GROUP BY time
