-- uses: current_flares
SELECT record_id, event_peaktime,
    (peak - lag(peak) OVER (ORDER BY peak, record_id)) / 1e6 AS wait_any,
    CASE WHEN ar_noaanum > 0
        THEN (peak - lag(peak) OVER (PARTITION BY ar_noaanum ORDER BY peak, record_id)) / 1e6
    END AS wait_region,
    (peak - max(peak) FILTER (severity >= 3) OVER (
        ORDER BY peak, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) / 1e6 AS wait_major
FROM (SELECT *, epoch_us(event_peaktime) AS peak FROM current_flares)
