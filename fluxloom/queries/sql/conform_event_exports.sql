-- uses: export_values
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(field, '\d+(\.0)?')
            THEN try_cast(split_part(field, '.', 1) AS BIGINT) END AS as_count,
        CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END AS as_number
    FROM export_values
)
SELECT r.src, r.ord,
    max(as_time) FILTER (name = 'event_starttime') AS event_starttime,
    max(as_time) FILTER (name = 'event_peaktime') AS event_peaktime,
    max(as_time) FILTER (name = 'event_endtime') AS event_endtime,
    max(field) FILTER (name = 'fl_goescls') AS fl_goescls,
    max(as_count) FILTER (name = 'ar_noaanum') AS ar_noaanum,
    max(as_number) FILTER (name = 'event_coord1') AS event_coord1,
    max(as_number) FILTER (name = 'event_coord2') AS event_coord2,
    max(field) FILTER (name = 'event_id') AS event_id,
    max(field) FILTER (name = 'event_type') AS event_type,
    max(field) FILTER (name = 'obs_instrument') AS obs_instrument,
    max(field) FILTER (name = 'event_channel') AS event_channel
FROM event_csv_lines r
JOIN event_csv_lines h ON h.src = r.src AND h.ord = 0
LEFT JOIN typed v ON v.src = r.src AND v.ord = r.ord
WHERE r.line <> '' AND r.line <> h.line
GROUP BY 1, 2
