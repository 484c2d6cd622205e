-- uses: export_fields, export_values
WITH headers AS (SELECT src, list(field) AS header FROM export_fields WHERE ord = 0 GROUP BY src),
records AS (
    SELECT src, count(*) FILTER (ord > 0 AND line <> '') AS n_records
    FROM event_csv_lines
    GROUP BY src
),
complete AS (
    SELECT src, count(*) AS n_complete, count(p.as_time) AS n_valid
    FROM export_values p JOIN export_values c USING (src, ord)
    WHERE p.name = 'event_peaktime' AND c.name = 'fl_goescls'
    GROUP BY src
)
SELECT src,
    coalesce(array_to_string(list_filter(
        ['event_starttime', 'event_peaktime', 'event_endtime', 'fl_goescls', 'ar_noaanum',
            'event_coord1', 'event_coord2', 'event_id', 'event_type', 'obs_instrument',
            'event_channel'],
        lambda name: NOT list_contains(header, name)
    ), ','), '') AS absent_columns,
    list_has_all(header, ['event_peaktime', 'fl_goescls']) AS usable,
    n_records,
    CASE WHEN usable THEN n_records - coalesce(n_complete, 0) ELSE 0 END AS n_incomplete,
    coalesce(n_complete - n_valid, 0) AS n_bad_time,
    coalesce(n_valid, 0) AS n_events
FROM headers JOIN records USING (src) LEFT JOIN complete USING (src)
