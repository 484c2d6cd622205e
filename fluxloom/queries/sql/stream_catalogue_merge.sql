-- uses: sized_records
SELECT event_peaktime AS datetime, fl_goescls AS class, record_id,
    count(*) OVER (PARTITION BY event_peaktime) AS n_records
FROM sized_records
WHERE event_peaktime IS NOT NULL AND fl_goescls <> ''
QUALIFY row_number() OVER (
    PARTITION BY event_peaktime ORDER BY severity DESC, archived_at, record_id
) = 1
