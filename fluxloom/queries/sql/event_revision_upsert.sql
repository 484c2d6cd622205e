SELECT event_id, record_id, event_type, event_starttime, event_peaktime, event_endtime, fl_goescls,
    ar_noaanum, archived_at
FROM flare_events
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY archived_at DESC, record_id DESC) = 1
