SELECT event_starttime, event_peaktime, event_endtime, fl_goescls, ar_noaanum, event_coord1,
    event_coord2, event_id, event_type, obs_instrument, NULL::VARCHAR AS event_channel
FROM flare_events
WHERE event_type = 'FL' AND fl_goescls >= 'A0.1'
    AND event_peaktime::DATE BETWEEN DATE '2018-01-01' AND DATE '2025-07-26'
