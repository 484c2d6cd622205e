-- uses: sized_records
SELECT record_id, event_id, event_peaktime, fl_goescls, size::DOUBLE / 1e8 AS class_flux
FROM sized_records
WHERE size >= 20000 AND event_peaktime::DATE BETWEEN DATE '2018-01-01' AND DATE '2025-07-26'
