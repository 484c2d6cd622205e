-- uses: current_flares
SELECT year(event_peaktime)::INT AS event_year,
    row_number() OVER (PARTITION BY event_year ORDER BY size DESC, event_peaktime, record_id)::INT
        AS place,
    record_id, event_peaktime, fl_goescls
FROM current_flares
WHERE size IS NOT NULL
QUALIFY place <= 10
