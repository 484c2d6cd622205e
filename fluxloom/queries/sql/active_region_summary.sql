-- uses: current_flares
SELECT ar_noaanum, count(*) AS n_flares, min(event_peaktime) AS first_peak,
    max(event_peaktime) AS last_peak, count(size) FILTER (severity >= 3) AS n_major,
    sum(size)::DOUBLE / 1e8 AS total_flux, max(size)::DOUBLE / 1e8 AS max_flux
FROM current_flares
WHERE ar_noaanum > 0
GROUP BY ar_noaanum
