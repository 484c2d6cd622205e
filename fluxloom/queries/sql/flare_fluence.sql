-- uses: samples = merged_samples, minute_means
SELECT record_id, count(flux) AS n_minutes, 60 * sum(flux) AS fluence, max(flux) AS peak_flux
FROM flare_events LEFT JOIN minute_means ON time BETWEEN event_starttime AND event_endtime
WHERE event_type = 'FL' AND event_starttime <= event_endtime
GROUP BY record_id
