-- uses: clean_flux_series, catalogue_entries
SELECT time, coalesce(max(severity), 0)::BIGINT AS label
FROM clean_flux_series
LEFT JOIN catalogue_entries ON datetime > time AND datetime <= time + INTERVAL 60 MINUTE
GROUP BY time
