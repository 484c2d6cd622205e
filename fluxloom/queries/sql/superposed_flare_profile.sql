-- uses: clean_flux_series, catalogue_entries
SELECT severity, offset_minutes::INT AS offset_minutes, count(*) AS n_events,
    avg(flux_log) AS mean_flux_log
FROM (SELECT *, unnest(range(-60, 121)) AS offset_minutes FROM catalogue_entries)
JOIN clean_flux_series ON time = date_trunc('minute', datetime) + to_minutes(offset_minutes)
GROUP BY 1, 2
