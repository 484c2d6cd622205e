-- uses: clean_flux_series, report_events, csv_events, catalogue_entries, training_table
SELECT 'sample_files' AS stage, count(DISTINCT src) AS n FROM flux_samples
UNION ALL SELECT 'samples_read', count(*) FROM flux_samples
UNION ALL SELECT 'samples_kept', count(DISTINCT sample_time) FROM flux_samples
UNION ALL SELECT 'series_rows', count(*) FROM clean_flux_series
UNION ALL SELECT 'report_events', count(*) FROM report_events
UNION ALL SELECT 'csv_events', count(*) FROM csv_events
UNION ALL SELECT 'events_combined', count(*) FROM (FROM report_events UNION ALL FROM csv_events)
UNION ALL SELECT 'events_kept', count(*) FROM catalogue_entries
UNION ALL SELECT 'training_rows', count(*) FROM training_table
