-- uses: kept_samples
SELECT sample_time::DATE AS sample_date, count(*) AS n_rows, count(*) - count(flux) AS n_missing,
    count(DISTINCT sensor_id) AS n_sensors, count(DISTINCT src) AS n_sources,
    min(sample_time) AS first_time, max(sample_time) AS last_time
FROM kept_samples
GROUP BY 1
