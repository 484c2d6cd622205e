-- uses: samples
SELECT sensor_id, sample_time::DATE AS sample_date, sum(n_copies)::BIGINT AS n_rows,
    count(*) AS n_samples, count(DISTINCT sample_time) AS n_times,
    count(*) - count(flux) AS n_missing, count(*) FILTER (flux <= 1e-10) AS n_low,
    count(*) FILTER (arrived_at > sample_time + INTERVAL 24 HOUR) AS n_late,
    count(DISTINCT date_trunc('minute', sample_time)) FILTER (flux IS NOT NULL) AS n_minutes,
    n_minutes / 1440 AS coverage
FROM (SELECT *, count(*) AS n_copies FROM samples WHERE sample_time IS NOT NULL GROUP BY ALL)
GROUP BY 1, 2
