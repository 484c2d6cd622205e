-- uses: samples, kept_samples
SELECT sensor_id, sample_time, src, ord, flux, n_copies, n_files
FROM kept_samples JOIN (
    SELECT sensor_id, sample_time, count(DISTINCT (src, ord)) AS n_copies,
        count(DISTINCT src) AS n_files
    FROM samples
    GROUP BY 1, 2
) USING (sensor_id, sample_time)
