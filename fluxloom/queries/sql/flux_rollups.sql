-- uses: kept_samples
SELECT sensor_id, grain, time_bucket(width, sample_time) AS bin_start, count(*) AS n_samples,
    avg(flux) AS mean_flux, min(flux) AS min_flux, max(flux) AS max_flux
FROM kept_samples, (
    VALUES ('5min', INTERVAL 5 MINUTE), ('1h', INTERVAL 1 HOUR), ('1d', INTERVAL 1 DAY)
) grains(grain, width)
WHERE flux IS NOT NULL
GROUP BY 1, 2, 3
