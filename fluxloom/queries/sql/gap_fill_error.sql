-- uses: samples = merged_samples, minute_means
WITH observed AS (SELECT time, flux FROM minute_means WHERE flux IS NOT NULL),
places AS (
    SELECT gap, unnest(generate_series(1, gap)) AS place
    FROM (SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 15, 30, 60, 180]) AS gap)
),
hidden AS (
    SELECT *, least(place, gap + 1 - place) AS distance,
        time - to_minutes(place) AS t0, time + to_minutes(gap + 1 - place) AS t1
    FROM observed, places
    WHERE distance <= 5
),
trials AS (
    SELECT gap, distance,
        log10(greatest(a.flux + (b.flux - a.flux) * place / (gap + 1), 1e-10))
            - log10(greatest(hidden.flux, 1e-10)) AS miss
    FROM hidden JOIN observed a ON a.time = t0 JOIN observed b ON b.time = t1
)
SELECT gap::INTEGER AS gap_minutes, distance::INTEGER AS distance, count(*) AS n_trials,
    avg(miss) AS mean_error, sqrt(avg(miss * miss)) AS rms_error, max(abs(miss)) AS max_abs_error
FROM trials
GROUP BY 1, 2
