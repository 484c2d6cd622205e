-- uses: minute_means
WITH RECURSIVE clipped AS (
    SELECT sensor_id, time::DATE AS sample_date, 0 AS n_rounds, list(log10(flux)) AS kept
    FROM minute_means
    WHERE flux > 1e-10
    GROUP BY 1, 2
    UNION ALL
    SELECT sensor_id, sample_date, n_rounds + 1, inside
    FROM (
        SELECT *, list_filter(kept, lambda x: abs(x - mean) <= 3 * deviation) AS inside
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM clipped)
    )
    WHERE list_min(kept) < list_max(kept) AND len(inside) < len(kept)
)
SELECT sensor_id, sample_date, max(len(kept)) AS n_minutes, min(len(kept)) AS n_kept,
    max(n_rounds) AS n_rounds, arg_max(list_avg(kept), n_rounds) AS quiet_log
FROM clipped
GROUP BY 1, 2
