-- uses: dense_minutes
WITH neighbours AS (
    SELECT *,
        max(time) FILTER (flux IS NOT NULL) OVER back AS t0,
        last_value(flux IGNORE NULLS) OVER back AS v0,
        min(time) FILTER (flux IS NOT NULL) OVER ahead AS t1,
        last_value(flux IGNORE NULLS) OVER ahead AS v1
    FROM dense_minutes
    WINDOW back AS (PARTITION BY sensor_id ORDER BY time),
        ahead AS (PARTITION BY sensor_id ORDER BY time DESC)
),
interpolated AS (
    SELECT sensor_id, time, flux IS NULL AS filled,
        CASE WHEN t0 < t1 THEN v0 + (v1 - v0) * epoch(time - t0) / epoch(t1 - t0)
            ELSE coalesce(v0, v1) END AS flux
    FROM neighbours
    WHERE time <= t0 + INTERVAL 5 MINUTE OR time >= t1 - INTERVAL 5 MINUTE
)
SELECT sensor_id, time, flux, log10(greatest(flux, 1e-10)) AS flux_log, filled FROM interpolated
