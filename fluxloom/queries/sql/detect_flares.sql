-- uses: minute_means
WITH means AS (SELECT * FROM minute_means WHERE flux > 1e-10),
marked AS (
    SELECT *, time = lag(time) OVER w + INTERVAL 1 MINUTE AND flux > lag(flux) OVER w AS goes_on
    FROM means
    WINDOW w AS (PARTITION BY sensor_id ORDER BY time)
),
rises AS (
    SELECT sensor_id, min(time) AS start_time, max(time) AS peak_time,
        arg_min(flux, time) AS start_flux, arg_max(flux, time) AS peak_flux
    FROM (
        SELECT *, count(*) FILTER (goes_on IS NOT TRUE)
            OVER (PARTITION BY sensor_id ORDER BY time) AS rise
        FROM marked
    )
    GROUP BY sensor_id, rise
    HAVING count(*) >= 4 AND peak_flux >= 1.4 * start_flux
)
SELECT sensor_id, start_time, peak_time,
    (
        SELECT min(time) FROM means m
        WHERE m.sensor_id = r.sensor_id AND flux <= (start_flux + peak_flux) / 2
            AND time > peak_time AND time <= peak_time + INTERVAL 180 MINUTE
    ) AS end_time,
    start_flux, peak_flux
FROM rises r
