-- The trailing statistics of a table named series, over windows of up to three hours.
SELECT sensor_id, time, flux_log,
    avg(flux_log) OVER w15 AS flux_log_mean_15min, stddev(flux_log) OVER w15 AS flux_log_std_15min,
    avg(flux_log) OVER w30 AS flux_log_mean_30min, stddev(flux_log) OVER w30 AS flux_log_std_30min,
    avg(flux_log) OVER w60 AS flux_log_mean_60min, stddev(flux_log) OVER w60 AS flux_log_std_60min,
    avg(flux_log) OVER w180 AS flux_log_mean_180min,
    stddev(flux_log) OVER w180 AS flux_log_std_180min
FROM series
WINDOW w15 AS (PARTITION BY sensor_id ORDER BY time RANGE INTERVAL 14 MINUTE PRECEDING),
    w30 AS (PARTITION BY sensor_id ORDER BY time RANGE INTERVAL 29 MINUTE PRECEDING),
    w60 AS (PARTITION BY sensor_id ORDER BY time RANGE INTERVAL 59 MINUTE PRECEDING),
    w180 AS (PARTITION BY sensor_id ORDER BY time RANGE INTERVAL 179 MINUTE PRECEDING)
