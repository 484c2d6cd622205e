-- The trailing statistics of the clean series, over windows of up to a week.
-- uses: samples = merged_samples, sensor_clean_series
SELECT sensor_id, time, flux_log,
    avg(flux_log) OVER w6 AS flux_log_mean_6h, stddev(flux_log) OVER w6 AS flux_log_std_6h,
    avg(flux_log) OVER w24 AS flux_log_mean_24h, stddev(flux_log) OVER w24 AS flux_log_std_24h,
    avg(flux_log) OVER w168 AS flux_log_mean_168h, stddev(flux_log) OVER w168 AS flux_log_std_168h
FROM sensor_clean_series
WINDOW w6 AS (ORDER BY time RANGE INTERVAL 359 MINUTE PRECEDING),
    w24 AS (ORDER BY time RANGE INTERVAL 1439 MINUTE PRECEDING),
    w168 AS (ORDER BY time RANGE INTERVAL 10079 MINUTE PRECEDING)
