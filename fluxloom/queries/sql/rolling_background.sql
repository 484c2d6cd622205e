-- uses: clean_flux_series
SELECT time, flux_log, count(*) OVER past_day AS n_minutes,
    median(flux_log) OVER past_day AS background_log
FROM clean_flux_series
WINDOW past_day AS (ORDER BY time RANGE INTERVAL 1439 MINUTE PRECEDING)
