-- uses: training_table, catalogue_entries
SELECT datetime, class, time AS row_time,
    (epoch_us(time) - epoch_us(datetime)) / 1e6 AS delay_seconds,
    CASE WHEN time IS NULL THEN 'after_end'
        WHEN datetime < max(datetime) OVER (PARTITION BY time) THEN 'overridden'
        ELSE 'placed'
    END AS status
FROM catalogue_entries ASOF LEFT JOIN training_table ON datetime <= time
