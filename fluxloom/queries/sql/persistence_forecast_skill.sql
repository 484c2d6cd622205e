-- uses: training_table
SELECT threshold::INT AS threshold,
    count(*) FILTER (observed >= threshold AND forecast >= threshold) AS hits,
    count(*) FILTER (observed >= threshold AND forecast < threshold) AS misses,
    count(*) FILTER (observed < threshold AND forecast >= threshold) AS false_alarms,
    count(*) FILTER (observed < threshold AND forecast < threshold) AS quiet,
    hits / nullif(hits + misses, 0) - false_alarms / nullif(false_alarms + quiet, 0) AS true_skill
FROM range(1, 5) thresholds(threshold) LEFT JOIN (
    SELECT a.label AS observed, b.label AS forecast
    FROM training_table a JOIN training_table b ON b.time = a.time - INTERVAL 60 MINUTE
) ON true
GROUP BY 1
