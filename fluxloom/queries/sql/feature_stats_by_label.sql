-- uses: training_table
SELECT label, feature, count(*) AS n_rows, avg(x) AS mean_value, stddev(x) AS std_value,
    min(x) AS min_value, max(x) AS max_value
FROM (UNPIVOT training_table ON COLUMNS('flux_log.*') INTO NAME feature VALUE x)
GROUP BY 1, 2
