-- uses: training_table
SELECT date_trunc('month', time)::DATE AS month_start, wanted AS label,
    count(*) FILTER (t.label = wanted) AS n_rows, n_rows / count(*) AS share
FROM training_table t, range(5) possible(wanted)
GROUP BY 1, 2
