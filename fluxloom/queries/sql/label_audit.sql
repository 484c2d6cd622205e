-- uses: training_table, strict_labels
SELECT label, strict_label, count(time) AS n_rows
FROM range(5) a(label) CROSS JOIN range(5) b(strict_label)
LEFT JOIN (
    SELECT time, t.label, s.label AS strict_label
    FROM training_table t JOIN strict_labels s USING (time)
) USING (label, strict_label)
GROUP BY 1, 2
