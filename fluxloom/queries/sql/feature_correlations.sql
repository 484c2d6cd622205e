-- uses: training_table
WITH padded AS (SELECT * FROM training_table UNION ALL BY NAME SELECT NULL AS time),
cells AS (
    FROM (SELECT * REPLACE (label::DOUBLE AS label) FROM padded)
    UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (time))))
)
SELECT a.name AS column_a, b.name AS column_b,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b ON a.time IS NOT DISTINCT FROM b.time AND a.name < b.name
GROUP BY 1, 2
