-- uses: training_table
WITH cut AS (
    SELECT time FROM training_table
    QUALIFY row_number() OVER (ORDER BY time) = (4 * count(*) OVER () + 4) // 5
),
rounded AS (
    SELECT date_trunc('month', time)::DATE AS month_start, feature, round(x * 1000)::BIGINT AS unit,
        time <= (SELECT time FROM cut) - INTERVAL 60 MINUTE AS is_train
    FROM (UNPIVOT training_table ON COLUMNS('flux_log.*') INTO NAME feature VALUE x)
),
-- Every month at every value that the feature takes anywhere.
grid AS (
    SELECT month_start, feature, unit, coalesce(n_month, 0) AS n_month, n_train
    FROM (SELECT DISTINCT month_start, feature FROM rounded)
    JOIN (SELECT feature, unit, count_if(is_train) AS n_train FROM rounded GROUP BY ALL)
        USING (feature)
    LEFT JOIN (SELECT month_start, feature, unit, count(*) AS n_month FROM rounded GROUP BY ALL)
        USING (month_start, feature, unit)
),
gaps AS (
    SELECT month_start, feature, n_month,
        sum(n_month) OVER so_far / sum(n_month) OVER whole
            - sum(n_train) OVER so_far / nullif(sum(n_train) OVER whole, 0) AS gap
    FROM grid
    WINDOW whole AS (PARTITION BY month_start, feature),
        so_far AS (PARTITION BY month_start, feature ORDER BY unit)
)
SELECT month_start, feature, sum(n_month)::BIGINT AS n_rows, max(abs(gap)) AS distance
FROM gaps
GROUP BY ALL
