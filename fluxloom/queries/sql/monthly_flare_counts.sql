-- uses: current_flares
WITH flares AS (
    SELECT date_trunc('month', event_peaktime)::DATE AS month_start, fl_goescls[1] AS letter,
        severity
    FROM current_flares
),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM flares
)
SELECT month_start, count(*) FILTER (letter = 'A') AS n_a, count(*) FILTER (letter = 'B') AS n_b,
    count(*) FILTER (letter = 'C') AS n_c, count(*) FILTER (letter = 'M') AS n_m,
    count(*) FILTER (letter = 'X') AS n_x, count(*) FILTER (severity = 0) AS n_other
FROM calendar LEFT JOIN flares USING (month_start)
GROUP BY month_start
