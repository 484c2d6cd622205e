-- uses: current_flares
SELECT year(event_peaktime)::INT AS event_year, count(*) AS n_flares,
    CASE WHEN max(size) > 100 THEN 1 + count(*) / sum(ln(size::DOUBLE / 100)) END AS alpha,
    (alpha - 1) / sqrt(n_flares) AS alpha_error
FROM current_flares
WHERE size >= 100
GROUP BY 1
