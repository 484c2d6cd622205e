-- uses: detect_flares, observed_minutes, merged_flare_catalogue
WITH marked AS (
    SELECT *, start_time <= max(peak_time) OVER (
        ORDER BY start_time, sensor_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS linked
    FROM detect_flares
),
flares AS (
    SELECT min(start_time) AS start_time,
        first(peak_time ORDER BY peak_flux DESC, peak_time) AS peak_time,
        max(peak_flux) AS peak_flux, count(DISTINCT sensor_id) AS n_detecting
    FROM (
        SELECT *, count(*) FILTER (linked IS NOT TRUE) OVER (ORDER BY start_time) AS flare
        FROM marked
    )
    GROUP BY flare
)
SELECT flares.*, (SELECT count(*) FROM observed_minutes WHERE time = peak_time) AS n_observing,
    datetime AS catalogue_time, class AS catalogue_class
FROM flares
LEFT JOIN merged_flare_catalogue
    ON datetime BETWEEN peak_time - INTERVAL 5 MINUTE AND peak_time + INTERVAL 5 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY start_time ORDER BY abs(epoch_us(datetime) - epoch_us(peak_time)), datetime
) = 1
