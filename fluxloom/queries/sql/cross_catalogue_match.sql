-- uses: report_events, csv_events
SELECT r.*, c.datetime AS csv_datetime, c.class AS csv_class, r.class[1] = c.class[1] AS same_letter
FROM report_events r LEFT JOIN csv_events c
    ON c.datetime BETWEEN r.datetime - INTERVAL 120 SECOND AND r.datetime + INTERVAL 120 SECOND
QUALIFY row_number() OVER (
    PARTITION BY r.src, r.ord
    ORDER BY abs(epoch_us(c.datetime) - epoch_us(r.datetime)), c.datetime, c.src, c.ord
) = 1
