-- The most severe event per peak time, with its severity and origin.
-- uses: report_events, csv_events, severities
SELECT datetime, class, source, src, ord, coalesce(level, 0) AS severity
FROM (
    SELECT *, 'report' AS source FROM report_events UNION ALL SELECT *, 'csv' FROM csv_events
) LEFT JOIN severities ON letter = class[1]
QUALIFY row_number() OVER (PARTITION BY datetime ORDER BY severity DESC, source DESC, src, ord) = 1
