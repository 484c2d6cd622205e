-- uses: report_fields, report_events
SELECT src, ord, line,
    CASE WHEN len(t) = 0 THEN 'blank'
        WHEN NOT regexp_matches(t[1], '^[1-9]') THEN 'not_record'
        WHEN len(t) < 6 THEN 'too_short'
        WHEN by_day_of_year IS NULL THEN 'bad_date'
        WHEN time_of_day IS NULL THEN 'bad_time'
        ELSE 'no_class'
    END AS reason
FROM report_fields ANTI JOIN report_events USING (src, ord)
