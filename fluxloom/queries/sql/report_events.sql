-- uses: report_fields
SELECT src, ord, by_day_of_year + time_of_day AS datetime, class
FROM report_fields
WHERE len(t) >= 6 AND regexp_matches(t[1], '^[1-9]') AND datetime IS NOT NULL AND class IS NOT NULL
