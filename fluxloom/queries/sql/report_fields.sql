-- The lines of the accepted reports, with both readings of their date, their time and class.
-- uses: report_file_selection
WITH tokenized AS (
    SELECT src, ord, line, file_year,
        regexp_extract_all(line, '[^\pZ\x{09}-\x{0d}\x{85}]+') AS t
    FROM report_lines JOIN report_file_selection USING (src)
    WHERE accepted
),
numbers AS (
    SELECT *, list_transform(
        CASE WHEN length(t[1]) >= 7 THEN [t[1][6:7], t[1][8:10]] ELSE [t[1], t[2]] END
            || [t[4][1:2], t[4][3:4]],
        lambda part: CASE WHEN regexp_full_match(part, '[+-]?[0-9]+') THEN try_cast(part AS INT) END
    ) AS n, make_date(file_year, 1, 1) - 1 AS eve
    FROM tokenized
)
SELECT src, ord, line, t,
    CASE WHEN n[1] IS NOT NULL AND n[2] BETWEEN DATE '0001-01-01' - eve AND DATE '9999-12-31' - eve
        THEN eve + n[2] END AS by_day_of_year,
    CASE WHEN regexp_full_match(t[1], '[0-9]{11}')
        THEN try_cast(printf('%04d-%s-%s', file_year, t[1][8:9], t[1][10:11]) AS DATE)
        ELSE by_day_of_year END AS by_calendar,
    CASE WHEN n[3] BETWEEN 0 AND 23 AND n[4] BETWEEN 0 AND 59
        THEN to_minutes(60 * n[3] + n[4]) END AS time_of_day,
    list_filter(t[5:], lambda token: regexp_full_match(token, '[ABCMX][0-9]*\.?[0-9]*'))[1] AS class
FROM numbers
