SELECT src, count(*) AS n_lines,
    starts_with(lower(src), 'goes-xrs-report_') AND ends_with(lower(src), '.txt') AS fetched,
    nullif(regexp_extract(src, '[0-9]{4}'), '')::INT AS file_year,
    ends_with(src, '.txt') AND file_year IS NOT NULL
        AND NOT regexp_matches(lower(src), 'input-ytd|seldads|modified') AS accepted
FROM report_lines
GROUP BY src
