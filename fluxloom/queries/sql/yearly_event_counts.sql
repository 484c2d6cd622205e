-- uses: event_extract_csv
SELECT event_year::INT AS event_year, make_date(event_year, 1, 1) AS range_start,
    least(make_date(event_year, 12, 31), DATE '2025-07-26') AS range_end,
    (SELECT count(*) FROM event_extract_csv WHERE year(event_peaktime) = event_year) AS n_records
FROM range(2018, 2026) years(event_year)
