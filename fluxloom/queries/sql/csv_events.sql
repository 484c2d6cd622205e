-- uses: export_values
SELECT src, ord, p.as_time AS datetime, c.field AS class
FROM export_values p JOIN export_values c USING (src, ord)
WHERE p.name = 'event_peaktime' AND c.name = 'fl_goescls' AND p.as_time IS NOT NULL
