-- The complete rows of a table named features, with the severity of the event that each takes.
-- uses: catalogue_entries
SELECT f.* EXCLUDE (previous),
    CASE WHEN e.datetime >= coalesce(previous, e.datetime) THEN e.severity ELSE 0 END AS severity
FROM (
    SELECT *, lag(time) OVER (PARTITION BY sensor_id ORDER BY time) AS previous
    FROM (SELECT * FROM features WHERE COLUMNS(*) IS NOT NULL)
) f ASOF LEFT JOIN catalogue_entries e ON f.time >= e.datetime
