-- uses: catalogue_entries
WITH marked AS (
    SELECT *, datetime > lag(datetime) OVER (ORDER BY datetime) + INTERVAL 120 SECOND AS opens
    FROM catalogue_entries
),
grouped AS (SELECT *, count(*) FILTER (opens) OVER (ORDER BY datetime) AS flare FROM marked)
SELECT min(g.datetime) AS first_time, max(g.datetime) AS last_time, count(*) AS n_events,
    first(g.datetime ORDER BY severity DESC, g.datetime) AS datetime,
    first(g.class ORDER BY severity DESC, g.datetime) AS class
FROM grouped g
GROUP BY flare
