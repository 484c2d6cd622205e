-- uses: clean_flux_series, severities
WITH versions AS (
    SELECT *, CASE WHEN event_id IS NOT NULL THEN
        lead(archived_at) OVER (PARTITION BY event_id ORDER BY archived_at, record_id)
    END AS revised_at
    FROM flare_events
),
in_sight AS (
    SELECT time, level, archived_at, revised_at
    FROM versions
    JOIN severities ON letter = left(fl_goescls, 1)
    JOIN clean_flux_series ON event_peaktime > time AND event_peaktime <= time + INTERVAL 60 MINUTE
    WHERE event_type = 'FL'
),
moments AS (
    SELECT time, time + INTERVAL 60 MINUTE AS moment FROM clean_flux_series
    UNION
    SELECT * FROM (SELECT time, unnest([archived_at, revised_at]) AS moment FROM in_sight)
    WHERE moment > time + INTERVAL 60 MINUTE
),
history AS (
    SELECT m.time, moment,
        coalesce(max(level) FILTER (
            archived_at <= moment AND (revised_at IS NULL OR revised_at > moment)
        ), 0)::BIGINT AS label
    FROM moments m LEFT JOIN in_sight USING (time)
    GROUP BY 1, 2
)
SELECT time, arg_min(label, moment) AS first_label, arg_max(label, moment) AS final_label,
    count(*) FILTER (changed) AS n_changes, max(moment) FILTER (changed) AS settled_at
FROM (SELECT *, label != lag(label) OVER (PARTITION BY time ORDER BY moment) AS changed FROM history)
GROUP BY time
