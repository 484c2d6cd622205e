-- The flare records, with their severity and, if the class is well formed, its size in 1e-8 W/m².
-- uses: severities
SELECT flare_events.*, coalesce(level, 0) AS severity,
    CASE WHEN regexp_full_match(fl_goescls, '[ABCMX][0-9]+(\.[0-9]+)?')
        THEN fl_goescls[2:]::DECIMAL(28, 12) * [1, 10, 100, 1000, 10000][instr('ABCMX', letter)]
    END AS size
FROM flare_events LEFT JOIN severities ON letter = fl_goescls[1]
WHERE event_type = 'FL'
