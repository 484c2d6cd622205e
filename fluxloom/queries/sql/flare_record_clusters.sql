-- uses: sized_records
WITH RECURSIVE links AS (
    SELECT a.record_id AS one, b.record_id AS other
    FROM sized_records a JOIN sized_records b USING (event_id)
    UNION
    SELECT a.record_id, b.record_id
    FROM sized_records a JOIN sized_records b USING (ar_noaanum)
    WHERE ar_noaanum > 0
        AND abs(epoch_us(a.event_peaktime) - epoch_us(b.event_peaktime)) <= 120000000
),
reached AS (
    SELECT record_id, record_id AS member FROM sized_records
    UNION
    SELECT record_id, other FROM reached JOIN links ON one = member
)
SELECT record_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
