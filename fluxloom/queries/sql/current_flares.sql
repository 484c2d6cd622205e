-- The flare records with a peak that no later revision replaces.
-- uses: sized_records
SELECT * FROM sized_records r
WHERE event_peaktime IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM flare_events later
    WHERE later.event_id = r.event_id
        AND (later.archived_at, later.record_id) > (r.archived_at, r.record_id)
)
