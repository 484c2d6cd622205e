-- The samples that arrived within a day.
-- uses: all_samples = samples
SELECT * FROM all_samples WHERE arrived_at <= sample_time + INTERVAL 24 HOUR
