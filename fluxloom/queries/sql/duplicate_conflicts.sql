-- uses: samples = merged_samples, kept_samples
SELECT k.src AS kept_src, d.src AS dropped_src, count(*) AS n_dropped,
    count(*) FILTER (k.flux <> d.flux) AS n_different,
    count(*) FILTER (k.flux IS NULL AND d.flux IS NOT NULL) AS n_hidden
FROM kept_samples k JOIN (SELECT DISTINCT * FROM samples) d USING (sample_time)
WHERE k.src <> d.src OR k.ord <> d.ord
GROUP BY 1, 2
