-- The samples of each sensor, with a flux that is not finite as null.
SELECT * REPLACE (CASE WHEN isfinite(flux) THEN flux END AS flux) FROM flux_samples
