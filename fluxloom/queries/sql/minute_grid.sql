-- uses: samples = merged_samples, dense_minutes
SELECT time, n_samples, flux FROM dense_minutes
