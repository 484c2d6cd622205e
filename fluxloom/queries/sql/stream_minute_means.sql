-- uses: samples = merged_samples, minute_means
SELECT time, n_samples, flux FROM minute_means
