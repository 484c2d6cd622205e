-- uses: series = observed_series, hour_features
SELECT * FROM hour_features
