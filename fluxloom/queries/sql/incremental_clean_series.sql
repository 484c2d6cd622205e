-- uses: clean_flux_series
SELECT * FROM clean_flux_series
