-- uses: catalogue_entries
SELECT datetime, class FROM catalogue_entries
