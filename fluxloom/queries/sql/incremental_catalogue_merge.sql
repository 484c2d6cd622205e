-- uses: catalogue_entries
SELECT datetime, class, source, src, ord FROM catalogue_entries
