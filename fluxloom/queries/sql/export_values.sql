-- The CSV fields that are not missing, by column name, with their value as a time if they are one.
-- uses: export_fields
SELECT f.src, f.ord, h.field AS name, f.field,
    CASE WHEN f.field[1:4] <> '0000' AND regexp_full_match(
        f.field, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
    ) THEN try_cast(f.field AS TIMESTAMP) END AS as_time
FROM export_fields f JOIN export_fields h USING (src, field_number)
WHERE h.ord = 0 AND f.ord > 0
    AND f.field NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None')
