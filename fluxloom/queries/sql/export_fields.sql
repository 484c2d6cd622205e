-- Every field of every CSV line, unquoted. A comma separates if the quotes before it are closed.
WITH pieces AS (
    SELECT src, ord, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(line, ',') AS parts FROM event_csv_lines)
),
quotes AS (
    SELECT *, length(piece) - length(replace(piece, '"', '')) AS n_own,
        sum(n_own) OVER (PARTITION BY src, ord ORDER BY place) - n_own AS n_before
    FROM pieces
),
fields AS (
    SELECT src, ord, field_number, string_agg(piece, ',' ORDER BY place) AS quoted
    FROM (
        SELECT *, count(*) FILTER (n_before % 2 = 0)
            OVER (PARTITION BY src, ord ORDER BY place) AS field_number
        FROM quotes
    )
    GROUP BY 1, 2, 3
)
SELECT src, ord, field_number,
    CASE WHEN quoted[1] = '"' THEN replace(quoted[2:-2], '""', '"') ELSE quoted END AS field
FROM fields
