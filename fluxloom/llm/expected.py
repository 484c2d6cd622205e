"""DuckDB reference queries that give tests the expected results of some corpus queries."""

# Assign each document a row number and split its text into words.
_WORDS_SQL = r"""
    SELECT row_number() OVER () AS doc, doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

QUALITY_VERDICTS_SQL = rf"""
WITH docs AS MATERIALIZED ({_WORDS_SQL}),
windows AS (
    SELECT doc, start, string_agg(word, ' ') OVER ahead AS run
    FROM (SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs)
    WINDOW ahead AS (PARTITION BY doc ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8),
covered AS (
    SELECT doc, unnest(range(start, start + 8)) AS position
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc, run) > 1)),
repeats AS (SELECT doc, count(DISTINCT position) AS n FROM covered GROUP BY doc),
measured AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [l FOR l IN string_split(text, chr(10))
            IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           [n_words < 20, 100 * n_repeat_words > 30 * n_words,
            100 * n_symbols > 10 * n_words, 100 * n_dup_lines > 30 * len(lines)] AS failed
    FROM docs LEFT JOIN repeats USING (doc)),
rates AS (
    SELECT source, rule, count(*) AS n, avg(fails::INT) AS rate
    FROM (SELECT source, unnest(range(4)) AS rule, unnest(failed) AS fails FROM measured)
    WHERE source IS NOT NULL GROUP BY ALL),
priors AS (
    SELECT rule, avg(rate) AS typical,
           (var_samp(rate) / nullif(typical * (1 - typical), 0) - avg(1 / n))
               / nullif(1 - avg(1 / n), 0) AS spread,
           if(spread > 0, greatest(10, least(1 / spread - 1, 1000)), 1000) AS weight
    FROM rates GROUP BY rule),
blocked AS (
    SELECT source FROM rates JOIN priors USING (rule)
    WHERE rate > 0.5 AND (n * rate + weight * typical) / (n + weight) > 0.5)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed[1] OR failed[2] AS base_failed,
       NOT base_failed AND (source IN (FROM blocked)) IS NOT TRUE AS kept
FROM measured"""

LINE_DEDUP_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, md5(coalesce(text, '')) AS content,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc, doc_id, content, unnest(lines) AS line, unnest(range(len(lines))) AS position
          FROM docs)),
common AS (
    SELECT key FROM keyed WHERE key != '' GROUP BY key
    HAVING count(DISTINCT (doc_id, content)) >= 10)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                           FILTER (common.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common ON keyed.key = common.key
GROUP BY doc, doc_id"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10"""

INFILLED_TEXTS_SQL = """
WITH cut AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
           [('0x' || sha256(concat('1:', doc_id))[8 * i + 1 : 8 * i + 8])::BIGINT
            FOR i IN range(4)] AS h,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM documents),
parts AS (
    SELECT *, '<P>' || substr(whole, 1, low) AS p, '<S>' || substr(whole, high + 1) AS s,
           '<M>' || substr(whole, low + 1, high - low) AS m
    FROM cut)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN whole WHEN 'psm' THEN p || s || m ELSE s || p || m END)
           AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts"""
