"""DuckDB SQL equivalents of the corpus queries, where they can be expressed in SQL."""

_LINES = r"""
texts AS (SELECT doc_id, source, coalesce(text, '') AS text FROM documents),
split_lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM texts)),
lines AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM split_lines)"""

DEDUPLICATED_LINES = f"""
WITH {_LINES},
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM lines)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

DOCUMENT_QUALITY = rf"""
WITH {_LINES},
worded AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
windows AS (
    SELECT doc_id, place, count(*) OVER eight AS width, string_agg(word, ' ') OVER eight AS wording
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE width = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1), range(8) AS t(step)
    GROUP BY doc_id),
judged AS (
    SELECT *, key <> '' AND doc_id > min(doc_id) OVER alike AND count(DISTINCT doc_id) OVER alike
              > greatest(5, 0.005 * count(DISTINCT doc_id) OVER (PARTITION BY source)) AS is_boilerplate
    FROM lines WINDOW alike AS (PARTITION BY source, key)),
line_totals AS (
    SELECT doc_id, count(*) FILTER (key <> '') - count(DISTINCT line) FILTER (key <> '') AS n_dup_lines,
           count(*) FILTER (is_boilerplate) AS n_boilerplate_lines,
           sum(length(line) + 1) FILTER (is_boilerplate) AS lost
    FROM judged GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
           coalesce(n_repeat_words, 0) AS repeated, n_words < 20 OR 100 * repeated > 30 * n_words AS base_failed,
           n_boilerplate_lines, coalesce(length(text) - lost < greatest(50, 0.3 * length(text)), false) AS depleted
    FROM worded JOIN line_totals USING (doc_id) LEFT JOIN repeats USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeated AS n_repeat_words, base_failed,
       NOT base_failed AND NOT depleted AS kept, n_boilerplate_lines, depleted
FROM measured"""
