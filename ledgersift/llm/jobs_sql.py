"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. They use no indexes or hashing."""

URL_VERDICTS_SQL = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

_LINES_SQL = r"""
    SELECT doc_id, source, text, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
"""

LINE_DEDUP_SQL = rf"""
WITH lines AS ({_LINES_SQL}), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D\p{{Han}}]+|\p{{Han}}')) AS size
    FROM lines WHERE trimmed <> ''
), ahead AS (
    SELECT doc_id, number, list(trimmed) OVER next_three AS texts, list(number) OVER next_three AS places,
           list(size) OVER next_three AS sizes
    FROM filled
    WINDOW next_three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, number, texts[1:width] AS run, places[1:width] AS numbers
    FROM ahead, range(1, 4) AS widths(width)
    WHERE width <= len(texts) AND (width = 3 OR list_sum(sizes[1:width]) >= 50)
), later AS (
    SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(numbers) AS number, true AS gone FROM later
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
           list(number::INT ORDER BY number) FILTER (gone) AS numbers
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(numbers, []) AS removed_lines, coalesce(len(numbers), 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

QUALITY_VERDICTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), repeated AS (
    SELECT * FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeat_words
    FROM (SELECT doc_id, unnest(range(place - 4, place + 1)) AS covered FROM repeated) GROUP BY doc_id
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size,
           regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]', '', 'g'), '[0-9]', '0', 'g') AS normal
    FROM ({_LINES_SQL}) WHERE size > 0
), judged AS (
    SELECT *, count(DISTINCT text) OVER (PARTITION BY source, normal) > 3 AS gone FROM lines
), by_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines, count(*) FILTER (gone) AS gone_lines,
           sum(size) FILTER (gone) AS gone_words
    FROM judged GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols, coalesce(dup_lines, 0) AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words, coalesce(gone_lines, 0) AS n_removed_lines,
           coalesce(gone_words, 0)::BIGINT AS n_removed_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           n_removed_words > 0 AND n_words - n_removed_words < greatest(10, n_words / 2) AS depleted
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN by_document USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR depleted) AS kept, depleted, n_removed_lines, n_removed_words
FROM measured
"""
