"""Independent DuckDB reference queries for the output columns determined solely by the input."""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT_SQL = "coalesce(text, '')"
_WHITESPACE_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_NORMALIZED_WORDS_SQL = rf"regexp_extract_all({_ASCII_LOWER_SQL.format(_TEXT_SQL)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

LONGEST_SITE_RULE = f"""
WITH sites(site, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'),
           ('com', '/fr/'), ('com', '/de/')
),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) AS url
    FROM pages
),
urls AS (SELECT page_id, {_ASCII_LOWER_SQL.format("url.h")} AS host, url.p AS path FROM parts)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM urls LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY ALL
"""

TEXT_COUNTS = rf"""
WITH parts AS (
    SELECT doc_id, {_TEXT_SQL} AS text, {_WHITESPACE_WORDS_SQL.format(_TEXT_SQL)} AS words,
           list_filter(string_split({_TEXT_SQL}, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER doc || ' ' || lead(word, 2) OVER doc AS run
    FROM words
    WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1), range(3) AS s(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN repeated USING (doc_id)
"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE
parts AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL.format(_ASCII_LOWER_SQL.format(_TEXT_SQL))} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER doc, lead(word, 2) OVER doc) AS run
    FROM words
    WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word, 2) OVER doc IS NOT NULL
),
sizes AS (
    SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n_shared
    FROM shingles AS a JOIN shingles AS b ON a.run = b.run AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a.doc_id, other
    FROM shared JOIN sizes AS a USING (doc_id) JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * n_shared >= 90 * (a.n + b.n - n_shared)
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(origin) FROM reached WHERE doc_id = sizes.doc_id) AS component_id
FROM sizes
"""

BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
phrases AS (
    SELECT item_id, n, words[place] AS word, words[place : place + n - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS place FROM items WHERE n > 0)
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM words
),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + n)) AS hit
    FROM ahead JOIN phrases USING (word)
    WHERE run[1 : n] = phrase
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY ALL
"""
