"""Brute-force DuckDB reference queries for tests, covering the training-data logic that plain SQL can express."""

_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.steps, c.steps)]), 0) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

BASE_LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), found AS (
    SELECT doc_id, place,
           CASE WHEN word = 'cc' AND lead(word) OVER later = 'by' THEN 'cc-by'
                ELSE CASE concat_ws(' ', word, lead(word) OVER later, lead(word, 2) OVER later)
                     WHEN 'general public license' THEN 'gpl' WHEN 'all rights reserved' THEN 'reserved' END
           END AS label
    FROM placed
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN found USING (doc_id)
GROUP BY doc_id, n_words
"""

URL_RULINGS = f"""
WITH parsed AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parsed LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), counts AS (
    SELECT lang, gram, count(*) AS f
    FROM (SELECT lang,
                 unnest(flatten([[words[i : i + k] FOR i IN range(1, len(words) - k + 1)] FOR k IN range(3)])) AS gram
          FROM pieces)
    GROUP BY ALL
), candidates AS (
    SELECT lang, gram, f AS a FROM counts WHERE len(gram) >= 2 AND f >= 10
), covers AS (
    SELECT lang, unnest([gram[1:2], gram[2:3]]) AS gram, a FROM candidates WHERE len(gram) = 3
), cuts AS (
    SELECT *, unnest(range(1, len(gram))) AS k
    FROM candidates c
    WHERE NOT EXISTS (FROM covers o WHERE o.lang = c.lang AND o.gram = c.gram AND 100 * o.a >= 50 * c.a)
), weakest AS (
    SELECT c.lang, array_to_string(c.gram, ' ') AS phrase, a, head.f AS l, tail.f AS r,
           CAST(1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f) AS BIGINT) AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.gram = c.gram[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.gram = c.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.gram ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
