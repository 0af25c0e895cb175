"""DuckDB reference implementations of the corpus queries expressible in SQL, used for expected results in tests."""

from string import ascii_lowercase, ascii_uppercase

_CASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_WORDS_EXPR = rf"regexp_extract_all(translate(coalesce(text, ''), {_CASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, {_WORDS_EXPR} AS words, least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
),
windows AS (
    SELECT item, width,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
    FROM items
),
runs AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
    FROM docs, (SELECT DISTINCT width FROM items)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list(DISTINCT item ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (width, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

REPEATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(own) AS line, unnest(range(len(own))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS own FROM documents)
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_CASE_TRANSLATE_ARGS}) AS key
    FROM lines
),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
