"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE words AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place : place + 3], ' ')
        FOR place IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)
    ]) AS shingles FROM words
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

REPEATED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (SELECT *, regexp_replace({_LOWER_TEXT_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
owners AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT *, coalesce(owner <> doc_id, false) AS dropped FROM keyed LEFT JOIN owners USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_LEAKS_SQL = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark WHERE size > 0),
docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
item_windows AS (
    SELECT item_id, unnest([words[place : place + size - 1] FOR place IN range(1, len(words) - size + 2)]) AS phrase
    FROM items
),
doc_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[place : place + size - 1] FOR place IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM items)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM doc_windows JOIN item_windows USING (phrase)
)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

_NEAREST_ENTRIES_SQL = """
nearest{step} AS (
    SELECT vec_id, label, part, point, number,
        list_sum([(point[i] - entry[i]) * (point[i] - entry[i]) FOR i IN range(1, len(point) + 1)]) AS distance
    FROM parts JOIN codebooks{step} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, number) = 1
)"""

_UPDATE_CODEBOOKS_SQL = _NEAREST_ENTRIES_SQL + """,
codebooks{following} AS MATERIALIZED (
    WITH cells AS (SELECT part, number, generate_subscripts(point, 1) AS place, unnest(point) AS x FROM nearest{step}),
    means AS (SELECT part, number, place, floor(sum(x) / count(*))::BIGINT AS mean FROM cells GROUP BY ALL),
    moved AS (SELECT part, number, list(mean ORDER BY place) AS centre FROM means GROUP BY part, number)
    SELECT part, number, coalesce(centre, entry) AS entry FROM codebooks{step} LEFT JOIN moved USING (part, number)
),"""

COMPRESSED_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, label, [floor(4096 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector, len(embedding) // 8 AS width
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
parts AS MATERIALIZED (
    SELECT vec_id, label, part, vector[part * width + 1 : (part + 1) * width] AS point FROM vectors, range(8) t(part)
),
codebooks0 AS MATERIALIZED (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS number, point AS entry
    FROM parts QUALIFY number < 16
),{"".join(_UPDATE_CODEBOOKS_SQL.format(step=step, following=step + 1) for step in range(6))}
{_NEAREST_ENTRIES_SQL.format(step=6)}
SELECT vec_id, string_agg(printf('%02x', number), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(array_to_string(flatten(list(entry ORDER BY part, number)), ',')) FROM codebooks6) codebooks_sha256
FROM nearest6 GROUP BY vec_id, label
"""
