"""Brute-force DuckDB SQL reference implementations of the jobs in `queries`."""

_FOLDED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_FOLDED_TEXT = _FOLDED.format("coalesce(text, '')")

BENCHMARK_CONTAMINATION = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_FOLDED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, row_number() OVER () AS item_row,
        regexp_extract_all({_FOLDED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 13) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, item_row, width, unnest(range(len(words) - width + 1)) AS item_start,
        unnest([array_to_string(words[i + 1:i + width], ' ')
            FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM items WHERE width > 0
), doc_windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS doc_start,
        unnest([array_to_string(words[i + 1:i + width], ' ')
            FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM item_windows)
), occurrences AS (
    FROM doc_windows JOIN item_windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM (SELECT *, unnest(range(doc_start, doc_start + width)) AS place FROM occurrences)
    GROUP BY doc_id
), matches AS (
    SELECT doc_id, count(*) + width - 1 AS length
    FROM (
        SELECT *, doc_start - item_start AS shift, doc_start - row_number() OVER (
            PARTITION BY doc_id, item_row, doc_start - item_start ORDER BY doc_start) AS run
        FROM occurrences
    )
    GROUP BY doc_id, item_row, width, shift, run
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated,
    (SELECT coalesce(max(length), 0) FROM matches m WHERE m.doc_id = docs.doc_id) AS longest_match
FROM docs LEFT JOIN hits USING (doc_id)
"""

_STRIPPED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

SHARED_LINES = f"""
WITH lines AS (
    SELECT *, {_FOLDED.format(_STRIPPED_LINE)} AS key
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    )
), shared AS (
    SELECT key, max(doc_id) AS keeper
    FROM lines WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY number) FILTER (coalesce(doc_id = keeper, true)), ''
    )) AS kept_sha256
FROM lines LEFT JOIN shared USING (key)
GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i + 1:i + 5], ' ')
        FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all({_FOLDED_TEXT}, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
