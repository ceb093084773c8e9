"""Brute-force DuckDB reference implementations of the corpus queries that are expressible in SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[n:n + least(len(words), 10) - 1], ' ')
                   FOR n IN range(1, greatest(len(words) - 9, 1) + 1)]) AS passage
    FROM texts WHERE kind = 'item' AND len(words) > 0
), passages AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[n:n + size - 1], ' ')
                   FOR n IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE kind = 'document'
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id WHERE kind = 'document'
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
           list_inner_product(asking.vector, offered.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS offered ON asking.vec_id <> offered.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(rule) DESC) = 1
"""
