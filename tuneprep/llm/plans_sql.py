"""Brute-force DuckDB reference queries for the similarity search and clustering plans, without sketches or indexes."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, coalesce(array_to_string(w[i:i + 4], ' '), '') AS shingle
    FROM (SELECT doc_id, w, unnest(generate_series(1, greatest(len(w) - 4, 1))) AS i FROM words)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT is_item, id, lower(replace(text, 'İ', 'i' || chr(775))) AS text
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
    WHERE id IS NOT NULL
), words AS (
    SELECT is_item, id, regexp_extract_all(
        regexp_replace(text, '[\p{Thai}\p{Lao}\p{Myanmar}\p{Khmer}\p{Hiragana}\p{Katakana}\p{Han}]', ' \0 ', 'g'),
        '[\pL\pM\pN]+') AS w
    FROM texts
), items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_shingles
    FROM (SELECT DISTINCT id AS item_id, w[i:i + 4] AS shingle
          FROM (SELECT *, unnest(generate_series(1, greatest(len(w) - 4, 1))) AS i FROM words WHERE is_item)
          WHERE len(w) > 0)
), held AS (
    SELECT DISTINCT id AS doc_id, w[i:i + width - 1] AS shingle
    FROM (SELECT *, unnest(generate_series(1, len(w))) AS i FROM words WHERE NOT is_item),
         (SELECT DISTINCT len(shingle) AS width FROM items)
)
SELECT doc_id, item_id, count(*) AS n_shared, n_shingles, count(*) / n_shingles AS containment
FROM held JOIN items USING (shingle)
GROUP BY doc_id, item_id, n_shingles
HAVING 5 * count(*) >= 4 * n_shingles
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS w
    FROM (SELECT *, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
          FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(w[i:i + 3], ' ') AS shingle
    FROM (SELECT doc_id, w, unnest(generate_series(1, greatest(len(w) - 3, 1))) AS i FROM words WHERE len(w) > 0)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, a.size, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    FROM links
    UNION
    SELECT reached.doc_id, reached.size, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(least_id, doc_id) AS component_id,
       doc_id = component_id AS kept
FROM documents LEFT JOIN (SELECT doc_id, size, min(other) AS least_id FROM reached GROUP BY ALL) USING (doc_id)
"""

_DISTANCE = (
    "list_sum([(v[i] - centre[i]) * (v[i] - centre[i]) FOR i IN range(1, 65)])::BIGINT"
)

VECTOR_CLUSTERS = f"""
WITH RECURSIVE points AS (
    SELECT row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1 AS draw, vec_id,
           [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centres AS (
    SELECT 0 AS moves, draw::INT AS cluster, v AS centre FROM points WHERE draw < 40
    UNION ALL
    SELECT moves + 1, cluster, coalesce(moved, centre)
    FROM centres LEFT JOIN (
        SELECT cluster, list(mean ORDER BY place) AS moved
        FROM (SELECT cluster, place, floor(sum(v[place]) / count(*))::BIGINT AS mean
              FROM (SELECT v, arg_min(cluster, ({_DISTANCE}, cluster)) AS cluster
                    FROM points, centres GROUP BY draw, v),
                   range(1, 65) places(place)
              GROUP BY cluster, place)
        GROUP BY cluster) USING (cluster)
    WHERE moves < 5
), assigned AS (
    SELECT vec_id, cluster, centre, {_DISTANCE} AS distance
    FROM points, centres
    WHERE moves = 5
    QUALIFY row_number() OVER (PARTITION BY draw ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM assigned
"""
