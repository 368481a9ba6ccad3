"""DuckDB reference SQL for the corpus queries that can be expressed in SQL. Tests use it to check query results."""

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, coalesce(rules.verdict, 'allow') AS verdict
FROM parts
LEFT JOIN rules ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""

_ASSIGN_CLUSTERS_CTE = """assigned_{turn} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM cells JOIN centroids_{turn} USING (axis)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_UPDATE_CENTROIDS_CTE = """centroids_{following} AS MATERIALIZED (
    SELECT cluster, axis, coalesce(mean, c) AS c
    FROM centroids_{turn} LEFT JOIN (
        SELECT cluster, axis, (sum(x) // count(*) - (sum(x) % count(*) < 0)::INT)::BIGINT AS mean
        FROM cells JOIN assigned_{turn} USING (vec_id)
        GROUP BY cluster, axis
    ) USING (cluster, axis)
)"""

_KMEANS_ITERATION_CTES = ", ".join(
    cte.format(turn=iteration, following=iteration + 1)
    for iteration in range(10)
    for cte in (_ASSIGN_CLUSTERS_CTE, _UPDATE_CENTROIDS_CTE)
)

EMBEDDING_CLUSTERS_SQL = f"""
WITH kept AS MATERIALIZED (
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), cells AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS axis, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x FROM kept
), seeds AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster FROM kept
), centroids_0 AS (
    SELECT cluster, axis, x AS c FROM seeds JOIN cells USING (vec_id) WHERE cluster < 8
), {_KMEANS_ITERATION_CTES}, {_ASSIGN_CLUSTERS_CTE.format(turn=10)}, digests AS (
    SELECT cluster, sha256(string_agg(c::VARCHAR, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids_10
    GROUP BY cluster
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_10 JOIN digests USING (cluster)
"""
