"""DuckDB SQL equivalents of the vector search, clustering and filter audit jobs."""


def _quantise_sql(scale: int) -> str:
    return f"""(
    SELECT vec_id, [floor({scale} * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)"""


NEAREST_VECTORS = f"""
WITH vectors AS {_quantise_sql(1024)},
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10"""


def _assignment_cte(iteration: int) -> str:
    return f"""assigned_{iteration} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance FROM points JOIN centroids_{iteration} USING (axis)
    GROUP BY vec_id, cluster QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""


def _centroid_update_cte(iteration: int) -> str:
    return f"""centroids_{iteration + 1} AS MATERIALIZED (
    SELECT cluster, axis, coalesce(mean, c) AS c FROM centroids_{iteration} LEFT JOIN (
        SELECT cluster, axis, floor(sum(x) / count(*))::BIGINT AS mean
        FROM points JOIN assigned_{iteration} USING (vec_id) GROUP BY ALL
    ) USING (cluster, axis)
)"""


VECTOR_CLUSTERS = f"""
WITH vectors AS (FROM {_quantise_sql(256)} WHERE len(vector) = 64),
points AS MATERIALIZED (SELECT vec_id, unnest(range(64)) AS axis, unnest(vector) AS x FROM vectors),
drawn AS (SELECT vec_id, (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster FROM vectors),
centroids_0 AS (SELECT cluster, axis, x AS c FROM points JOIN drawn USING (vec_id) WHERE cluster < 40),
{", ".join(f"{_assignment_cte(i)}, {_centroid_update_cte(i)}" for i in range(5))}, {_assignment_cte(5)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_5 JOIN (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY axis)) AS centroid_sha256 FROM centroids_5 GROUP BY cluster
) USING (cluster)"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter,
        string_split(filter_order, '')[:step - 1] AS earlier
    FROM orders, range(1, 6) numbers(step) WHERE len(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, [
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ] AS failed FROM texts
), kinds AS (
    SELECT part, failed, quality, toxic, count(*) AS n FROM judged LEFT JOIN labels USING (doc_id) GROUP BY ALL
), figures AS (
    SELECT part, filter_order, step, letter,
        sum(if(NOT fails AND NOT gone, n, 0))::BIGINT AS kept,
        sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
        sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
        sum(if(array_to_string(failed, '') = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(fails AND NOT gone AND quality = 1, n, 0))::BIGINT AS good_lost,
        sum(if(fails AND NOT gone AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM (SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS gone FROM kinds, steps)
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM figures"""
