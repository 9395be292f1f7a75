"""DuckDB reference queries for the results, or their exact columns, on views of the same tables."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), '')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
