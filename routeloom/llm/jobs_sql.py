"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS w
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))])
                   AS shingle
        FROM words WHERE len(w) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL
    ), shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS overlap
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * overlap >= 90 * (x.n + y.n - overlap)
    ), reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, b FROM reach JOIN links ON a = other
    )
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size
    FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

BEST_MATCHING_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS v
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, CAST(list_dot_product(q.v, c.v) AS BIGINT) AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 5
"""
