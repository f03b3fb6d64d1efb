"""Brute-force DuckDB SQL for the embedding neighbor search and the latent factor model's popularity baseline."""

from basketlens.plans.inputs_sql import nearest, row_number_sql
from basketlens.plans.preparation_sql import SPLIT_INTERACTIONS

EMBEDDING_COSINES = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x <> 0]) > 0)
SELECT a.vec_id AS id, b.vec_id AS other, list_cosine_similarity(a.vector, b.vector) AS similarity
FROM usable a, usable b
"""

EMBEDDING_NEIGHBORS = nearest(EMBEDDING_COSINES, "vec_id", 5)

POPULARITY_BASELINE = f"""
WITH cells AS ({SPLIT_INTERACTIONS}),
train AS (SELECT * FROM cells WHERE split = 'train'),
test AS (SELECT * FROM cells WHERE split = 'test'),
offers AS (
    SELECT * FROM (SELECT DISTINCT customer_id FROM test),
                  (SELECT catalog_entry_id, count(*) AS n FROM train GROUP BY 1)),
lists AS (
    SELECT *, {row_number_sql("n DESC, catalog_entry_id", "customer_id")} AS rank
    FROM offers ANTI JOIN train USING (customer_id, catalog_entry_id) QUALIFY rank <= 10)
SELECT count(*) AS n_customers, avg(hits / 10) AS baseline_precision, avg(hits / wanted) AS baseline_recall
FROM (SELECT count(rank) AS hits, count(*) AS wanted
      FROM test LEFT JOIN lists USING (customer_id, catalog_entry_id) GROUP BY customer_id)
"""
