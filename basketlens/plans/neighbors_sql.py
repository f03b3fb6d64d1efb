"""DuckDB SQL equivalents of the queries in ``neighbors``, using brute-force neighbor search."""

from basketlens.plans.business_sql import ITEM_CATALOG
from basketlens.plans.inputs_sql import (
    LINE_SCORE,
    PURCHASES,
    cosine_similarity_sql,
    nearest,
    row_number_sql,
    tfidf_sql,
    total,
)
from basketlens.plans.preparation_sql import RATING_MATRIX


def score_matrix_sql(lines_query: str) -> str:
    """Build a query that sums line scores per customer-item pair and keeps the positive totals."""
    return f"""
    SELECT customer_id, catalog_entry_id, sum({LINE_SCORE}) AS weight
    FROM ({lines_query}) GROUP BY 1, 2 HAVING weight > 1e-9
    """


def bm25_sql(matrix_query: str, corpus_col: str) -> str:
    """Build a query that applies BM25 weighting, using the distinct count of ``corpus_col`` as the document count."""
    return f"""
    WITH cells AS (SELECT * RENAME (weight AS v) FROM ({matrix_query})),
    counted AS (
        SELECT *, (SELECT count(DISTINCT {corpus_col}) FROM cells) AS n,
               count(*) OVER (PARTITION BY catalog_entry_id) AS df,
               sum(v) OVER (PARTITION BY customer_id) AS dl,
               (SELECT sum(v) / nullif(count(DISTINCT customer_id), 0) FROM cells) AS avgdl
        FROM cells)
    SELECT customer_id, catalog_entry_id, ln(greatest((n - df + 0.5) / (df + 0.5), 1)) AS idf,
           idf * v * 2.2 / (v + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS weight
    FROM counted
    """


def content_vectors_sql(catalog_query: str) -> str:
    """Build a query for item feature vectors: the TF-IDF of the product name and the min-max scaled price."""
    name_tfidf_query = tfidf_sql(
        "SELECT catalog_entry_id, product_name FROM priced", r"[\p{L}\p{N}_]{2,}", 5000
    )
    return f"""
    WITH priced AS (
        SELECT *, (price - min(price) OVER ()) / nullif(max(price) OVER () - min(price) OVER (), 0) AS scaled
        FROM ({catalog_query}))
    SELECT id AS catalog_entry_id, term AS dimension, weight FROM ({name_tfidf_query})
    UNION ALL SELECT catalog_entry_id, '#price', if(scaled >= 1e-12, scaled, 0) FROM priced
    """


def _cosine_neighbors_sql(matrix_query: str, id_col: str, feature_col: str) -> str:
    return nearest(
        cosine_similarity_sql(
            f"SELECT {id_col}, {feature_col}, weight FROM ({matrix_query})"
        ),
        id_col,
        5,
    )


def _jaccard_neighbors_sql(id_col: str, feature_col: str) -> str:
    pairs_query = f"""
    WITH members AS (
        SELECT {id_col} AS id, {feature_col} AS feature, count(*) OVER (PARTITION BY {id_col}) AS size
        FROM ({PURCHASES}) GROUP BY 1, 2)
    SELECT a.id, b.id AS other, count(*) / (a.size + b.size - count(*)) AS similarity, count(*) AS n_shared
    FROM members a JOIN members b USING (feature) GROUP BY a.id, b.id, a.size, b.size
    """
    return nearest(pairs_query, id_col, 5)


SCORE_MATRIX = score_matrix_sql(PURCHASES)

INTERACTION_SCORES = f"""
SELECT customer_id, catalog_entry_id, if(abs(sum({LINE_SCORE})) <= 1e-9, 0, sum({LINE_SCORE})) AS score,
       coalesce(sum(quantity), 0) AS qty, {total("extended_price")} AS spend
FROM ({PURCHASES}) GROUP BY 1, 2
"""

MATRIX_PREVIEW = f"""
WITH cells AS ({INTERACTION_SCORES}),
buyers AS (
    SELECT customer_id, {row_number_sql("round(sum(score), 6) DESC, customer_id")} AS customer_rank FROM cells GROUP BY 1),
goods AS (
    SELECT catalog_entry_id, {row_number_sql("round(sum(score), 6) DESC, catalog_entry_id")} AS item_rank FROM cells GROUP BY 1),
corner AS (
    SELECT * FROM cells JOIN buyers USING (customer_id) JOIN goods USING (catalog_entry_id)
    WHERE customer_rank <= 10 AND item_rank <= 10),
grid AS (SELECT DISTINCT a.customer_id, b.catalog_entry_id, a.customer_rank, b.item_rank FROM corner a, corner b)
SELECT grid.*, coalesce(score, 0) AS score FROM grid LEFT JOIN cells USING (customer_id, catalog_entry_id)
"""

BM25_WEIGHTS = bm25_sql(SCORE_MATRIX, "customer_id")

ITEM_NEIGHBORS_COSINE = _cosine_neighbors_sql(
    SCORE_MATRIX, "catalog_entry_id", "customer_id"
)

ITEM_NEIGHBORS_JACCARD = _jaccard_neighbors_sql("catalog_entry_id", "customer_id")

ITEM_NEIGHBORS_BM25 = _cosine_neighbors_sql(
    BM25_WEIGHTS, "catalog_entry_id", "customer_id"
)

IMPLICIT_ITEM_NEIGHBORS = _cosine_neighbors_sql(
    RATING_MATRIX, "catalog_entry_id", "customer_id"
)

CUSTOMER_NEIGHBORS_COSINE = _cosine_neighbors_sql(
    SCORE_MATRIX, "customer_id", "catalog_entry_id"
)

CUSTOMER_NEIGHBORS_JACCARD = _jaccard_neighbors_sql("customer_id", "catalog_entry_id")

CUSTOMER_NEIGHBORS_BM25 = _cosine_neighbors_sql(
    bm25_sql(SCORE_MATRIX, "catalog_entry_id"), "customer_id", "catalog_entry_id"
)

CONTENT_VECTORS = content_vectors_sql(ITEM_CATALOG)

CONTENT_SIMILAR_ITEMS = f"""
SELECT near.*, product_name, price
FROM ({_cosine_neighbors_sql(CONTENT_VECTORS, "catalog_entry_id", "dimension")}) near
JOIN ({ITEM_CATALOG}) item ON item.catalog_entry_id = neighbor_id
"""
