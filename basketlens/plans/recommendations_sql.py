"""DuckDB SQL equivalents of the ``recommendations`` queries that do not need a trained model."""

from basketlens.plans.business_sql import (
    best_sellers_sql,
    item_catalog_sql,
    last_30_days_sql,
)
from basketlens.plans.inputs_sql import (
    LINE_TIME,
    SOLD_LINES,
    cosine_similarity_sql,
    nearest,
    row_number_sql,
)
from basketlens.plans.neighbors_sql import (
    bm25_sql,
    content_vectors_sql,
    score_matrix_sql,
)
from basketlens.plans.preparation_sql import SPLIT_BY_CUSTOMER, SPLIT_PURCHASES


def item_cf_scores_sql(lines: str) -> str:
    """Build SQL for all positive item-based CF scores, excluding items the customer has already purchased."""
    return f"""
    WITH owned AS (SELECT catalog_entry_id, customer_id, count(*)::DOUBLE AS n FROM ({lines}) GROUP BY 1, 2)
    SELECT * FROM (SELECT customer_id, other AS catalog_entry_id, sum(similarity) AS score
                   FROM owned JOIN ({cosine_similarity_sql("FROM owned")}) ON id = owned.catalog_entry_id GROUP BY 1, 2)
    ANTI JOIN owned USING (customer_id, catalog_entry_id)
    """


def _top_10_sql(scores: str) -> str:
    return f"""
    SELECT customer_id, {row_number_sql("round(score, 9) DESC, catalog_entry_id", "customer_id")} AS rank, catalog_entry_id, score
    FROM ({scores}) QUALIFY rank <= 10
    """


ITEM_CF_RECOMMENDATIONS = _top_10_sql(item_cf_scores_sql(SOLD_LINES))

ITEM_CF_EVALUATION = f"""
WITH lines AS ({SPLIT_BY_CUSTOMER}),
train AS (SELECT * FROM lines WHERE split = 'train'),
sated AS (
    SELECT customer_id FROM train GROUP BY 1
    HAVING count(DISTINCT catalog_entry_id) = (SELECT count(DISTINCT catalog_entry_id) FROM train)),
wanted AS (
    SELECT DISTINCT customer_id, catalog_entry_id FROM lines WHERE split = 'test' AND customer_id NOT IN (FROM sated))
SELECT count(*) AS n_customers, avg(hits / 10) AS precision_at_10, avg(hits / n) AS recall_at_10
FROM (SELECT count(rank) AS hits, count(*) AS n
      FROM wanted LEFT JOIN ({_top_10_sql(item_cf_scores_sql("FROM train"))}) USING (customer_id, catalog_entry_id)
      GROUP BY customer_id)
"""

_HOLDOUT_CTES = f"""
lines AS ({SPLIT_PURCHASES}),
train AS (SELECT * FROM lines WHERE split = 'train'),
truth AS (SELECT customer_id, catalog_entry_id FROM lines WHERE split = 'test'),
history AS (
    SELECT customer_id, {row_number_sql(f"{LINE_TIME}, line_item_id", "customer_id")} AS seq_no, line_item_id, catalog_entry_id
    FROM (SELECT * FROM train QUALIFY {row_number_sql(f"{LINE_TIME} DESC, line_item_id DESC", "customer_id")} <= 5))
"""

RECENT_HISTORY = f"WITH {_HOLDOUT_CTES} SELECT * FROM history"


def _retrieval_ctes_sql(n_neighbors: int) -> str:
    return f"""
    {_HOLDOUT_CTES},
    scores AS ({score_matrix_sql("FROM train")}),
    by_bm25 AS ({cosine_similarity_sql(f"SELECT catalog_entry_id, customer_id, weight FROM ({bm25_sql('FROM scores', 'customer_id')})")}),
    collab AS (
        SELECT * FROM by_bm25 WHERE EXISTS (FROM by_bm25 WHERE id <> other)
        UNION ALL SELECT * FROM ({cosine_similarity_sql("SELECT catalog_entry_id, customer_id, weight FROM scores")})
        WHERE NOT EXISTS (FROM by_bm25 WHERE id <> other)),
    items AS ({item_catalog_sql("FROM train")}),
    content AS ({cosine_similarity_sql(content_vectors_sql("FROM items"))}),
    popular AS ({best_sellers_sql("FROM train", 10)}),
    trending AS ({best_sellers_sql(last_30_days_sql("FROM train"), 10)}),
    named(customer_id, catalog_entry_id, source) AS (
        SELECT customer_id, neighbor_id, 'collab'
        FROM history JOIN ({nearest("FROM collab", "catalog_entry_id", n_neighbors)}) USING (catalog_entry_id)
        UNION ALL SELECT customer_id, neighbor_id, 'content'
        FROM history JOIN ({nearest("FROM content", "catalog_entry_id", n_neighbors)}) USING (catalog_entry_id)
        UNION ALL SELECT customer_id, popular.catalog_entry_id, 'popular' FROM history, popular
        UNION ALL SELECT customer_id, trending.catalog_entry_id, 'trending' FROM history, trending),
    candidates AS (
        SELECT customer_id, catalog_entry_id, bool_or(source = 'collab') AS from_collab,
               bool_or(source = 'content') AS from_content, bool_or(source = 'popular') AS from_popular,
               bool_or(source = 'trending') AS from_trending
        FROM named ANTI JOIN history USING (customer_id, catalog_entry_id) GROUP BY 1, 2)
    """


HYBRID_CANDIDATES = f"WITH {_retrieval_ctes_sql(20)} SELECT * FROM candidates"

SERVING_CANDIDATES = f"WITH {_retrieval_ctes_sql(30)} SELECT * FROM candidates"

RANKER_TRAINING_SET = f"""
WITH {_retrieval_ctes_sql(20)},
pairs AS (
    SELECT customer_id, catalog_entry_id FROM candidates
    UNION SELECT * FROM truth WHERE customer_id IN (SELECT customer_id FROM candidates)),
comparisons AS (
    SELECT customer_id, pairs.catalog_entry_id AS id, history.catalog_entry_id AS other
    FROM pairs JOIN history USING (customer_id)),
similarities AS (
    SELECT customer_id, id AS catalog_entry_id,
           max(coalesce(collab.similarity, 0)) AS collab_max, avg(coalesce(collab.similarity, 0)) AS collab_mean,
           max(coalesce(content.similarity, 0)) AS content_max, avg(coalesce(content.similarity, 0)) AS content_mean
    FROM comparisons LEFT JOIN collab USING (id, other) LEFT JOIN content USING (id, other) GROUP BY 1, 2),
habits AS (
    SELECT customer_id, avg(price) AS usual
    FROM (SELECT DISTINCT customer_id, catalog_entry_id FROM history) JOIN items USING (catalog_entry_id) GROUP BY 1),
offers AS (
    SELECT similarities.*, usual, coalesce(price, (SELECT avg(price) FROM items)) AS asked
    FROM similarities JOIN habits USING (customer_id) LEFT JOIN items USING (catalog_entry_id))
SELECT offers.* EXCLUDE (usual, asked),
       coalesce(1 / (popular.rank + 1), 0) AS pop_inv_rank, coalesce(1 / (trending.rank + 1), 0) AS trend_inv_rank,
       coalesce(asked, 0) AS price_cand, coalesce(usual, 0) AS user_avg_price,
       if(abs(asked - usual) >= 1e-9, abs(asked - usual), 0) AS price_diff,
       coalesce(asked / nullif(usual + 1e-9, 0), 0) AS price_ratio, (truth.customer_id IS NOT NULL)::INTEGER AS label
FROM offers LEFT JOIN popular USING (catalog_entry_id) LEFT JOIN trending USING (catalog_entry_id)
LEFT JOIN truth USING (customer_id, catalog_entry_id)
"""

BASELINE_HIT_RATES = f"""
WITH {_HOLDOUT_CTES},
served AS (SELECT * FROM truth WHERE customer_id IN (SELECT customer_id FROM train)),
charts AS (
    SELECT 'popular' AS model, * FROM ({best_sellers_sql("FROM train", 20)})
    UNION ALL SELECT 'trending', * FROM ({best_sellers_sql(last_30_days_sql("FROM train"), 20)})),
settings AS (SELECT * FROM (VALUES ('popular'), ('trending')) m(model), (VALUES (5), (10), (20)) c(k))
SELECT model, k, count(customer_id) AS n_customers,
       count(*) FILTER (WHERE rank <= k) / nullif(n_customers, 0) AS hit_rate,
       sum(if(rank <= k, 1 / rank, 0)) / nullif(n_customers, 0) AS mrr
FROM settings LEFT JOIN served ON true LEFT JOIN charts USING (model, catalog_entry_id) GROUP BY 1, 2
"""
