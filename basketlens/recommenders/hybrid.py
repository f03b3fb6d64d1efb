"""Retrieval stage of the hybrid recommender: purchase histories, neighbour lists, best sellers and candidates."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_list,
    concat,
    desc,
    explode,
    sort_array,
    struct,
)

from basketlens.concurrency import run_concurrently
from basketlens.functions.dates import coalesce_to_epoch
from basketlens.operators.cleaning import filter_purchases
from basketlens.operators.interactions import apply_bm25_weights, score_matrix
from basketlens.operators.joins import global_aggregate
from basketlens.operators.products import item_catalog, popular_items, trending_items
from basketlens.operators.ranking import top_k_per_group
from basketlens.operators.sampling import TEST, TRAIN, leave_last_out, side
from basketlens.operators.text import build_content_vectors
from basketlens.schema import (
    CUSTOMER_ID_COL,
    ITEM_ID_COL,
    LINE_ID_COL,
    ORDER_TIME_COL,
    require_columns,
)
from basketlens.similarity.neighbors import cosine_neighbors
from basketlens.similarity.sparse_kernels import joined_lists
from basketlens.similarity.tiles import to_matrix_entries, fetch_postings
from basketlens.sources.stages import StageStore, checkpointed
from basketlens.sources.storage import materialize, releasing_shuffles

HISTORY_LENGTH = 5
NUM_BEST_SELLERS = 10
# Number of neighbours retrieved per history item and source, for training and for serving.
TRAINING_NEIGHBORS = 20
SERVING_NEIGHBORS = 30

CANDIDATE_SOURCES = ("collab", "content", "popular", "trending")

_LINE_COLUMNS = (
    LINE_ID_COL,
    CUSTOMER_ID_COL,
    ITEM_ID_COL,
    ORDER_TIME_COL,
    "product_name",
    "quantity",
    "placed_price",
    "extended_price",
)


def split_holdout(
    lines: DataFrame, store: StageStore = checkpointed
) -> tuple[DataFrame, DataFrame]:
    """Split the purchases in ``lines`` into train and test sets, holding out each customer's latest line."""
    require_columns(lines, [*_LINE_COLUMNS, "order_status"])
    split = store(
        "split",
        lambda: leave_last_out(
            filter_purchases(lines).select(*_LINE_COLUMNS, "order_status")
        ),
    )
    return side(split, TRAIN), side(split, TEST)


def get_recent_history(lines: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Return each customer's latest ``length`` lines, with ``seq_no`` 1 for the oldest. Repeat purchases are kept."""
    recent_lines = top_k_per_group(
        lines,
        [CUSTOMER_ID_COL],
        [coalesce_to_epoch(ORDER_TIME_COL).desc(), desc(LINE_ID_COL)],
        length,
        "_age",
    )
    seq_no = F.max("_age").over(Window.partitionBy(CUSTOMER_ID_COL)) - col("_age") + 1
    return recent_lines.select(
        CUSTOMER_ID_COL, seq_no.alias("seq_no"), LINE_ID_COL, ITEM_ID_COL
    )


@dataclass(frozen=True)
class RetrievalSignals:
    """Tables that the hybrid recommender derives from the training lines before the ranking stage."""

    history: DataFrame
    catalog: DataFrame
    popular: DataFrame
    trending: DataFrame
    collab_vectors: DataFrame
    collab_neighbors: DataFrame
    content_vectors: DataFrame
    content_neighbors: DataFrame


def _build_collaborative_vectors(train: DataFrame) -> DataFrame:
    """Build item vectors of BM25 weights over customers.

    Falls back to raw scores if no customer has a positive weight for more than one item.
    """
    interactions = materialize(score_matrix(train))
    weighted = materialize(apply_bm25_weights(interactions).filter(col("weight") > 0))
    no_cooccurrence = (
        weighted.groupBy(CUSTOMER_ID_COL).count().filter(col("count") > 1).isEmpty()
    )
    return to_matrix_entries(
        interactions if no_cooccurrence else weighted, ITEM_ID_COL, CUSTOMER_ID_COL
    )


def learn_signals(
    train: DataFrame,
    stop_words: Collection[str],
    n_neighbors: int = SERVING_NEIGHBORS,
    store: StageStore = checkpointed,
) -> RetrievalSignals:
    """Compute the retrieval signals concurrently, keeping up to ``n_neighbors`` neighbours per item."""

    def build_collab_signals() -> tuple[DataFrame, DataFrame]:
        vectors = store("collab_vectors", lambda: _build_collaborative_vectors(train))
        return vectors, store(
            "collab_neighbors", lambda: cosine_neighbors(vectors, n_neighbors)
        )

    def build_content_signals() -> tuple[DataFrame, DataFrame, DataFrame]:
        items = store("catalog", lambda: item_catalog(train))
        vectors = store(
            "content_vectors",
            lambda: to_matrix_entries(
                build_content_vectors(items, stop_words), ITEM_ID_COL, "dimension"
            ),
        )
        return (
            items,
            vectors,
            store("content_neighbors", lambda: cosine_neighbors(vectors, n_neighbors)),
        )

    with releasing_shuffles(train.sparkSession):
        collab_signals, (catalog, *content_signals), history, popular, trending = (
            run_concurrently(
                train.sparkSession,
                build_collab_signals,
                build_content_signals,
                lambda: store("history", lambda: get_recent_history(train)),
                lambda: store(
                    "popular", lambda: popular_items(train, NUM_BEST_SELLERS)
                ),
                lambda: store(
                    "trending", lambda: trending_items(train, NUM_BEST_SELLERS)
                ),
            )
        )
    return RetrievalSignals(
        history, catalog, popular, trending, *collab_signals, *content_signals
    )


def ranked_items_subquery(ranked_items: DataFrame) -> Column:
    """Return a scalar subquery that collects the top best-seller item IDs into an array ordered by rank."""
    entries = sort_array(collect_list(struct("rank", ITEM_ID_COL)))
    return global_aggregate(
        ranked_items.filter(col("rank") <= NUM_BEST_SELLERS), entries[ITEM_ID_COL]
    )


def build_candidate_lists(
    signals: RetrievalSignals, n_neighbors: int, customers: DataFrame | None = None
) -> DataFrame:
    """Return one row per customer with a candidate array for each source.

    ``items`` is the union of those arrays, excluding history items. All arrays are small by construction.
    """
    history = signals.history
    if customers is not None:
        history = history.join(
            customers.select(CUSTOMER_ID_COL).distinct(), CUSTOMER_ID_COL, "left_semi"
        )
    neighbor_tables = {
        "collab": signals.collab_neighbors,
        "content": signals.content_neighbors,
    }
    collab, content = (
        table.filter(col("rank") <= n_neighbors)
        .select("id", "other")
        .toDF("feature", source)
        for source, table in neighbor_tables.items()
    )
    neighbors = collab.unionByName(content, allowMissingColumns=True)
    dtypes = dict(history.dtypes)
    n_history_rows, n_neighbor_rows = run_concurrently(
        history.sparkSession, history.count, neighbors.count
    )
    candidate_lists = fetch_postings(
        history.groupBy(col(CUSTOMER_ID_COL).alias("id")).agg(
            collect_list(ITEM_ID_COL).alias("features")
        ),
        neighbors.groupBy("feature").agg(
            *(collect_list(source).alias(source) for source in neighbor_tables)
        ),
        n_history_rows * len(neighbor_tables) * n_neighbors,
        n_neighbor_rows,
        partial(joined_lists, names=list(neighbor_tables)),
        ", ".join(
            [
                f"id {dtypes[CUSTOMER_ID_COL]}",
                *(
                    f"{name} array<{dtypes[ITEM_ID_COL]}>"
                    for name in ("features", *neighbor_tables)
                ),
            ]
        ),
    ).toDF(CUSTOMER_ID_COL, "bought", *neighbor_tables)
    candidate_lists = candidate_lists.withColumns(
        {
            "popular": ranked_items_subquery(signals.popular),
            "trending": ranked_items_subquery(signals.trending),
        }
    )
    return candidate_lists.withColumn(
        "items", array_except(concat(*CANDIDATE_SOURCES), "bought")
    )


def generate_candidates(
    signals: RetrievalSignals, n_neighbors: int = TRAINING_NEIGHBORS
) -> DataFrame:
    """Return one row per (customer, candidate item) for customers with a history, with a flag per source.

    History items are excluded after the lists are truncated. Older purchases can still appear as candidates.
    """
    source_flags = (
        array_contains(source, col(ITEM_ID_COL)).alias(f"from_{source}")
        for source in CANDIDATE_SOURCES
    )
    return (
        build_candidate_lists(signals, n_neighbors)
        .withColumn(ITEM_ID_COL, explode("items"))
        .select(CUSTOMER_ID_COL, ITEM_ID_COL, *source_flags)
    )
