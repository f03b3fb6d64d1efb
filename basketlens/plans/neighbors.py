"""Queries for the interaction matrix and for purchase-based and content-based nearest neighbors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import interactions, text
from basketlens.operators.products import item_catalog
from basketlens.plans import inputs
from basketlens.recommenders.content import similar_items
from basketlens.schema import CUSTOMER_ID_COL, ITEM_ID_COL
from basketlens.similarity.neighbors import (
    approximate_cosine_neighbors,
    cosine_neighbors,
    jaccard_neighbors,
    to_neighbor_table,
)
from basketlens.similarity.tiles import to_matrix_entries
from basketlens.sources.storage import new_scratch_path
from basketlens.sources.tables import write_parquet

NUM_NEIGHBORS = 5


def _build_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.score_matrix(inputs.purchases(spark, data_dir))


def _find_cosine_neighbors(
    matrix_df: DataFrame, id_col: str, feature_col: str
) -> DataFrame:
    return to_neighbor_table(
        cosine_neighbors(
            to_matrix_entries(matrix_df, id_col, feature_col), NUM_NEIGHBORS
        ),
        id_col,
    )


def _find_jaccard_neighbors(
    lines_df: DataFrame, id_col: str, feature_col: str
) -> DataFrame:
    return to_neighbor_table(
        jaccard_neighbors(
            lines_df.select(id_col, feature_col).toDF("id", "feature"), NUM_NEIGHBORS
        ),
        id_col,
    )


def interaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the implicit feedback score, quantity and spend per customer-item pair."""
    return interactions.interaction_scores(inputs.purchases(spark, data_dir))


def matrix_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction scores of the top ten customers for the top ten items."""
    return interactions.matrix_preview(interaction_scores(spark, data_dir))


def bm25_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply BM25 to the interactions to downweight popular items and high-volume customers."""
    return interactions.apply_bm25_weights(_build_score_matrix(spark, data_dir))


def item_neighbors_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's five nearest neighbors by cosine similarity of interaction scores."""
    return _find_cosine_neighbors(
        _build_score_matrix(spark, data_dir), ITEM_ID_COL, CUSTOMER_ID_COL
    )


def item_neighbors_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's five nearest neighbors by Jaccard similarity of customer sets."""
    return _find_jaccard_neighbors(
        inputs.purchases(spark, data_dir), ITEM_ID_COL, CUSTOMER_ID_COL
    )


def item_neighbors_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's five nearest neighbors by cosine similarity of BM25 weights."""
    return _find_cosine_neighbors(
        bm25_weights(spark, data_dir), ITEM_ID_COL, CUSTOMER_ID_COL
    )


def implicit_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's five nearest neighbors by cosine similarity of the cleaned lines' implicit ratings."""
    return _find_cosine_neighbors(
        interactions.rating_matrix(inputs.cleaned_lines(spark, data_dir)),
        ITEM_ID_COL,
        CUSTOMER_ID_COL,
    )


def customer_neighbors_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's five nearest neighbors by cosine similarity of interaction scores."""
    return _find_cosine_neighbors(
        _build_score_matrix(spark, data_dir), CUSTOMER_ID_COL, ITEM_ID_COL
    )


def customer_neighbors_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's five nearest neighbors by Jaccard similarity of purchased item sets."""
    return _find_jaccard_neighbors(
        inputs.purchases(spark, data_dir), CUSTOMER_ID_COL, ITEM_ID_COL
    )


def customer_neighbors_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's five nearest neighbors by cosine similarity of BM25 weights, with items as the corpus."""
    return _find_cosine_neighbors(
        interactions.apply_bm25_weights(
            _build_score_matrix(spark, data_dir), corpus=ITEM_ID_COL
        ),
        CUSTOMER_ID_COL,
        ITEM_ID_COL,
    )


def approx_customer_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each customer's five nearest neighbors at lower cost, with at least 90% overall recall."""
    entries_df = to_matrix_entries(
        _build_score_matrix(spark, data_dir), CUSTOMER_ID_COL, ITEM_ID_COL
    )
    return to_neighbor_table(
        approximate_cosine_neighbors(entries_df, NUM_NEIGHBORS), CUSTOMER_ID_COL
    )


def content_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector for each catalog item from the TF-IDF of its name and its scaled price."""
    return text.build_content_vectors(
        item_catalog(inputs.valid_lines(spark, data_dir)),
        inputs.stop_words(spark, data_dir),
    )


def content_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's five nearest neighbors by name and price, write them to Parquet and read them back."""
    catalog_df = item_catalog(inputs.valid_lines(spark, data_dir))
    neighbors_df = similar_items(
        catalog_df, inputs.stop_words(spark, data_dir), NUM_NEIGHBORS
    )
    return write_parquet(
        neighbors_df, new_scratch_path(spark, "content"), "content_neighbors"
    )
