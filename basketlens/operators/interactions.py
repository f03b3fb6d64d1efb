"""Sparse customer-item interaction matrices in coordinate (COO) format, with one row per entry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    struct,
    try_element_at,
)

from basketlens.functions.numbers import (
    SCORE_TOLERANCE,
    score_desc,
    rounded_sum,
    sum_or_zero,
    zero_if_tiny,
)
from basketlens.functions.retail import line_score
from basketlens.operators.features import implicit_rating
from basketlens.operators.joins import lookup_join, global_aggregate
from basketlens.operators.ranking import top_k_rows, with_row_number
from basketlens.schema import CUSTOMER_ID_COL, ITEM_ID_COL
from basketlens.sources.storage import materialize_with_count, materialize


def interaction_scores(lines: DataFrame) -> DataFrame:
    """Aggregate feedback ``score``, quantity and spend per customer and item. Supports streaming DataFrames."""
    return lines.groupBy(CUSTOMER_ID_COL, ITEM_ID_COL).agg(
        zero_if_tiny(F.sum(line_score("extended_price", "quantity"))).alias("score"),
        sum_or_zero("quantity").alias("qty"),
        rounded_sum("extended_price").alias("spend"),
    )


def interaction_matrix(
    df: DataFrame,
    weight: Column,
    user_col: str = CUSTOMER_ID_COL,
    item_col: str = ITEM_ID_COL,
) -> DataFrame:
    """Return one row per user-item pair, with ``weight`` computed by the given aggregate expression."""
    return df.groupBy(user_col, item_col).agg(weight.cast("double").alias("weight"))


def score_matrix(lines: DataFrame) -> DataFrame:
    """Build a matrix of summed feedback scores, dropping entries cancelled out by returns."""
    interactions = interaction_matrix(
        lines, F.sum(line_score("extended_price", "quantity"))
    )
    return interactions.filter(col("weight") > SCORE_TOLERANCE)


def count_matrix(lines: DataFrame) -> DataFrame:
    """Build a matrix of order line counts."""
    return interaction_matrix(lines, count("*"))


def rating_matrix(lines: DataFrame) -> DataFrame:
    """Build a matrix of summed implicit ratings, keeping zero-weight entries."""
    rated_lines = implicit_rating(
        materialize(lines.select(CUSTOMER_ID_COL, ITEM_ID_COL, "quantity"))
    )
    return interaction_matrix(rated_lines, F.sum("implicit_rating"))


def index_items_by_first_seen(interactions: DataFrame, index: str) -> DataFrame:
    """Assign zero-based item indices in order of first appearance when sorted by customer and item."""
    first_buyers = interactions.groupBy(ITEM_ID_COL).agg(
        F.min(CUSTOMER_ID_COL).alias("first_buyer")
    )
    return with_row_number(first_buyers, ["first_buyer", ITEM_ID_COL], index).drop(
        "first_buyer"
    )


def apply_bm25_weights(
    interactions: DataFrame,
    corpus: str = CUSTOMER_ID_COL,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Apply BM25 to positive weights to downweight popular items and heavy buyers, and add ``idf``.

    Each customer is treated as a document whose length is the sum of their weights. ``corpus`` names
    the column whose distinct count is the corpus size. Items whose buyer count is at least half the
    corpus size get a weight of 0.
    """
    interactions = materialize(interactions)
    customers, n_customers = materialize_with_count(
        interactions.groupBy(CUSTOMER_ID_COL).agg(F.sum("weight").alias("length"))
    )
    items, n_items = materialize_with_count(
        interactions.groupBy(ITEM_ID_COL).agg(count("*").alias("buyers"))
    )
    corpus_size = {CUSTOMER_ID_COL: n_customers, ITEM_ID_COL: n_items}[corpus]

    idf = log(
        greatest((corpus_size - col("buyers") + 0.5) / (col("buyers") + 0.5), lit(1.0))
    )
    length_norm = k1 * (
        1 - b + b * col("length") / global_aggregate(customers, avg("length"))
    )
    weight = idf * col("weight") * (k1 + 1) / (col("weight") + length_norm)
    joined = lookup_join(
        lookup_join(interactions, customers, CUSTOMER_ID_COL), items, ITEM_ID_COL
    )
    return joined.select(
        CUSTOMER_ID_COL, ITEM_ID_COL, idf.alias("idf"), weight.alias("weight")
    )


def matrix_preview(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the dense submatrix of the top ``k`` customers and top ``k`` items, filling missing scores with 0.

    Customers and items with no entries in the submatrix are omitted.
    """
    submatrix = scores = materialize(
        scores.select(CUSTOMER_ID_COL, ITEM_ID_COL, "score")
    )
    rank_cols = {CUSTOMER_ID_COL: "customer_rank", ITEM_ID_COL: "item_rank"}
    for key, rank_col in rank_cols.items():
        totals = scores.groupBy(key).agg(F.sum("score").alias("total"))
        top_k = top_k_rows(totals, [score_desc("total", decimals=6), key], k, rank_col)
        submatrix = submatrix.join(broadcast(top_k.drop("total")), key)

    # At most k * k entries remain, so aggregate them into a single row and explode it into the dense matrix.
    cell_key = struct(*rank_cols.values())
    collected = submatrix.agg(
        collect_set(struct(CUSTOMER_ID_COL, "customer_rank")).alias("customers"),
        collect_set(struct(ITEM_ID_COL, "item_rank")).alias("items"),
        map_from_entries(collect_list(struct(cell_key, "score"))).alias("cells"),
    )
    return (
        collected.select(inline("customers"), "items", "cells")
        .select("*", inline("items"))
        .select(
            *rank_cols,
            *rank_cols.values(),
            coalesce(try_element_at("cells", cell_key), lit(0.0)).alias("score"),
        )
    )
