"""Popularity baseline for personalised models: recommends the most popular items a customer has not purchased."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    first,
    lead,
    least,
    lit,
    row_number,
    sequence,
)

from basketlens.operators.joins import lookup_join, global_aggregate
from basketlens.operators.ranking import with_row_number
from basketlens.schema import CUSTOMER_ID_COL, ITEM_ID_COL
from basketlens.sources.storage import materialize_with_size


def recommend(interactions: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Return each customer's top ``k`` unseen items by interaction count, as ``(customer, rank, item)`` rows.

    For a customer with ``n`` interactions, these lie within the top ``k + n`` positions of the popularity ranking.
    They are the gaps between the positions of purchased items, so only those positions are shuffled, and only once.
    """
    ranked_items = with_row_number(
        interactions.groupBy(ITEM_ID_COL).count(),
        [desc("count"), ITEM_ID_COL],
        "place",
        start=1,
    ).drop("count")
    position = col("place")
    max_interactions = global_aggregate(
        interactions.groupBy(CUSTOMER_ID_COL).count(), F.max("count")
    )
    top_items, _ = materialize_with_size(
        ranked_items.filter(position <= max_interactions + k)
    )
    seen_positions = lookup_join(
        interactions.select(CUSTOMER_ID_COL, ITEM_ID_COL).dropna(),
        top_items,
        ITEM_ID_COL,
    ).select(CUSTOMER_ID_COL, "place")
    # Position 0 is a sentinel that marks a requested customer and starts their first gap.
    gap_boundaries = (
        seen_positions.union(customers.select(CUSTOMER_ID_COL, lit(0)))
        .repartition(CUSTOMER_ID_COL)
        .distinct()
    )
    customer_window = Window.partitionBy(CUSTOMER_ID_COL).orderBy("place")
    gaps = gap_boundaries.select(
        CUSTOMER_ID_COL,
        "place",
        lead("place").over(customer_window).alias("next"),
        (row_number().over(customer_window) - 1).alias("n_owned"),
        (first("place").over(customer_window) == 0).alias("is_listed"),
    )
    first_rank = position + 1 - col("n_owned")
    last_rank = least(col("next") - 1 - col("n_owned"), lit(k))
    ranks = gaps.filter(col("is_listed") & (first_rank <= last_rank)).withColumn(
        "rank", explode(sequence(first_rank, last_rank))
    )
    unseen_positions = ranks.select(
        CUSTOMER_ID_COL,
        col("rank").cast("int"),
        (col("rank") + col("n_owned")).alias("place"),
    )
    return lookup_join(unseen_positions, top_items, "place").select(
        CUSTOMER_ID_COL, "rank", ITEM_ID_COL
    )
