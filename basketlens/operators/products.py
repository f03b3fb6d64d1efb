"""Product metrics, the item catalogue and best-seller rankings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    log1p,
    min_by,
    try_divide,
    when,
)

from basketlens.functions.numbers import mean, rounded_sum, sample_stddev
from basketlens.functions.text import strip
from basketlens.operators.joins import global_aggregate
from basketlens.operators.profiling import correlation_matrix
from basketlens.operators.quantiles import compute_quantile
from basketlens.operators.ranking import top_k_rows
from basketlens.schema import (
    CUSTOMER_ID_COL,
    ITEM_ID_COL,
    LINE_ID_COL,
    ORDER_ID_COL,
    ORDER_TIME_COL,
    require_columns,
)
from basketlens.sources.storage import materialize

TRENDING_DAYS = 30


def product_metrics(lines: DataFrame) -> DataFrame:
    """Aggregate customers, orders, quantity, price statistics and revenue by item and trimmed product name."""
    require_columns(
        lines,
        [
            ITEM_ID_COL,
            "product_name",
            CUSTOMER_ID_COL,
            ORDER_ID_COL,
            "quantity",
            "placed_price",
            "extended_price",
        ],
    )
    return (
        lines.filter(col(ITEM_ID_COL).isNotNull() & col("product_name").isNotNull())
        .groupBy(ITEM_ID_COL, strip("product_name").alias("product_name"))
        .agg(
            count_distinct(CUSTOMER_ID_COL).alias("unique_customers"),
            count_distinct(ORDER_ID_COL).alias("total_orders"),
            rounded_sum("quantity").alias("total_quantity"),
            mean("placed_price").alias("avg_price"),
            sample_stddev("placed_price").alias("price_std"),
            rounded_sum("extended_price").alias("total_revenue"),
        )
        .withColumn(
            "avg_quantity_per_order", try_divide("total_quantity", "total_orders")
        )
    )


def correlation_matrices(lines: DataFrame) -> DataFrame:
    """Compute correlations among line measures (scope ``line``) and product metrics (scope ``product``)."""
    # Correlation is scale-invariant, so skip the extra pass needed to min-max scale the implicit rating.
    rated_lines = lines.withColumn("implicit_rating", log1p("quantity"))
    line_corr = correlation_matrix(
        rated_lines, ["quantity", "placed_price", "extended_price", "implicit_rating"]
    )
    product_corr = correlation_matrix(
        product_metrics(lines),
        [
            "unique_customers",
            "total_orders",
            "total_quantity",
            "avg_price",
            "total_revenue",
        ],
    )
    return line_corr.select(lit("line").alias("scope"), "*").union(
        product_corr.select(lit("product"), "*")
    )


def item_catalog(lines: DataFrame) -> DataFrame:
    """Return each item's first non-null name and mean price, imputing missing prices with the median of the means."""
    named_line_id = when(col("product_name").isNotNull(), col(LINE_ID_COL))
    items = materialize(
        lines.filter(col(ITEM_ID_COL).isNotNull())
        .groupBy(ITEM_ID_COL)
        .agg(
            coalesce(min_by("product_name", named_line_id), lit("")).alias(
                "product_name"
            ),
            mean("placed_price").alias("price"),
        )
    )
    return items.withColumn(
        "price", coalesce("price", lit(compute_quantile(items, "price", 0.5)))
    )


def product_totals(lines: DataFrame) -> DataFrame:
    """Aggregate ``quantity`` and ``revenue`` by item and untrimmed product name."""
    return (
        lines.filter(col(ITEM_ID_COL).isNotNull() & col("product_name").isNotNull())
        .groupBy(ITEM_ID_COL, "product_name")
        .agg(
            rounded_sum("quantity").alias("quantity"),
            rounded_sum("extended_price").alias("revenue"),
        )
    )


def top_products(totals: DataFrame, by: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` rows of ``product_totals`` by ``quantity`` or ``revenue``."""
    top_df = top_k_rows(totals, [desc(by), ITEM_ID_COL, "product_name"], k)
    return top_df.select("rank", ITEM_ID_COL, "product_name", col(by).alias("total"))


def popular_items(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` items by units sold, net of returns."""
    units = (
        lines.filter(col(ITEM_ID_COL).isNotNull())
        .groupBy(ITEM_ID_COL)
        .agg(rounded_sum("quantity").alias("units"))
    )
    return top_k_rows(units, [desc("units"), ITEM_ID_COL], k).select(
        "rank", ITEM_ID_COL, "units"
    )


def trending_items(
    lines: DataFrame, k: int = 10, days: int = TRENDING_DAYS
) -> DataFrame:
    """Return ``popular_items`` for the last ``days`` days, relative to the latest order, not the current time."""
    cutoff = global_aggregate(lines, F.max(ORDER_TIME_COL)) - lit(timedelta(days=days))
    return popular_items(lines.filter(col(ORDER_TIME_COL) >= cutoff), k)
