"""Customer metrics, rankings and recency-frequency-monetary (RFM) tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from basketlens.functions.dates import elapsed_days
from basketlens.functions.numbers import rounded_sum
from basketlens.functions.retail import customer_segment
from basketlens.operators.cleaning import fill_defaults
from basketlens.operators.joins import global_aggregate
from basketlens.operators.profiling import value_counts
from basketlens.operators.ranking import top_k_rows, with_row_number
from basketlens.schema import (
    CUSTOMER_ID_COL,
    ITEM_ID_COL,
    ORDER_ID_COL,
    ORDER_TIME_COL,
    require_columns,
)
from basketlens.sources.storage import materialize


def _filter_known_customers(lines: DataFrame) -> DataFrame:
    return lines.filter(col(CUSTOMER_ID_COL).isNotNull())


def _count_customers_by_group(
    customers: DataFrame, label_col: str, conditions: dict[str, Column]
) -> DataFrame:
    """Return the customer count and share of the total for each group, including empty groups."""
    counts = customers.agg(
        count("*").alias("_all"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return counts.unpivot(["_all"], list(conditions), label_col, "n_customers").select(
        label_col, "n_customers", try_divide("n_customers", "_all").alias("share")
    )


def customer_metrics(lines: DataFrame) -> DataFrame:
    """Aggregate orders, products, quantity, spend, first and last purchase, and average order value per customer."""
    require_columns(
        lines,
        [
            CUSTOMER_ID_COL,
            ORDER_ID_COL,
            ITEM_ID_COL,
            "quantity",
            "extended_price",
            ORDER_TIME_COL,
        ],
    )
    return (
        _filter_known_customers(lines)
        .groupBy(CUSTOMER_ID_COL)
        .agg(
            count_distinct(ORDER_ID_COL).alias("total_orders"),
            count_distinct(ITEM_ID_COL).alias("unique_products"),
            rounded_sum("quantity").alias("total_quantity"),
            rounded_sum("extended_price").alias("total_spent"),
            F.min(ORDER_TIME_COL).alias("first_purchase"),
            F.max(ORDER_TIME_COL).alias("last_purchase"),
        )
        .withColumn("avg_order_value", try_divide("total_spent", "total_orders"))
    )


def customer_totals(lines: DataFrame) -> DataFrame:
    """Return ``total_spend`` and ``order_count`` for each customer."""
    return (
        _filter_known_customers(lines)
        .groupBy(CUSTOMER_ID_COL)
        .agg(
            rounded_sum("extended_price").alias("total_spend"),
            count_distinct(ORDER_ID_COL).alias("order_count"),
        )
    )


def customer_rankings(lines: DataFrame) -> DataFrame:
    """Rank all customers by spend and by order count, starting at 1. Ties are broken by ascending id."""
    ranked_by_spend = with_row_number(
        customer_totals(lines),
        [desc("total_spend"), CUSTOMER_ID_COL],
        "spend_rank",
        start=1,
    )
    return with_row_number(
        ranked_by_spend, [desc("order_count"), CUSTOMER_ID_COL], "orders_rank", start=1
    )


def top_customers(lines: DataFrame, by: str = "total_spend", k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by ``total_spend`` or ``order_count``."""
    return top_k_rows(customer_totals(lines), [desc(by), CUSTOMER_ID_COL], k)


def repeat_customer_mix(lines: DataFrame) -> DataFrame:
    """Return the count and share of one-time and repeat customers."""
    order_count = col("order_count")
    return _count_customers_by_group(
        customer_totals(lines),
        "segment",
        {"one_time": order_count == 1, "active": order_count > 1},
    )


def count_lines_by_segment(lines: DataFrame) -> DataFrame:
    """Return ``value_counts`` of lines by customer segment, avoiding a join back to the lines."""
    customers = (
        _filter_known_customers(lines)
        .groupBy(CUSTOMER_ID_COL)
        .agg(count_distinct(ORDER_ID_COL).alias("orders"), count("*").alias("n"))
    )
    return value_counts(
        customers, weight=col("n"), customer_segment=customer_segment(col("orders"))
    )


def rfm_by_orders(lines: DataFrame) -> DataFrame:
    """Compute the last purchase time and RFM metrics per customer, with frequency as distinct orders.

    Recency is the number of whole days from the last purchase to the latest order time in ``lines``.
    """
    return (
        _filter_known_customers(lines)
        .groupBy(CUSTOMER_ID_COL)
        .agg(
            F.max(ORDER_TIME_COL).alias("last_purchase"),
            count_distinct(ORDER_ID_COL).alias("frequency"),
            rounded_sum("extended_price").alias("monetary"),
        )
        .withColumn(
            "recency_days",
            elapsed_days(
                col("last_purchase"), global_aggregate(lines, F.max(ORDER_TIME_COL))
            ),
        )
    )


def rfm_by_lines(lines: DataFrame) -> DataFrame:
    """Compute RFM metrics per customer, with frequency as the number of order lines.

    Recency is the number of whole days from the last purchase to one day after the latest order time
    in ``lines``. Guest purchases are grouped under the default customer id.
    """
    filled = fill_defaults(
        lines.select(CUSTOMER_ID_COL, ORDER_TIME_COL, "extended_price")
    )
    customers = filled.groupBy(CUSTOMER_ID_COL).agg(
        F.max(ORDER_TIME_COL).alias("last"),
        count("*").alias("frequency"),
        rounded_sum("extended_price").alias("monetary"),
    )
    recency = (
        elapsed_days(col("last"), global_aggregate(filled, F.max(ORDER_TIME_COL))) + 1
    )
    return customers.select(
        CUSTOMER_ID_COL, recency.alias("recency"), "frequency", "monetary"
    )


def recency_buckets(
    lines: DataFrame, as_of: datetime | None = None, bands: int = 5
) -> DataFrame:
    """Count customers in equal-width buckets of days since last purchase; the highest label is the most recent.

    Recency is measured relative to ``as_of``, which defaults to the latest purchase. If all customers
    have the same recency, they are assigned to the middle bucket.
    """
    dated_lines = _filter_known_customers(lines).filter(col(ORDER_TIME_COL).isNotNull())
    customers = materialize(
        dated_lines.groupBy(CUSTOMER_ID_COL)
        .agg(F.max(ORDER_TIME_COL).alias("last"))
        .select("last")
    )
    time_range = global_aggregate(
        customers, struct(F.min("last").alias("oldest"), F.max("last").alias("newest"))
    )
    reference_time = (
        col("span.newest")
        if as_of is None
        else lit(as_of.isoformat()).cast("timestamp_ntz")
    )
    days, min_days, max_days = (
        elapsed_days(col(name), reference_time)
        for name in ("last", "span.newest", "span.oldest")
    )
    bucket = when(
        min_days < max_days,
        greatest(lit(1), ceil(bands * (days - min_days) / (max_days - min_days))),
    )
    bucketed = customers.withColumn("span", time_range).select(
        bucket.otherwise((bands + 1) // 2).alias("band")
    )
    return _count_customers_by_group(
        bucketed,
        "bucket",
        {f"R{bands - i}": col("band") == i + 1 for i in range(bands)},
    )
