"""Feature engineering for individual order lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    dayofmonth,
    log1p,
    month,
    struct,
    to_date,
    weekday,
    year,
)

from basketlens.functions.dates import is_weekend, year_month
from basketlens.functions.numbers import rescale
from basketlens.functions.retail import customer_segment, price_category
from basketlens.operators.joins import lookup_join, global_aggregate
from basketlens.schema import (
    CUSTOMER_ID_COL,
    ITEM_ID_COL,
    ORDER_ID_COL,
    ORDER_TIME_COL,
    require_columns,
)
from basketlens.sources.storage import materialize

CALENDAR_FIELDS = {
    "order_date": to_date,
    "order_day": dayofmonth,
    "order_month": month,
    "order_year": year,
    "order_year_month": year_month,
    "order_dayofweek": weekday,
    "is_weekend": is_weekend,
}


def add_calendar_features(
    lines: DataFrame, fields: Iterable[str] = tuple(CALENDAR_FIELDS)
) -> DataFrame:
    """Add calendar columns derived from the order time. Day of week starts at 0 for Monday."""
    return lines.withColumns(
        {name: CALENDAR_FIELDS[name](ORDER_TIME_COL) for name in fields}
    )


def min_max_scale(
    df: DataFrame, output_col: str, value: Column, fitted_on: DataFrame | None = None
) -> DataFrame:
    """Add ``value`` min-max scaled to [0, 1] as ``output_col``.

    If ``fitted_on`` is given, its min and max are used instead and the result is not clipped.
    """
    fit_df = df if fitted_on is None else fitted_on
    bounds = global_aggregate(
        fit_df, struct(F.min(value).alias("low"), F.max(value).alias("high"))
    )
    scaled = rescale(value, col("_bounds.low"), col("_bounds.high"))
    return (
        df.withColumn("_bounds", bounds).withColumn(output_col, scaled).drop("_bounds")
    )


def implicit_rating(lines: DataFrame) -> DataFrame:
    """Add ``implicit_rating``: ln(1 + quantity) scaled to [0, 1], so the minimum quantity maps to 0."""
    return min_max_scale(lines, "implicit_rating", log1p("quantity"))


def add_line_features(lines: DataFrame) -> DataFrame:
    """Add implicit rating, price category, customer segment, calendar features and item popularity to cleaned lines."""
    require_columns(
        lines,
        [
            ORDER_ID_COL,
            CUSTOMER_ID_COL,
            ITEM_ID_COL,
            "quantity",
            "placed_price",
            ORDER_TIME_COL,
        ],
    )
    lines = materialize(lines)
    order_counts = lines.groupBy(CUSTOMER_ID_COL).agg(
        count_distinct(ORDER_ID_COL).alias("total_orders_customer")
    )
    buyer_counts = lines.groupBy(ITEM_ID_COL).agg(
        count_distinct(CUSTOMER_ID_COL).alias("product_popularity")
    )
    joined = lookup_join(
        lookup_join(implicit_rating(lines), order_counts, CUSTOMER_ID_COL, "left"),
        buyer_counts,
        ITEM_ID_COL,
        "left",
    )
    return add_calendar_features(
        joined, ["order_year", "order_month", "order_dayofweek", "is_weekend"]
    ).withColumns(
        {
            "price_category": price_category(col("placed_price")),
            "customer_segment": customer_segment(col("total_orders_customer")),
        }
    )
