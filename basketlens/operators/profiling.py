"""Data profiling: table size, missing values, distributions and correlations.

Operators that apply the same logic to several measures take long-format ``(series, value)`` rows
from ``unpivot_to_series``, so all measures share the same passes over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    reverse,
    stack,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import FractionalType

from basketlens.functions.numbers import (
    SCORE_TOLERANCE,
    explode_buckets,
    sample_stddev,
    sample_skewness,
    has_variance,
)
from basketlens.operators.joins import with_group_stats
from basketlens.operators.quantiles import SKETCH_ERROR, build_quantile_columns
from basketlens.operators.ranking import top_k_rows
from basketlens.schema import (
    CUSTOMER_ID_COL,
    ITEM_ID_COL,
    ORDER_ID_COL,
    ORDER_TIME_COL,
    require_columns,
)
from basketlens.sources.storage import materialize

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Outlier fences lie this many interquartile ranges below Q1 and above Q3.
_IQR_MULTIPLIER = 1.5


def unpivot_to_series(df: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    """Unpivot numeric columns and named expressions into ``(series, value)`` rows, keeping nulls."""
    measures = {**{name: col(name) for name in columns}, **derived}
    wide_df = df.select(
        *(expr.cast("double").alias(name) for name, expr in measures.items())
    )
    return wide_df.unpivot([], list(measures), "series", "value")


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the names of fractional-type columns; integer columns are assumed to be IDs."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row of aggregates over ``value`` per column, even if the input is empty."""
    series_names = explode(lit(list(columns))).alias("series")
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        series_names, lit(None).alias("value")
    )
    long_df = unpivot_to_series(df, *columns).unionByName(placeholders)
    return long_df.groupBy("series").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def summarize_dataset(lines: DataFrame) -> DataFrame:
    """Return a one-row summary: size, time range, distinct ID counts, and min/max/mean quantity and amount."""
    measure_stats = [
        aggregate(column).alias(f"{statistic}_{label}")
        for label, column in (("quantity", "quantity"), ("amount", "extended_price"))
        for statistic, aggregate in (("min", F.min), ("max", F.max), ("mean", avg))
    ]
    return lines.agg(
        count("*").alias("n_rows"),
        lit(len(lines.columns)).alias("n_columns"),
        F.min(ORDER_TIME_COL).alias("first_time"),
        F.max(ORDER_TIME_COL).alias("last_time"),
        count_distinct(CUSTOMER_ID_COL).alias("n_customers"),
        count_distinct(ITEM_ID_COL).alias("n_items"),
        count_distinct(ORDER_ID_COL).alias("n_orders"),
        *measure_stats,
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Return each column's data type, null count and null percentage, ranked by descending null count."""
    totals = df.agg(
        count("*").alias("n_rows"),
        array(*(count(name) for name in df.columns)).alias("filled"),
    )
    names, types = (lit(list(values)) for values in zip(*df.dtypes))
    null_count = col("n_rows") - col("n_filled")
    profile = totals.select(
        "n_rows", posexplode("filled").alias("no", "n_filled")
    ).select(
        get(names, "no").alias("column_name"),
        get(types, "no").alias("data_type"),
        null_count.alias("null_count"),
        try_divide(100.0 * null_count, "n_rows").alias("null_pct"),
    )
    return top_k_rows(profile, [desc("null_count"), "column_name"], len(df.columns))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each measure."""
    columns = columns or get_measure_columns(df)
    stats = _aggregate_per_column(
        df,
        columns,
        n=count("value"),
        mean=avg("value"),
        stddev=sample_stddev("value"),
        min_value=F.min("value"),
        max_value=F.max("value"),
    )
    return stats.withColumns(
        build_quantile_columns(unpivot_to_series(df, *columns), **_QUARTILES)
    ).select(
        col("series").alias("column_name"),
        "n",
        "mean",
        "stddev",
        "min_value",
        *_QUARTILES,
        "max_value",
    )


def estimate_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of each measure with quantile sketches; every estimate is a value from the input.

    ``approxQuantile`` merges per-partition sketches by tree aggregation; ``percentile_approx`` would use one task.
    """
    columns = get_measure_columns(df)
    estimates = df.approxQuantile(
        columns, [percentile / 100 for percentile in percentiles], SKETCH_ERROR
    )
    measures = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            lit(values).cast("array<double>").alias("estimates"),
        )
        for name, values in zip(columns, estimates)
    ]
    return (
        df.agg(array(*measures).alias("measures"))
        .select(inline("measures"))
        .select("*", posexplode(lit(list(percentiles))).alias("no", "percentile"))
        .select(
            "column_name", "percentile", "n", get("estimates", "no").alias("estimate")
        )
    )


def shape_statistics(
    df: DataFrame, columns: Sequence[str] = ("placed_price", "quantity")
) -> DataFrame:
    """Compute the count, mean, median, min, max and bias-adjusted skewness of each column."""
    require_columns(df, columns)
    stats = _aggregate_per_column(
        df,
        columns,
        n=count("value"),
        mean=avg("value"),
        min_value=F.min("value"),
        max_value=F.max("value"),
        skewness=sample_skewness("value"),
    )
    return stats.withColumns(
        build_quantile_columns(unpivot_to_series(df, *columns), median=0.5)
    ).select(
        col("series").alias("measure"),
        "n",
        "mean",
        "median",
        "min_value",
        "max_value",
        "skewness",
    )


def compute_box_plot_stats(series_df: DataFrame) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of each series for a box plot."""
    series_df = series_df.dropna()
    value = col("value")
    fence_offset = _IQR_MULTIPLIER * (col("q3") - col("q1")) + SCORE_TOLERANCE
    is_inlier = value.between(col("q1") - fence_offset, col("q3") + fence_offset)
    return (
        series_df.withColumns(build_quantile_columns(series_df, **_QUARTILES))
        .groupBy("series")
        .agg(
            count("*").alias("n"),
            *(F.min(name).alias(name) for name in _QUARTILES),
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            count_if(~is_inlier).alias("n_outliers"),
        )
    )


def compute_histograms(
    series_df: DataFrame, bins: int | Mapping[str, int]
) -> DataFrame:
    """Compute an equal-width histogram of each series, including empty bins; ``bins`` may be set per series.

    Bins include their lower edge, and the last bin also includes its upper edge. The range of a
    constant series is padded by 0.5 on each side.
    """
    if isinstance(bins, int):
        n_bins = lit(bins)
    else:
        n_bins = map_from_arrays(lit(list(bins)), lit(list(bins.values())))[
            col("series")
        ]
    padding = when(has_variance("value"), 0.0).otherwise(0.5)
    with_bounds = with_group_stats(
        series_df.dropna(),
        "series",
        low=F.min("value") - padding,
        high=F.max("value") + padding,
    )

    low = col("low")
    range_width = col("high") - col("low")
    bin_index = least(
        floor((col("value") - low) * n_bins / range_width), n_bins - 1
    ).cast("int")
    return (
        with_bounds.groupBy("series", "low", "high", bin_index.alias("bin"))
        .count()
        .groupBy("series", "low", "high")
        .agg(
            map_from_entries(collect_list(struct("bin", "count"))).alias(
                "count_per_bin"
            )
        )
        .withColumn("bin", explode_buckets(n_bins))
        .select(
            "series",
            "bin",
            (low + col("bin") * range_width / n_bins).alias("bin_low"),
            (low + (col("bin") + 1) * range_width / n_bins).alias("bin_high"),
            coalesce(try_element_at("count_per_bin", "bin"), lit(0)).alias("n"),
        )
    )


def compute_degree_histograms(
    df: DataFrame, id_columns: Mapping[str, str], bins: int
) -> DataFrame:
    """Compute histograms of the row count per ID; ``id_columns`` maps each series to its ID column."""
    ids = df.select(
        *(
            col(column).cast("string").alias(series)
            for series, column in id_columns.items()
        )
    )
    degrees = (
        ids.unpivot([], list(id_columns), "series", "id")
        .dropna()
        .groupBy("series", "id")
        .count()
    )
    return compute_histograms(
        materialize(
            degrees.select("series", col("count").cast("double").alias("value"))
        ),
        bins,
    )


def value_counts(
    df: DataFrame, *columns: str, weight: Column | int = 1, **derived: Column
) -> DataFrame:
    """Count the non-null values of columns and named expressions, returning ``(attribute, value, n)`` rows."""
    attributes = {**{name: col(name) for name in columns}, **derived}
    string_cols = (expr.cast("string").alias(name) for name, expr in attributes.items())
    wide_df = df.select(lit(weight).alias("n"), *string_cols)
    long_df = wide_df.unpivot(["n"], list(attributes), "attribute", "value").filter(
        col("value").isNotNull()
    )
    return long_df.groupBy("attribute", "value").agg(F.sum("n").alias("n"))


def add_value_percentages(counts: DataFrame) -> DataFrame:
    """Add each value's percentage of its attribute's total to the output of ``value_counts``."""
    with_totals = with_group_stats(materialize(counts), "attribute", total=F.sum("n"))
    return with_totals.withColumn("pct", 100.0 * col("n") / col("total")).drop("total")


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with ``n_duplicates``, the number of exact duplicate rows excluding first occurrences."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return row_counts.agg(
        coalesce(F.sum(col("_copies") - 1), lit(0)).alias("n_duplicates")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, over rows where both are non-null.

    The result is null with fewer than two such rows or if either column is constant across them,
    where ``corr`` would raise an error.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    # Append an all-null row so that every pair appears in the result even if the input is empty.
    padded_df = numeric_df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    stack_args = [
        expr for i, (a, b) in enumerate(pairs) for expr in (lit(i), col(a), col(b))
    ]
    x, y = (when(col(other).isNotNull(), col(name)) for name, other in ("xy", "yx"))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    upper_triangle = (
        padded_df.select(stack(lit(len(pairs)), *stack_args).alias("pair", "x", "y"))
        .groupBy("pair")
        .agg(
            count(x).alias("n"),
            when(
                has_variance(x) & has_variance(y),
                greatest(least(pearson, lit(1.0)), lit(-1.0)),
            ).alias("correlation"),
        )
    )
    names = get(lit([list(pair) for pair in pairs]), "pair")
    return upper_triangle.withColumn(
        "names", explode(array_distinct(array(names, reverse(names))))
    ).select(
        get("names", 0).alias("variable_a"),
        get("names", 1).alias("variable_b"),
        "n",
        "correlation",
    )
