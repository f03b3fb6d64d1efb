"""Exact quantiles by iterative histogram refinement.

Spark's ``percentile`` merges all distinct values of a group in one task. Here each pass only counts
values into a bounded number of buckets. The bucket containing a target position is subdivided in
the next pass, until the position falls on a bucket's minimum or maximum. Prices and quantities
take one or two passes, and no pass sorts or shuffles the input rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    log2,
    map_from_arrays,
    signum,
    try_element_at,
    when,
)

# The value range is unknown in the first pass, so it uses log-scale buckets.
_BUCKETS_PER_DOUBLING = 64
_BUCKETS_PER_RANGE = 4096
_MAX_HISTOGRAM_ROWS = 2_000_000

# Relative rank error of approximate quantiles, as a fraction of the row count.
SKETCH_ERROR = 0.0004


class _ValueRange(NamedTuple):
    """A range ``[low, high]`` holding ``n`` values of a series; ``below`` counts the values less than ``low``."""

    series: str
    low: float
    high: float
    below: int
    n: int

    def value_at(self, position: int) -> float | None:
        """Return the value at ``position`` if the range's bounds determine it, otherwise None."""
        if self.low == self.high or position == self.below:
            return self.low
        return self.high if position == self.below + self.n - 1 else None


def _collect_histograms(
    df: DataFrame, key: str, bucket: Column
) -> dict[object, list[Row]]:
    """Collect the count, min and max of each non-empty bucket per key, in ascending order."""
    rows = (
        df.groupBy(key, bucket.alias("bucket"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("n"),
        )
        .take(_MAX_HISTOGRAM_ROWS + 1)
    )
    if len(rows) > _MAX_HISTOGRAM_ROWS:
        raise ValueError(
            "too many series: exact quantiles are for columns and categories, not for ids"
        )
    histograms = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.low):
        histograms[row[key]].append(row)
    return histograms


def _find_range_containing(
    position: int, series: str, histogram: Iterable[Row], offset: int = 0
) -> _ValueRange:
    for row in histogram:
        if position < offset + row.n:
            return _ValueRange(series, row.low, row.high, offset, row.n)
        offset += row.n
    raise RuntimeError("the input changed between two passes; materialize it first")


def _split_ranges(
    series_df: DataFrame, ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, list[Row]]:
    """Split each of the disjoint ranges into equal-width buckets in a single pass."""
    value = col("value")
    range_index = coalesce(
        *(
            when((col("series") == r.series) & value.between(r.low, r.high), i)
            for i, r in enumerate(ranges)
        )
    )
    low = get(lit([r.low for r in ranges]), "range")
    width = get(lit([r.high - r.low for r in ranges]), "range")
    in_range_df = series_df.select(range_index.alias("range"), "value").filter(
        col("range").isNotNull()
    )
    histograms = _collect_histograms(
        in_range_df, "range", floor((value - low) / width * _BUCKETS_PER_RANGE)
    )
    return {r: histograms[i] for i, r in enumerate(ranges)}


def exact_quantiles(
    series_df: DataFrame, probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles per series over the finite values in ``(series, value)`` rows."""
    value = col("value")
    series_df = (
        series_df.select("series", value.cast("double"))
        .dropna()
        .filter(F.abs(value) < math.inf)
    )
    log_bucket = floor(signum(value) * log2(1 + F.abs(value)) * _BUCKETS_PER_DOUBLING)
    coarse_histograms = _collect_histograms(series_df, "series", log_bucket)
    target_ranks = {
        series: [
            probability * (sum(row.n for row in histogram) - 1)
            for probability in probabilities
        ]
        for series, histogram in coarse_histograms.items()
    }
    ranges = {
        (series, position): _find_range_containing(
            position, series, coarse_histograms[series]
        )
        for series in coarse_histograms
        for rank in target_ranks[series]
        for position in (math.floor(rank), math.ceil(rank))
    }
    while unresolved := {
        key: r for key, r in ranges.items() if r.value_at(key[1]) is None
    }:
        refined_histograms = _split_ranges(series_df, sorted(set(unresolved.values())))
        for (series, position), r in unresolved.items():
            ranges[series, position] = _find_range_containing(
                position, series, refined_histograms[r], r.below
            )

    def interpolate(series: str, rank: float) -> float:
        low, high = (
            ranges[series, position].value_at(position)
            for position in (math.floor(rank), math.ceil(rank))
        )
        return low + (high - low) * (rank - math.floor(rank))

    return {
        series: [interpolate(series, rank) for rank in target_ranks[series]]
        for series in coarse_histograms
    }


def compute_quantile(
    df: DataFrame, column: str, probability: float, exact: bool = True
) -> float | None:
    """Return a quantile of ``column``, or None if it has no values. ``exact=False`` approximates it in one pass."""
    if not exact:
        return next(iter(df.approxQuantile(column, [probability], SKETCH_ERROR)), None)
    quantiles = exact_quantiles(
        df.select(lit(column).alias("series"), col(column).alias("value")),
        [probability],
    )
    return quantiles[column][0] if quantiles else None


def build_quantile_columns(
    series_df: DataFrame, **probabilities: float
) -> dict[str, Column]:
    """Compute exact quantiles of ``(series, value)`` rows and return expressions that look them up by ``series``."""
    quantiles = exact_quantiles(series_df, list(probabilities.values()))
    series_names = lit(list(quantiles)).cast("array<string>")
    return {
        name: try_element_at(
            map_from_arrays(
                series_names,
                lit([row[i] for row in quantiles.values()]).cast("array<double>"),
            ),
            "series",
        )
        for i, name in enumerate(probabilities)
    }
