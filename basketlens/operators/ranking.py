"""Top-k selection, global row numbers and dense IDs, without sorting a table in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
)

from basketlens import limits
from basketlens.sources.storage import materialize

Ordering = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33


def top_k_rows(
    df: DataFrame, order: Ordering, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. The limit is applied before the unpartitioned window."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Ordering, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    A skewed group's task receives at most ``k`` rows per input partition. For small ``k``, Spark applies
    this limit itself before the shuffle; for larger ``k``, each input partition is pre-filtered explicitly.
    """

    def keep_top_k(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_k(
            df.withColumn("_origin", spark_partition_id()), *keys, "_origin"
        ).drop("_origin", rank_col)
    return keep_top_k(df, *keys)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Ordering) -> DataFrame:
    """Return the first row per group, treating null keys as equal. ``dropDuplicates`` would keep an arbitrary row."""
    return top_k_per_group(df, keys, order, 1, "_place").drop("_place")


def with_row_number(
    df: DataFrame, order: Ordering, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers, sorted by ``order``.

    Rows are sorted into range partitions and materialized to keep their positions stable. A row's
    number is its index within the partition plus the row count of all preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    # Collects only one row per partition to the driver.
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    offset = get(lit(list(offsets)), partition_id)
    return sorted_df.withColumn(
        output_col, offset + col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )


def encode_ids(df: DataFrame, column: str, index: str) -> DataFrame:
    """Map the distinct non-null values of ``column``, in sorted order, to consecutive indices from 0."""
    return materialize(
        with_row_number(df.select(column).dropna().distinct(), [column], index)
    )


def replicate_rows(df: DataFrame, count: Column, output_col: str) -> DataFrame:
    """Replicate each row ``count`` times, numbering the copies from 1. Large counts are split across tasks."""
    chunk_size = limits.HOT_KEY_ROWS.of(df)
    single_chunk_df = df.filter(count.between(1, chunk_size)).withColumn(
        output_col, lit(1)
    )
    multi_chunk_df = df.filter(count > chunk_size).withColumn(
        output_col, explode(sequence(lit(1), count, lit(chunk_size)))
    )
    chunks = single_chunk_df.unionByName(
        multi_chunk_df.repartition(
            limits.default_partition_count(df), *multi_chunk_df.columns
        )
    )
    return chunks.withColumn(
        output_col,
        explode(sequence(output_col, least(count, col(output_col) + chunk_size - 1))),
    )
