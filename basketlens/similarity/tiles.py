"""Partition matrix products into tiles of bounded size, each processed by one task.

A sparse matrix is a table of ``(id, feature, weight)`` entries. A vector holds the entries of one id;
a posting holds the entries of one feature.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from basketlens import limits
from basketlens.functions.numbers import score_desc, hash_bucket, explode_buckets
from basketlens.operators.joins import lookup_join, global_aggregate, salted_join
from basketlens.operators.ranking import top_k_per_group
from basketlens.similarity import dense_kernels, sparse_kernels, svd_kernels
from basketlens.similarity.blocks import fits_single_task, materialize_blocks, sweep
from basketlens.sources.storage import materialize

# Pickle the kernels by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(dense_kernels)
cloudpickle.register_pickle_by_value(sparse_kernels)
cloudpickle.register_pickle_by_value(svd_kernels)

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

# Limits each batch's row-by-cell matrix to a few megabytes.
_BATCH_ROWS = 512
# Id lists use less memory than vectors, so their blocks hold this multiple of ``BLOCK_ENTRIES``.
LISTED_PER_ENTRY = 3


def to_matrix_entries(
    df: DataFrame, id_col: str, feature_col: str, weight_col: Column | str = "weight"
) -> DataFrame:
    """Project a DataFrame to sparse matrix entries, with one vector per value of ``id_col``."""
    return df.select(id_col, feature_col, weight_col).toDF("id", "feature", "weight")


def scored_pairs_schema(queries: DataFrame, targets: DataFrame) -> str:
    """Return the ``(id, other, score)`` DDL schema, using the id types of the queries and targets."""
    query_type, target_type = (dict(side.dtypes)["id"] for side in (queries, targets))
    return f"id {query_type}, other {target_type}, score double"


def top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ``(id, other, score)`` rows per id with their ``rank``, breaking ties by ascending ``other``."""
    return top_k_per_group(pairs, ["id"], [score_desc("score"), "other"], k)


def limit_duplicate_vectors(
    df: DataFrame, vector_cols: Sequence[str], k: int
) -> DataFrame:
    """Keep the ``k + 1`` smallest ids of each group of duplicate vectors; the rest always lose top-``k`` tie-breaks.

    Vectors are grouped by a 128-bit hash because sorting by array columns is slow.
    """
    hash_cols = {name: xxhash64(lit(name), *vector_cols) for name in ("_high", "_low")}
    return top_k_per_group(
        df.withColumns(hash_cols), list(hash_cols), ["id"], k + 1
    ).drop("rank", *hash_cols)


def count_shared_keys(queries: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """Return ``n_queries`` and ``n_targets`` for each value of ``key`` present on both sides."""
    tagged_keys = queries.select(key, lit(True).alias("asks")).union(
        targets.select(key, lit(False))
    )
    return (
        tagged_keys.groupBy(key)
        .agg(
            count_if("asks").cast("double").alias("n_queries"),
            count_if(~col("asks")).alias("n_targets"),
        )
        .filter((col("n_queries") > 0) & (col("n_targets") > 0))
    )


def collect_arrays(entries: DataFrame, keys: Sequence[str], **arrays: str) -> DataFrame:
    """Group by ``keys`` and collect columns into parallel arrays. The caller must bound the group size."""
    grouped = entries.groupBy(*keys).agg(
        collect_list(struct(*arrays.values())).alias("_rows")
    )
    return grouped.select(
        *keys, *(col(f"_rows.{column}").alias(name) for name, column in arrays.items())
    )


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *columns: str,
    **constants: object,
) -> Column:
    """Apply a kernel to small batches of ``columns`` as an Arrow UDF, passing small ``constants`` as keyword arguments."""

    def apply_in_batches(*arrays: pa.Array) -> pa.Array:
        starts = range(0, len(arrays[0]), _BATCH_ROWS)
        batches = (
            [array.slice(start, _BATCH_ROWS) for array in arrays] for start in starts
        )
        return pa.concat_arrays([kernel(*batch, **constants) for batch in batches])

    return arrow_udf(apply_in_batches, return_type)(*columns)


def _cogroup(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    n_partitions: int,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run the kernel on each tile. The first key is a partition id, because hash partitioning few tiles causes skew."""
    queries, targets = (
        side.repartitionById(n_partitions, keys[0]).groupBy(*keys) for side in sides
    )
    return queries.cogroup(targets).applyInArrow(
        lambda left, right: kernel(left, right), schema
    )


def _replicate_to_query_partitions(
    postings: DataFrame, query_features: DataFrame, n_query_splits: int
) -> DataFrame:
    """Replicate each posting to every query split (``lane``) that uses its feature, salting the join for high fan-out."""
    if n_query_splits > limits.HOT_KEY_ROWS.of(postings):
        return salted_join(query_features.distinct(), postings, ["feature"])
    splits_by_feature = query_features.groupBy("feature").agg(
        collect_set("lane").alias("lane")
    )
    return postings.join(splits_by_feature.hint("merge"), "feature").withColumn(
        "lane", explode("lane")
    )


def probe_postings(
    queries: DataFrame,
    postings: DataFrame,
    n_products: float,
    kernel: Kernel,
    schema: str,
    n_target_splits: int = 1,
) -> DataFrame:
    """Cogroup packed query vectors with the packed postings of their features and run the kernel on each tile.

    Queries are hashed into enough splits (``lane``) for ``n_products`` multiplications, and each posting
    is shuffled once to every split that needs it. If postings are split by target into several ``piece``
    rows, there is one tile per ``(lane, piece)``.
    """
    n_query_splits = limits.task_count(
        queries, n_products / n_target_splits, limits.TILE_PRODUCTS.of(queries)
    )
    queries = queries.withColumn("lane", hash_bucket(n_query_splits, "id"))
    replicated = _replicate_to_query_partitions(
        postings,
        queries.select("lane", explode("features").alias("feature")),
        n_query_splits,
    )

    def assign_tiles(side: DataFrame) -> DataFrame:
        target_split = col("piece") if n_target_splits > 1 else lit(0)
        return side.withColumn(
            "tile", col("lane") * n_target_splits + target_split
        ).drop("lane", "piece")

    sides = assign_tiles(
        queries.withColumn("piece", explode_buckets(n_target_splits))
    ), assign_tiles(replicated)
    return _cogroup(
        sides,
        ["tile"],
        min(
            n_query_splits * n_target_splits,
            4 * limits.default_partition_count(queries),
        ),
        kernel,
        schema,
    )


def fetch_postings(
    queries: DataFrame,
    postings: DataFrame,
    n_products: float,
    n_entries: int,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Like ``probe_postings``, but materialize the postings once instead of replicating them per query split.

    The postings must be unsplit, with ``n_entries`` entries in total. Each query split scans them and keeps those
    it needs. Falls back to ``probe_postings`` if replication is cheap or the postings are too large for one task to scan.
    """
    n_query_splits = limits.task_count(
        queries, n_products, limits.TILE_PRODUCTS.of(queries)
    )
    n_blocks = math.ceil(
        n_entries / (LISTED_PER_ENTRY * limits.BLOCK_ENTRIES.of(postings))
    )
    if (
        n_query_splits == 1
        or not 0 < 2 * n_entries < n_products
        or not fits_single_task(n_blocks)
    ):
        return probe_postings(queries, postings, n_products, kernel, schema)
    return sweep(
        materialize_blocks(
            queries,
            n_query_splits,
            hash_bucket(n_query_splits, "id"),
            compression="zstd",
        ),
        materialize_blocks(postings, n_blocks, hash_bucket(n_blocks, "feature")),
        partial(sparse_kernels.with_own_postings, kernel=kernel),
        schema,
    )


def _compare_in_grid(
    queries: DataFrame, targets: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Run the kernel on each ``cell`` as a grid of ``lanes`` query splits by ``pieces`` target splits, read from the rows."""
    n_partitions = limits.default_partition_count(queries)
    n_query_splits = col("lanes")
    n_target_splits = col("pieces")

    def assign_tiles(
        side: DataFrame, query_split: Column, target_split: Column
    ) -> DataFrame:
        tile_id = col("lane") * n_target_splits + col("piece")
        partition = pmod(F.hash("cell").cast("long") + tile_id, lit(n_partitions)).cast(
            "int"
        )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        aliased_cols = [
            col(name).alias(name)
            for name in side.columns
            if name not in ("lanes", "pieces")
        ]
        split_df = side.select(
            "*", query_split.alias("lane"), target_split.alias("piece")
        )
        return split_df.select(
            partition.alias("partition"), tile_id.alias("part"), *aliased_cols
        )

    sides = (
        assign_tiles(
            queries, hash_bucket(n_query_splits, "id"), explode_buckets(n_target_splits)
        ),
        assign_tiles(
            targets, explode_buckets(n_query_splits), hash_bucket(n_target_splits, "id")
        ),
    )
    return _cogroup(sides, ["partition", "cell", "part"], n_partitions, kernel, schema)


def _compute_split_counts(
    df: DataFrame, n_queries: Column, n_targets: Column, total_queries: Column
) -> dict[str, Column]:
    """Compute a cell's query (``lanes``) and target (``pieces``) split counts so each tile fits a task and all cores are used."""
    capacity = limits.TILE_VECTORS.of(df)
    queries_per_partition = ceil(total_queries / limits.default_partition_count(df))
    queries_per_split = least(
        greatest(queries_per_partition, lit(capacity / 32)), lit(capacity)
    )
    split_counts = {
        "lanes": n_queries / queries_per_split,
        "pieces": n_targets / capacity,
    }
    return {name: greatest(ceil(count), lit(1)) for name, count in split_counts.items()}


def compare_in_cells(
    queries: DataFrame, targets: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Cogroup queries and targets by ``cell`` and run the kernel on each tile. Both inputs are read twice.

    Skewed cells are split on both sides, so each tile fits in a task however many vectors share a cell.
    """
    sizes = materialize(count_shared_keys(queries, targets, "cell"))
    split_counts = _compute_split_counts(
        sizes,
        col("n_queries"),
        col("n_targets"),
        global_aggregate(sizes, F.sum("n_queries")),
    )
    grid = materialize(sizes.withColumns(split_counts).select("cell", *split_counts))
    return _compare_in_grid(
        lookup_join(queries, grid, "cell"),
        lookup_join(targets, grid, "cell"),
        kernel,
        schema,
    )
