"""Size thresholds at which operators switch execution strategy. They never affect exact results."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """A threshold that can be overridden with the Spark config ``key``."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast lookup table. Larger tables use a shuffle join.
BROADCAST_BYTES = Limit("spark.basketlens.broadcastBytes", 32 * 2**20)
# Keys with more rows than this are treated as skewed and spread across multiple tasks.
HOT_KEY_ROWS = Limit("spark.basketlens.hotKeyRows", 50_000)
# Features shared by more vectors than this are treated as frequent and not used to generate vector pairs.
MAX_POSTING_LENGTH = Limit("spark.basketlens.postingLength", 1_000)
# Sparse vectors with more entries than this are never collected into a single row.
MAX_VECTOR_LENGTH = Limit("spark.basketlens.vectorLength", 20_000)
# Multiplications per tile of a sparse matrix product.
TILE_PRODUCTS = Limit("spark.basketlens.tileProducts", 8_000_000)
# Vectors on each side of a tile in a nearest-neighbour search.
TILE_VECTORS = Limit("spark.basketlens.tileVectors", 16_384)
# Entries per stored block of a sparse matrix.
BLOCK_ENTRIES = Limit("spark.basketlens.blockEntries", 800_000)


def default_partition_count(df: DataFrame) -> int:
    """Return enough partitions to use the whole cluster: the larger of default parallelism and shuffle partitions."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def stable_task_count(total_work: float, task_capacity: float, cores: int = 8) -> int:
    """Return the number of tasks needed to keep each within ``task_capacity``, in waves of ``cores`` tasks.

    The count is rounded up to fill the last wave, but capped to avoid tiny tasks. It does not depend on
    the actual cluster size, which suits models that are sensitive to input partitioning.
    """
    waves = math.ceil(total_work / (task_capacity * cores))
    return max(1, min(waves * cores, math.ceil(32 * total_work / task_capacity)))


def task_count(df: DataFrame, total_work: float, task_capacity: float) -> int:
    """Return ``stable_task_count`` for the cluster's current default parallelism."""
    return stable_task_count(
        total_work, task_capacity, df.sparkSession.sparkContext.defaultParallelism
    )
