"""Exactly-once Parquet sinks for streaming micro-batches.

Each batch is written to its own directory, which readers ignore until the write is committed. Writes
are idempotent: a batch replayed after a failure overwrites its directory with the same rows.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators.joins import lookup_join
from basketlens.operators.ranking import first_per_group
from basketlens.sources.storage import is_write_complete, glob_paths
from basketlens.sources.tables import write_parquet

# By default Spark ignores files over a week older than the newest file, even if they have only just arrived.
NO_AGE_LIMIT = "36500d"

_CHANGES, _SNAPSHOT = "batch", "snapshot"


def _list_complete_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """Return the directory of each committed batch, keyed by batch id."""
    batch_dirs = map(
        posixpath.dirname,
        glob_paths(spark, posixpath.join(path, f"{_CHANGES}-*", "_SUCCESS")),
    )
    return {int(batch_dir.rsplit("-", 1)[1]): batch_dir for batch_dir in batch_dirs}


@dataclass(frozen=True)
class AppendTable:
    """An append-only table."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch."""
        write_parquet(batch_df, self.path, f"{_CHANGES}-{batch_id}")

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self.spark.read.schema(self.schema).parquet(
            *_list_complete_batches(self.spark, self.path).values()
        )


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table. Batches write only changed rows, and reads return the latest row per key.

    A full snapshot is written every ``snapshot_interval`` batches, which bounds the number of batches a
    read must merge. Directories older than the latest snapshot can be archived. Snapshots are partitioned
    by ``part``, an integer expression over the keys, so a batch reads only the partitions it affects.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    snapshot_interval: int = 20
    part: Column | int = 0

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and replace rows with existing keys."""
        versioned_df = changes_df.withColumns(
            {"_batch": lit(batch_id), "part": lit(self.part)}
        )
        write_parquet(versioned_df, self.path, f"{_CHANGES}-{batch_id}")
        if (batch_id + 1) % self.snapshot_interval == 0:
            snapshot_df = self._latest(
                self._versions(batch_id, newest_snapshot=batch_id - 1)
            ).hint("rebalance", "part")
            snapshot_df.write.parquet(
                self._folder(_SNAPSHOT, batch_id), mode="overwrite", partitionBy="part"
            )

    def read(
        self, before: int | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the current table, or its state prior to batch ``before``; None if nothing was written by then.

        ``keys_df`` holds distinct values of a subset of the key columns, which must determine ``part``.
        Only matching rows are merged, and all other partitions are pruned.
        """
        max_batch_id = (
            max(_list_complete_batches(self.spark, self.path), default=-1)
            if before is None
            else before - 1
        )
        if (
            versions_df := self._versions(max_batch_id, newest_snapshot=max_batch_id)
        ) is None:
            return None
        if keys_df is not None:
            partitions = [
                partition
                for (partition,) in keys_df.select(lit(self.part)).distinct().collect()
            ]
            versions_df = lookup_join(
                versions_df.filter(col("part").isin(partitions)),
                keys_df,
                keys_df.columns,
                "left_semi",
            )
        return self._latest(versions_df).drop("_batch", "part")

    def _folder(self, prefix: str, batch_id: int) -> str:
        return posixpath.join(self.path, f"{prefix}-{batch_id}")

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return first_per_group(versions_df, self.keys, [desc("_batch")])

    def _versions(self, max_batch_id: int, newest_snapshot: int) -> DataFrame | None:
        """Union the latest eligible snapshot with later batches up to ``max_batch_id``, listing nothing older."""
        change_dirs, snapshot_dfs = [], []
        for batch_id in range(max_batch_id, -1, -1):
            batch_dir = self._folder(_CHANGES, batch_id)
            snapshot_dir = self._folder(_SNAPSHOT, batch_id)
            if batch_id <= newest_snapshot and is_write_complete(
                self.spark, snapshot_dir
            ):
                snapshot_dfs.append(
                    self.spark.read.schema(
                        self.spark.read.parquet(batch_dir).schema
                    ).parquet(snapshot_dir)
                )
                break
            if is_write_complete(self.spark, batch_dir):
                change_dirs.append(batch_dir)
        dfs = snapshot_dfs + (
            [self.spark.read.parquet(*change_dirs)] if change_dirs else []
        )
        return reduce(DataFrame.unionByName, dfs) if dfs else None


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints next to its table, so it resumes where it stopped.

    ``every`` is the trigger interval. If it is None, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", posixpath.join(output_dir, f"{name}_progress"))
        .trigger(**trigger)
        .start()
    )
