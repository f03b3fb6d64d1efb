"""Block nested-loop products that shuffle and store their inputs only once.

Shuffle-based tiling replicates both sides for every tile, so the shuffled data outgrows the input.
Here each side is stored as blocks of bounded size, and Spark pairs the blocks at read time. Each task holds
one query block and its partial results in memory while it streams a bounded group of target blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from basketlens.sources.storage import materialize

Blocks = DataFrame | RDD
SweepKernel = Callable[[pa.Table, Iterator[pa.Table]], pa.Table]

_BLOCKS_PER_TASK = 128
_RESULT_BYTES = 2**21
_BLOCK_BYTES = 2**25


def materialize_blocks(
    df: DataFrame,
    n_blocks: int,
    block: Column,
    preprocess: Callable[[pa.Table], pa.Table] = lambda table: table,
    compression: str | None = None,
) -> DataFrame:
    """Materialize ``df`` as one row of Arrow IPC ``data`` per block, each in its own partition.

    ``block`` assigns each input row a block ID below ``n_blocks``.
    """

    def serialize_block(table: pa.Table) -> pa.Table:
        payload = preprocess(table.drop_columns("block")).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink,
            payload.schema,
            options=pa.ipc.IpcWriteOptions(compression=compression),
        ) as writer:
            writer.write_table(payload)
        return pa.table(
            {"block": table["block"][:1], "data": [sink.getvalue().to_pybytes()]}
        )

    partitioned_df = df.withColumn("block", block.cast("int")).repartitionById(
        n_blocks, col("block")
    )
    return materialize(
        partitioned_df.groupBy("block").applyInArrow(
            lambda table: serialize_block(table), "block int, data binary"
        )
    )


def pack_blocks(
    df: DataFrame, preprocess: Callable[[pa.Table], pa.Table] = lambda table: table
) -> RDD:
    """Serialize each partition of ``df`` into ``(block, data)`` rows of bounded size, without shuffling or persisting."""
    block_bytes = _BLOCK_BYTES

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            if (buffered_bytes := buffered_bytes + batch.nbytes) >= block_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, table in enumerate(chunk_batches(batches)):
            for batch in preprocess(table).combine_chunks().to_batches():
                data = (
                    batch.schema.serialize().to_pybytes()
                    + batch.serialize().to_pybytes()
                )
                yield pa.record_batch({"block": [block_id], "data": [data]})

    return df.mapInArrow(serialize_partition, "block long, data binary").rdd


@contextmanager
def cached(blocks: RDD) -> Iterator[RDD]:
    """Persist ``blocks`` on the executors for the duration of the context.

    Run an action on them before calling ``sweep``, otherwise every executor may compute every block.
    """
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist()


def fits_single_task(n_blocks: int) -> bool:
    """Return whether one task can process all ``n_blocks`` target partitions, so that its results need no merging."""
    return n_blocks <= _BLOCKS_PER_TASK


def sweep_to_blocks(
    queries: Blocks,
    targets: Blocks,
    kernel: SweepKernel,
    size: int = _BLOCK_BYTES,
    compression: str | None = None,
) -> RDD:
    """Return the results of ``sweep`` as blocks of about ``size`` bytes, usable as the targets of another sweep."""
    queries, targets = (
        side.rdd if isinstance(side, DataFrame) else side for side in (queries, targets)
    )

    def deserialize_block(data: bytes) -> pa.Table:
        return pa.ipc.open_stream(
            data, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_all()

    def serialize_results(results: pa.Table) -> Iterator[bytes]:
        options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
        for batch in results.to_batches(
            max(1, len(results) * size // max(results.nbytes, 1))
        ):
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), batch.schema, options=options
            ) as writer:
                writer.write_batch(batch)
            yield sink.getvalue().to_pybytes()

    def apply_kernel(pairs: Iterator[tuple]) -> Iterator[tuple[int, bytes]]:
        for (block_id, query_data), query_pairs in groupby(
            pairs, key=lambda pair: pair[0]
        ):
            for result in serialize_results(
                kernel(
                    deserialize_block(query_data),
                    (
                        deserialize_block(target_data)
                        for _, (_, target_data) in query_pairs
                    ),
                )
            ):
                yield block_id, result
        # Python workers are reused across tasks and would otherwise retain the memory that Arrow has freed.
        pa.default_memory_pool().release_unused()

    coalesced_targets = targets.coalesce(
        math.ceil(max(targets.getNumPartitions(), 1) / _BLOCKS_PER_TASK)
    )
    return queries.cartesian(coalesced_targets).mapPartitions(apply_kernel)


def block_rows(spark: SparkSession, blocks: RDD, schema: str) -> DataFrame:
    """Deserialize ``blocks`` into a DataFrame with the given schema."""

    def deserialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["data"]:
                yield from pa.ipc.open_stream(data.as_py())

    return spark.createDataFrame(blocks, "block long, data binary").mapInArrow(
        deserialize_partition, schema
    )


def sweep(
    queries: Blocks, targets: Blocks, kernel: SweepKernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to all pairs of query and target blocks. At least one side must come from ``materialize_blocks``.

    The caller must merge the partial results when the targets span several tasks. Results are compressed
    because the worker that deserializes them receives many blocks at once.
    """
    spark = (queries if isinstance(queries, DataFrame) else targets).sparkSession
    return block_rows(
        spark, sweep_to_blocks(queries, targets, kernel, _RESULT_BYTES, "zstd"), schema
    )
