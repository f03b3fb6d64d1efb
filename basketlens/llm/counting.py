"""Distributed corpus-wide counts of 64-bit keys, returned to the blocks of rows that contain the keys.

Shuffling one row per n-gram or band would move many times the size of the text. Instead, each block
pre-aggregates its keys and sends them, sorted and compressed, to range-partitioned buckets. The totals
come back in the same order, without the keys. This also avoids skew: a key that makes up a third of
the corpus costs no more per block than any other key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from basketlens import limits
from basketlens.functions.numbers import hash_bucket
from basketlens.llm.arrays import (
    Batches,
    iter_rows,
    lengths_to_offsets,
    pack,
    rebatch,
    run_start_mask,
    sort_hashes,
    unpack,
    restore_order,
)
from basketlens.llm.corpus import reliable_checkpoint

# Number of keys aggregated by one task.
KEYS_PER_BUCKET = limits.Limit("spark.basketlens.llm.bucketKeys", 1_000_000)
# Maximum requests per block. With more buckets than this, requests are merged by intermediate relays to stay large.
FAN_OUT = limits.Limit("spark.basketlens.llm.fanOut", 1024)

_BLOCK_ROWS = 500_000
_COUNTS_SCHEMA = "block long, keys binary, counts binary"
_REQUEST_SCHEMA = "bucket int, " + _COUNTS_SCHEMA
_RESPONSE_SCHEMA = "bucket int, block long, totals binary, n_distinct long"

# Returns a block's distinct keys (unsigned, ascending) and their counts within the block.
KeyCounter = Callable[[dict], tuple[np.ndarray, np.ndarray]]


class CorpusCounts(NamedTuple):
    """Corpus-wide key totals for every block."""

    replies: DataFrame
    """``(block, totals)`` rows; decode ``totals`` with ``unpack_totals``."""
    n_distinct: DataFrame
    """A single row with the number of keys that have a nonzero total."""


def assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Add a ``block`` id column and checkpoint the result so that the ids are stable across retries."""
    return reliable_checkpoint(
        blocks.withColumn("block", monotonically_increasing_id())
    )


def tally_of(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys (unsigned, ascending) and the sum of the weights for each."""
    sorted_keys, order = sort_hashes(keys)
    starts = np.flatnonzero(run_start_mask(sorted_keys))
    return sorted_keys[starts], _sum_runs(weights[order], starts)


def _sum_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(values)
    return np.diff(prefix_sums[starts], append=prefix_sums[-1])


def lookup_totals(keys: np.ndarray, response: Sequence[bytes]) -> np.ndarray:
    """Return the corpus total for each key. ``keys`` must be the keys the block aggregated with ``tally_of``."""
    sorted_keys, order = sort_hashes(keys)
    return restore_order(
        unpack_totals(response)[np.cumsum(run_start_mask(sorted_keys)) - 1], order
    )


def unpack_totals(response: Sequence[bytes]) -> np.ndarray:
    """Decode a block's totals, in the order of its distinct keys."""
    return np.concatenate([unpack(part) for part in response])


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    return {"keys": pack(np.diff(keys, prepend=np.uint64(0))), "counts": pack(counts)}


def _unpack_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(unpack(row["keys"]).view(np.uint64)), unpack(row["counts"])


def _build_requests(
    blocks: DataFrame, count_keys: KeyCounter, n_buckets: int
) -> DataFrame:
    def split_by_bucket(batches: Batches) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "bucket": pa.int32(),
                "block": pa.int64(),
                "keys": pa.binary(),
                "counts": pa.binary(),
            }
        )
        for row in iter_rows(batches):
            keys, counts = count_keys(row)
            bucket_ids = (keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
            boundaries = [*np.flatnonzero(run_start_mask(bucket_ids)), len(keys)]
            requests = [
                {
                    "bucket": int(bucket_ids[start]),
                    "block": row["block"],
                    **_pack_counts(keys[start:stop], counts[start:stop]),
                }
                for start, stop in zip(boundaries, boundaries[1:])
            ]
            yield pa.RecordBatch.from_pylist(requests, schema)

    return blocks.mapInArrow(split_by_bucket, _REQUEST_SCHEMA)


def _merge_requests(requests: pa.Table) -> pa.Table:
    keys, counts = zip(*map(_unpack_counts, requests.to_pylist()))
    merged = _pack_counts(*tally_of(np.concatenate(keys), np.concatenate(counts)))
    return pa.Table.from_pylist([{"block": requests["relay"][0].as_py(), **merged}])


def _answer_requests(requests: pa.Table, relay_responses: pa.Table | None) -> pa.Table:
    """Build one response per request, using the totals in ``relay_responses`` if given, else summing the requests."""
    keys, counts = zip(*map(_unpack_counts, requests.to_pylist()))
    sorted_keys, order = sort_hashes(np.concatenate(keys))
    is_first = run_start_mask(sorted_keys)
    n_distinct = np.zeros(len(requests), np.int64)
    if relay_responses is None:
        totals = _sum_runs(np.concatenate(counts)[order], np.flatnonzero(is_first))
        n_distinct[0] = np.count_nonzero(totals)
    else:
        totals = unpack_totals(relay_responses.sort_by("bucket")["totals"].to_pylist())
        n_distinct[0] = relay_responses["n_distinct"].to_numpy().sum()
    request_totals = restore_order(totals[np.cumsum(is_first) - 1], order)
    responses = [
        pack(part)
        for part in np.split(
            request_totals, lengths_to_offsets(list(map(len, keys)))[1:-1]
        )
    ]
    return pa.table(
        {
            "bucket": requests["bucket"],
            "block": requests["block"],
            "totals": responses,
            "n_distinct": n_distinct,
        }
    )


def _group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by ``group_col``, partitioning round-robin; with few large groups, hash partitioning would cause skew."""
    return df.repartitionById(
        min(n_groups, 4 * limits.default_partition_count(df)), group_col
    ).groupBy(group_col)


def _compute_responses(
    blocks: DataFrame, count_keys: KeyCounter, n_buckets: int, max_buckets: int
) -> DataFrame:
    if max_buckets >= n_buckets:
        requests = _group_round_robin(
            _build_requests(blocks, count_keys, n_buckets), "bucket", n_buckets
        )
        return requests.applyInArrow(
            lambda group: _answer_requests(group, None), _RESPONSE_SCHEMA
        )
    # Tree aggregation: a relay merges several blocks' requests for one coarse key range, then acts as a block itself.
    relays_per_range = math.ceil(n_buckets / max_buckets)
    relay_id = (
        col("bucket") * relays_per_range + hash_bucket(relays_per_range, "block")
    ).cast("int")
    requests = _group_round_robin(
        reliable_checkpoint(
            _build_requests(blocks, count_keys, max_buckets).withColumn(
                "relay", relay_id
            )
        ),
        "relay",
        n_buckets,
    )
    merged = requests.applyInArrow(lambda group: _merge_requests(group), _COUNTS_SCHEMA)
    relay_responses = reliable_checkpoint(
        _compute_responses(
            merged, _unpack_counts, n_buckets, max_buckets * FAN_OUT.of(blocks)
        )
    )
    responses_by_relay = _group_round_robin(
        relay_responses.withColumn("relay", col("block").cast("int")),
        "relay",
        n_buckets,
    )
    return requests.cogroup(responses_by_relay).applyInArrow(
        lambda left, right: _answer_requests(left, right), _RESPONSE_SCHEMA
    )


def compute_corpus_counts(
    blocks: DataFrame, count_keys: KeyCounter, n_keys: int
) -> CorpusCounts:
    """Sum key counts over blocks from ``assign_block_ids``, which hold at most ``n_keys`` uniformly hashed keys in total."""
    n_buckets = limits.task_count(blocks, n_keys, KEYS_PER_BUCKET.of(blocks))
    responses = reliable_checkpoint(
        _compute_responses(blocks, count_keys, n_buckets, FAN_OUT.of(blocks))
    )
    ordered_totals = sort_array(collect_list(struct("bucket", "totals")))["totals"]
    return CorpusCounts(
        responses.groupBy("block").agg(ordered_totals.alias("totals")),
        responses.agg(zeroifnull(F.sum("n_distinct"))),
    )


def filter_shared_keys(
    source: DataFrame, derive_rows: Callable[[Batches], Batches], columns: Sequence[str]
) -> DataFrame:
    """Apply ``derive_rows`` to ``source`` and keep the rows whose ``key`` has a total ``weight`` of at least 2.

    The derived rows contain ``key``, ``weight`` and the integer ``columns``. Rows that are filtered out
    are never materialized as Spark rows.
    """
    output_columns = ["key", *columns]
    packed_columns = ["weight", *output_columns]

    def pack_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(derive_rows(batches), _BLOCK_ROWS):
            packed = {name: [pack(batch[name].to_numpy())] for name in packed_columns}
            yield pa.record_batch({"n_rows": [len(batch)], **packed})

    def unpack_shared_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            is_shared = lookup_totals(unpack(row["key"]), row["totals"]) > 1
            yield pa.record_batch(
                {name: unpack(row[name])[is_shared] for name in output_columns}
            )

    blocks = assign_block_ids(
        source.mapInArrow(
            pack_blocks,
            ", ".join(["n_rows long", *(f"{n} binary" for n in packed_columns)]),
        )
    )
    counts = compute_corpus_counts(
        blocks.select("block", "key", "weight"),
        lambda row: tally_of(unpack(row["key"]), unpack(row["weight"])),
        blocks.agg(F.sum("n_rows")).first()[0] or 0,
    )
    blocks_with_totals = blocks.drop("weight").join(
        counts.replies.hint("merge"), "block"
    )
    return reliable_checkpoint(
        blocks_with_totals.mapInArrow(
            unpack_shared_rows, ", ".join(f"{name} long" for name in output_columns)
        )
    )
