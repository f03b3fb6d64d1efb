"""Exact substring deduplication of a corpus by merging Burrows-Wheeler transforms (BWTs).

Identical windows share the same anchor (minimizer): the n-gram with the smallest hash. Texts are split
into segments of consecutive windows with the same anchor, so only segments that share an anchor need
to be compared. Skipping anchors that occur once and deduplicating identical segments loses no matches.

Anchors are hash-partitioned into buckets of bounded size, and each bucket's segments into shards. The
first stage sorts each shard's suffixes and keeps only its BWT. The second merges the BWTs of a bucket
to find the intervals of suffixes that share a full window. To handle skew, segments with a very
frequent anchor are recursively split using longer anchors until their groups are small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline_outer,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substr,
)

from basketlens import limits
from basketlens.functions.numbers import hash_bucket
from basketlens.llm import bwt
from basketlens.llm.arrays import (
    CACHE_BATCH_BYTES,
    Batches,
    to_flat_bytes,
    ngram_hashes,
    minimizer_positions,
    rebatch,
    run_start_mask,
    splitmix64,
)
from basketlens.llm.corpus import (
    ID,
    TEXT,
    join_by_id,
    select_unique_texts,
    reliable_checkpoint,
)
from basketlens.llm.counting import filter_shared_keys
from basketlens.operators.joins import salted_join

WINDOW_BYTES = 200

# Segment bytes per BWT merge, sized so that the arrays fit in the CPU cache.
BUCKET_BYTES = limits.Limit("spark.basketlens.llm.mergeBytes", 2**18)
# Maximum number of distinct segments per anchor to merge without splitting further.
ANCHOR_SEGMENTS = limits.Limit("spark.basketlens.llm.anchorSegments", 4096)

_SHARDS_PER_BUCKET = 8
# Anchor lengths as fractions of the window. At 1.0, all segments in a group contain the same window.
_ANCHOR_SHARES = (0.16, 0.6, 1.0)
# The anchor never changes in periodic text, so segments are also split after this many windows.
_PERIODIC_WINDOWS = 512

_SEGMENT_KEY = ("key", "digest")
_SPAN_SCHEMA = "doc_id long, start long, stop long"


def _split_into_segments(
    batches: Batches, window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Split each ``content`` into segments. ``weight`` counts the anchor's occurrences, including copies."""
    for batch in rebatch(batches, CACHE_BATCH_BYTES, "content"):
        data, offsets = to_flat_bytes(batch["content"])
        hashes = ngram_hashes(data, anchor)
        anchor_positions = minimizer_positions(hashes, window - anchor + 1)
        starts = np.union1d(
            np.flatnonzero(run_start_mask(anchor_positions)), offsets[:-1]
        )
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(data)) + window - 1, offsets[row_idx + 1]
        )
        starts, stops, row_idx = (
            column[starts + window <= stops] for column in (starts, stops, row_idx)
        )

        keys = splitmix64(hashes[anchor_positions[starts]])
        run_starts = np.flatnonzero(
            run_start_mask(
                row_idx, keys, (starts - offsets[row_idx]) // _PERIODIC_WINDOWS
            )
        )
        run_lengths = np.diff(run_starts, append=len(starts))
        starts, stops, row_idx, view = (
            starts[run_starts],
            stops[run_starts + run_lengths - 1],
            row_idx[run_starts],
            memoryview(data),
        )
        digests = [
            xxhash.xxh3_64_intdigest(view[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        copies = batch["copies"].to_numpy()[row_idx]
        yield pa.record_batch(
            {
                "key": keys[run_starts],
                "weight": run_lengths * copies,
                "digest": np.array(digests, np.uint64),
                "copies": copies,
                ID: batch[ID].to_numpy()[row_idx],
                "start": starts - offsets[row_idx],
                "length": stops - starts,
            }
        )


def _compute_shard_bwt(segments: pa.Table) -> pa.Table:
    data, offsets = to_flat_bytes(segments["content"].combine_chunks())
    array_cols = {
        name: [segments[name].to_numpy()] for name in (ID, "start", "length", "copies")
    }
    return pa.table(
        {
            "bucket": segments["bucket"][:1],
            "transform": [bwt.compute_bwt(data, offsets).tobytes()],
            **array_cols,
        }
    )


def _merge_shards(shards: pa.Table, window: int) -> pa.Table:
    """Merge shard BWTs and return the spans of repeated windows in segments with no exact duplicate."""
    ids, starts, lengths, copies = (
        shards[name].combine_chunks().flatten().to_numpy()
        for name in (ID, "start", "length", "copies")
    )
    merged_bwt = bwt.MergedBWT(
        [
            np.frombuffer(transform, np.uint8)
            for transform in shards["transform"].to_pylist()
        ]
    )
    segments, offsets = merged_bwt.locate(lengths)
    repeated, _ = merged_bwt.refine(np.flatnonzero(offsets >= window), window)
    repeated = repeated[copies[segments[repeated]] == 1]

    packed_positions = np.sort(
        segments[repeated].astype(np.int64) << 32 | offsets[repeated]
    )
    run_starts = np.flatnonzero(
        run_start_mask(packed_positions - np.arange(len(packed_positions)))
    )
    segment_idx = packed_positions[run_starts] >> 32
    n_windows = np.diff(run_starts, append=len(packed_positions))
    span_starts = starts[segment_idx] + (packed_positions[run_starts] & 0xFFFFFFFF)
    return pa.table(
        {
            ID: ids[segment_idx],
            "start": span_starts,
            "stop": span_starts + n_windows + window - 1,
        }
    )


def _find_spans_by_bwt_merge(
    segments: DataFrame, n_bytes: int, window: int
) -> DataFrame:
    n_buckets = math.ceil(n_bytes / BUCKET_BYTES.of(segments))
    n_partitions = limits.task_count(segments, n_buckets, 32)
    array_fields_ddl = ", ".join(
        f"{name} array<long>" for name in (ID, "start", "length", "copies")
    )
    return (
        segments.withColumns(
            {
                "bucket": hash_bucket(n_buckets, "key"),
                "shard": hash_bucket(_SHARDS_PER_BUCKET, "digest"),
            }
        )
        .drop(*_SEGMENT_KEY)
        .repartition(n_partitions, "bucket", "shard")
        .groupBy("bucket", "shard")
        .applyInArrow(
            lambda shard: _compute_shard_bwt(shard),
            f"bucket int, transform binary, {array_fields_ddl}",
        )
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(lambda shards: _merge_shards(shards, window), _SPAN_SCHEMA)
    )


def _with_segment_content(segments: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each segment's ``content`` from its source document, shuffling each document at most once."""
    fields = [name for name in segments.columns if name != ID]
    segments_by_doc = segments.groupBy(ID).agg(
        collect_list(struct(*fields)).alias("wanted")
    )
    source_docs = join_by_id(
        docs.select(ID, "content"), segments.select(ID).distinct(), "left_semi"
    )
    with_content = F.transform(
        "wanted",
        lambda segment: segment.withField(
            "content", substr("content", segment.start + 1, segment.length)
        ),
    )
    return source_docs.join(segments_by_doc.hint("merge"), ID).select(
        ID, inline_outer(with_content)
    )


def _find_repeated_spans(
    docs: DataFrame, window: int, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Return possibly overlapping byte ranges covering the repeated windows in ``(doc_id, content, copies)``."""
    docs = docs.filter(length("content") >= window)
    split_fn = partial(_split_into_segments, window=window, anchor=anchor_lengths[0])
    occurrences = filter_shared_keys(
        docs, split_fn, ["digest", "copies", ID, "start", "length"]
    )
    first_occurrence = F.min(struct(ID, "start", "length")).alias("first")
    deduped = occurrences.groupBy(*_SEGMENT_KEY).agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    deduped = reliable_checkpoint(deduped.select(*_SEGMENT_KEY, "copies", "first.*"))
    duplicates = salted_join(
        occurrences,
        deduped.filter(col("copies") > 1).select(*_SEGMENT_KEY),
        _SEGMENT_KEY,
        "left_semi",
    )
    spans = reliable_checkpoint(
        duplicates.select(ID, "start", (col("start") + col("length")).alias("stop"))
    )

    # Skip anchors whose segments are all exact duplicates, since their spans are already covered.
    is_skewed = (count("*") > ANCHOR_SEGMENTS.of(docs)) & lit(len(anchor_lengths) > 1)
    anchor_stats = deduped.groupBy("key").agg(
        is_skewed.alias("crowded"), F.min("copies").alias("fewest")
    )
    candidates = reliable_checkpoint(
        salted_join(
            deduped,
            reliable_checkpoint(anchor_stats.filter(col("fewest") == 1).drop("fewest")),
            ["key"],
        )
    )
    bytes_by_skew = dict(candidates.groupBy("crowded").agg(F.sum("length")).collect())
    if False in bytes_by_skew:
        segments = _with_segment_content(
            candidates.filter(~col("crowded")).drop("crowded"), docs
        )
        spans = spans.union(
            reliable_checkpoint(
                _find_spans_by_bwt_merge(segments, bytes_by_skew[False], window)
            )
        )
    if True in bytes_by_skew:
        segments = _with_segment_content(
            candidates.filter("crowded").select(ID, "start", "length", "copies"), docs
        )
        indexed_segments = reliable_checkpoint(
            segments.withColumn("segment", monotonically_increasing_id())
        )
        relative_spans = _find_repeated_spans(
            indexed_segments.select(col("segment").alias(ID), "content", "copies"),
            window,
            anchor_lengths[1:],
        )
        joined = relative_spans.toDF("segment", "low", "high").join(
            indexed_segments.filter(col("copies") == 1).hint("merge"), "segment"
        )
        spans = spans.union(
            joined.select(ID, col("start") + col("low"), col("start") + col("high"))
        )
    return spans


def _remove_ranges(content: bytes, ranges: list[dict]) -> tuple[bytes, list[dict]]:
    """Remove sorted byte ranges from ``content`` and return the remaining bytes and the merged spans."""
    spans = []
    for byte_range in ranges:
        if spans and byte_range["start"] <= spans[-1]["stop"]:
            spans[-1]["stop"] = max(spans[-1]["stop"], byte_range["stop"])
        else:
            spans.append(byte_range)
    boundaries = [
        0,
        *(offset for span in spans for offset in (span["start"], span["stop"])),
        len(content),
    ]
    return (
        b"".join(
            content[start:stop]
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        ),
        spans,
    )


def _remove_ranges_from_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    for batch in rebatch(batches, 8 * CACHE_BATCH_BYTES, "content"):
        contents, ranges = batch["content"].to_pylist(), batch["ranges"].to_pylist()
        remaining, spans = zip(
            *(
                _remove_ranges(content, doc_ranges or [])
                for content, doc_ranges in zip(contents, ranges)
            )
        )
        sizes = list(map(len, contents))
        yield pa.record_batch(
            {
                ID: batch[ID],
                "n_bytes": sizes,
                "spans": pa.array(spans, spans_type),
                "kept": remaining,
            }
        )


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES
) -> DataFrame:
    """Remove every substring of at least ``window`` UTF-8 bytes that occurs more than once in the input.

    Returns one row per document with its original size ``n_bytes``, the maximal removed ``spans`` as
    ``(start, stop)`` byte offsets, and the remaining bytes in ``kept``, which is binary because a span
    may end inside a multi-byte character. All occurrences are removed, including overlapping ones and
    those within a single document. Matches never cross document boundaries.

    Null text is treated as empty, text shorter than the window is unchanged, and long text is searched
    in full. Rows with a null id are dropped and the rest are deduplicated by id; identical texts with
    different ids count as repeats. Empty input returns no rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("the window must hold at least one byte")
    binary_docs = select_unique_texts(docs).select(
        ID, col(TEXT).cast("binary").alias("content")
    )
    anchor_lengths = sorted(
        {math.ceil(fraction * window) for fraction in _ANCHOR_SHARES}
    )
    spans = _find_repeated_spans(
        binary_docs.withColumn("copies", lit(1)), window, anchor_lengths
    )
    ranges = spans.groupBy(ID).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("ranges")
    )
    affected_ids = reliable_checkpoint(spans.select(ID).distinct())
    affected_docs = join_by_id(binary_docs, affected_ids, "left_semi").join(
        ranges.hint("merge"), ID
    )
    docs_with_ranges = affected_docs.unionByName(
        join_by_id(binary_docs, affected_ids, "left_anti"), allowMissingColumns=True
    )
    return docs_with_ranges.mapInArrow(
        _remove_ranges_from_batches,
        "doc_id long, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary",
    )
