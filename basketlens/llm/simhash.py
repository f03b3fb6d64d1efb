"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Each half of a fingerprint is a key in its own hash table. Two fingerprints within a given Hamming distance
are within about half that distance in at least one half, so probing a small Hamming ball in each table
finds every pair. Identical fingerprints are deduplicated before matching.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
)

from basketlens import limits
from basketlens.llm.arrays import CACHE_BATCH_BYTES, Batches, rebatch
from basketlens.llm.components import connected_components
from basketlens.llm.corpus import (
    ID,
    TEXT,
    join_by_id,
    deduplicate_by_id,
    reliable_checkpoint,
    texts,
)
from basketlens.operators.joins import lookup_join
from basketlens.sources.storage import materialize_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SEGMENTS, _SEGMENT_BITS = 2, 32
_VOTE_BATCH_SIZE = 2**16 - 1


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority vote of the word shingles' XXH64 hashes as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, CACHE_BATCH_BYTES, TEXT):
            fingerprints = [
                compute_simhash(text, shingle_words)
                for text in batch[TEXT].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch({ID: batch[ID], "bits": fingerprints})

    return texts(docs).mapInArrow(hash_partition, "doc_id long, bits long")


def _hamming_ball_masks(n_bits: int, radius: int) -> list[int]:
    """Return all signed 64-bit XOR masks that flip up to ``radius`` of the lowest ``n_bits`` bits."""
    masks = (
        sum(1 << bit for bit in flipped)
        for n in range(radius + 1)
        for flipped in combinations(range(n_bits), n)
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def _segment_key(segment: Column) -> Column:
    """Pack a segment's index and its fingerprint bits into a single join key."""
    shifted = call_function("shiftrightunsigned", col("bits"), segment * _SEGMENT_BITS)
    return (
        shifted.bitwiseAND(2**_SEGMENT_BITS - 1)
        + segment.cast("long") * 2**_SEGMENT_BITS
    )


def _expand_keys(df: DataFrame, key: Column, masks: list[int]) -> DataFrame:
    exploded_df = df.withColumn("mask", explode(lit(np.array(masks, np.int64))))
    return exploded_df.select(
        "node", "bits", key.alias("origin"), key.bitwiseXOR(col("mask")).alias("key")
    )


def _build_probes(nodes_df: DataFrame, max_distance: int) -> DataFrame:
    """Build the index probe keys. By the pigeonhole principle, any match has a segment within its search radius.

    For each pair of keys, only the larger probes for the smaller, to avoid symmetric lookups.
    """
    radii = ((max_distance - segment) // _SEGMENTS for segment in range(_SEGMENTS))
    probes_df, *segment_dfs = (
        _expand_keys(
            nodes_df,
            _segment_key(lit(segment)),
            _hamming_ball_masks(_SEGMENT_BITS, radius),
        )
        for segment, radius in enumerate(radii)
        if radius >= 0
    )
    for segment_df in segment_dfs:
        probes_df = probes_df.union(segment_df)
    return probes_df.filter(col("key") <= col("origin")).drop("origin")


def _verify_candidates(
    probes_df: DataFrame, index_df: DataFrame, max_distance: int
) -> DataFrame:
    entries_df = index_df.select(
        "key", col("node").alias("other"), col("bits").alias("other_bits")
    )
    distance = bit_count(col("bits").bitwiseXOR(col("other_bits")))
    return (
        probes_df.join(entries_df.hint("merge"), "key")
        .filter(distance.between(1, max_distance))
        .select("node", "other")
    )


def find_hamming_edges(
    nodes_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``(node, other)`` at least once for each pair of distinct ``(node, bits)`` rows within ``max_distance``.

    Hot keys are excluded from the regular join to avoid skew. Their fingerprints and probes use a
    meet-in-the-middle join instead: each side flips up to half the distance across all 64 bits, so the
    cost per fingerprint does not depend on how many share the key.
    """
    segments_df = nodes_df.withColumn("segment", explode(lit(list(range(_SEGMENTS)))))
    index_df = segments_df.withColumn("key", _segment_key(col("segment")))
    probes_df = _build_probes(nodes_df, max_distance)
    key_counts = index_df.groupBy("key").count()
    hot_keys, n_hot_keys = materialize_with_count(
        key_counts.filter(col("count") > limits.MAX_POSTING_LENGTH.of(index_df)).select(
            "key"
        )
    )
    if not n_hot_keys:
        return _verify_candidates(probes_df, index_df, max_distance)

    def expand_hot_keys(df: DataFrame, radius: int) -> DataFrame:
        hot_nodes_df = (
            lookup_join(df, hot_keys, "key", "left_semi")
            .select("node", "bits")
            .distinct()
        )
        return _expand_keys(hot_nodes_df, col("bits"), _hamming_ball_masks(64, radius))

    regular_edges = _verify_candidates(
        *(
            lookup_join(df, hot_keys, "key", "left_anti")
            for df in (probes_df, index_df)
        ),
        max_distance,
    )
    half_distance = max_distance // 2
    return regular_edges.union(
        _verify_candidates(
            expand_hot_keys(probes_df, max_distance - half_distance),
            expand_hot_keys(index_df, half_distance),
            max_distance,
        )
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    fingerprints_df = reliable_checkpoint(_compute_fingerprints(docs, shingle_words))
    nodes_df = reliable_checkpoint(
        fingerprints_df.groupBy("bits").agg(
            F.min(ID).alias("node"), count("*").alias("copies")
        )
    )
    components_df = connected_components(
        find_hamming_edges(nodes_df.drop("copies"), max_distance)
    )
    duplicate_groups_df = (
        nodes_df.join(components_df.hint("merge"), "node", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select("bits", coalesce("component", "node").alias("component"))
    )
    return lookup_join(fingerprints_df, duplicate_groups_df, "bits", "left").select(
        ID,
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        coalesce("component", ID).alias("component_id"),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents and return ``(doc_id, fingerprint, component_id)``.

    Documents are connected if their fingerprints differ by at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component.

    Shingles are taken from the full text after ASCII lowercasing and are not deduplicated. A text shorter
    than a shingle forms a single shingle. Null or blank text has fingerprint 0 and is matched like any other.
    Tied bit votes resolve to 0. Rows with a null id are dropped and duplicate ids count once. Empty input
    returns no rows. Other columns are ignored.
    """
    return _assign_groups(
        deduplicate_by_id(docs.select(ID, TEXT)), shingle_words, max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates_df = _assign_groups(docs, shingle_words, max_distance).filter(
        col(ID) != col("component_id")
    )
    return join_by_id(docs, duplicates_df.select(ID), "left_anti")
