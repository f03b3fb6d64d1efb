"""Corpus-wide deduplication of exact and near-duplicate lines.

Exact duplicates are removed first. MinHash signatures of character shingles (Broder, 1997) then place
similar lines in the same LSH bucket in at least one band, exact Jaccard similarity verifies the edges,
and union-find clusters them. To avoid an all-pairs comparison per bucket, members are compared with one
pivot, and only those left outside the bucket's largest component are compared with all others, in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline_outer,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from basketlens import limits
from basketlens.functions.numbers import hash_bucket, explode_buckets
from basketlens.llm.arrays import (
    CACHE_BATCH_BYTES,
    Batches,
    to_code_points,
    ngram_hashes,
    lengths_to_offsets,
    rebatch,
    run_start_mask,
    splitmix64,
    sort_hashes,
)
from basketlens.llm.components import connected_components, local_components
from basketlens.llm.corpus import (
    ID,
    TEXT,
    WHITE_SPACE,
    WORD_PATTERN,
    join_by_id,
    let,
    deduplicate_by_id,
    reliable_checkpoint,
    texts,
)
from basketlens.llm.counting import filter_shared_keys
from basketlens.operators.joins import lookup_join, salted_join
from basketlens.sources.storage import materialize_with_count

# Target number of lines on each side of a comparison tile.
TILE_LINES = limits.Limit("spark.basketlens.llm.tileLines", 128)

_LINE_KEY = (ID, "line_no")
_TILES_AT_ONCE, _COLUMNS_AT_ONCE = 64, 2**14


@dataclass(frozen=True)
class LineSimilarity:
    """Near-duplicate criteria for lines. Lines are lowercased and trimmed before comparison."""

    shingle_chars: int = 7
    """Shingle length in characters. A shorter line forms a single shingle."""
    threshold: float = 0.8
    """Minimum Jaccard similarity between the shingle sets of two lines."""
    band_rows: int = 6
    recall: float = 0.995
    """Probability that a pair exactly at the threshold shares a bucket. It is higher for more similar pairs."""
    seed: int = 42

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to reach the target recall."""
        miss_prob = 1 - self.threshold**self.band_rows
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    def normalize(self, line: str) -> str:
        """Trim and lowercase a line, then pad it to one shingle with newlines, which cannot occur within a line."""
        return line.strip(WHITE_SPACE).lower().ljust(self.shingle_chars, "\n")

    def _shingles(
        self, lines: Sequence[str], dtype: type = np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle hashes of all lines and the shingle count per line."""
        code_points, offsets = to_code_points([self.normalize(line) for line in lines])
        cross_line_indices = (
            offsets[1:-1, None] - np.arange(1, self.shingle_chars)
        ).ravel()
        hashes = ngram_hashes(code_points, self.shingle_chars, dtype)
        return (
            np.delete(hashes, cross_line_indices),
            np.diff(offsets) - self.shingle_chars + 1,
        )

    def holds_in_pairs(self, left: Sequence[str], right: Sequence[str]) -> np.ndarray:
        """Return whether each pair ``(left[i], right[i])`` meets the Jaccard similarity threshold."""
        pair_bits = np.uint64(len(left).bit_length())
        pair_prefixes = (
            np.arange(len(left), dtype=np.uint64) << np.uint64(64) - pair_bits
        )

        def deduplicate_per_pair(
            prefixed_hashes: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            prefixed_hashes.sort()
            distinct = prefixed_hashes[run_start_mask(prefixed_hashes)]
            return distinct, np.diff(
                np.searchsorted(distinct, pair_prefixes), append=len(distinct)
            )

        (left_shingles, n_left), (right_shingles, n_right) = (
            deduplicate_per_pair(hashes >> pair_bits | np.repeat(pair_prefixes, counts))
            for hashes, counts in map(self._shingles, (left, right))
        )
        _, n_union = deduplicate_per_pair(np.append(left_shingles, right_shingles))
        return (n_left + n_right - n_union) / n_union >= self.threshold

    def holds_in_tile(self, left: Sequence[str], right: Sequence[str]) -> np.ndarray:
        """Return a boolean matrix of whether each pair ``(left[i], right[j])`` meets the Jaccard similarity threshold."""
        hashes, counts = self._shingles([*left, *right])
        sorted_hashes, order = sort_hashes(hashes)
        line_indices = np.repeat(np.arange(len(counts)), counts)[order]
        is_distinct = run_start_mask(sorted_hashes, line_indices)
        is_first = run_start_mask(sorted_hashes[is_distinct])
        line_indices = line_indices[is_distinct]
        # Only shingles shared by several lines need a column. Columns are processed in blocks to bound memory.
        set_sizes = np.bincount(line_indices)
        is_shared = ~(is_first & np.append(is_first[1:], True))
        line_indices = line_indices[is_shared]
        columns = np.cumsum(is_first[is_shared]) - 1
        n_common = np.zeros((len(left), len(right)))
        for block in np.split(
            np.arange(len(line_indices)),
            np.flatnonzero(run_start_mask(columns // _COLUMNS_AT_ONCE)),
        )[1:]:
            incidence = np.zeros(
                (len(counts), columns[block[-1]] % _COLUMNS_AT_ONCE + 1), np.float32
            )
            incidence[line_indices[block], columns[block] % _COLUMNS_AT_ONCE] = 1
            n_common += incidence[: len(left)] @ incidence[len(left) :].T
        return (
            n_common
            / (set_sizes[: len(left), None] + set_sizes[len(left) :] - n_common)
            >= self.threshold
        )

    def band_keys(self, lines: Sequence[str]) -> np.ndarray:
        """Return the LSH bucket keys of each line, one hash per band of its MinHash signature."""
        hashes, counts = self._shingles(lines, np.uint32)
        hashes ^= hashes >> np.uint32(15)
        starts = lengths_to_offsets(counts)[:-1]
        permuted = np.empty_like(hashes)
        num_perm = self.band_rows * self.bands
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=(num_perm + 1) // 2, dtype=np.uint32
            )
            | 1
        )
        # A reversed permutation is also a permutation, so each multiplication yields two values: the min and the max.
        signatures = np.empty((2, len(multipliers), len(lines)), np.uint32)
        for multiplier, min_hashes, max_hashes in zip(multipliers, *signatures):
            np.multiply(hashes, multiplier, permuted)
            np.minimum.reduceat(permuted, starts, out=min_hashes)
            np.maximum.reduceat(permuted, starts, out=max_hashes)
        keys = np.arange(self.bands, dtype=np.uint64)[:, None] << np.uint64(32)
        for row in (
            signatures.reshape(-1, len(lines))[:num_perm]
            .reshape(self.bands, self.band_rows, -1)
            .swapaxes(0, 1)
        ):
            keys = splitmix64(keys + row)
        return keys.T


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, line_no, first)`` for exact duplicates of an earlier line. Shuffles 128-bit hashes, not text."""
    lines = docs.select(ID, posexplode(split(TEXT, "\n")).alias("line_no", "line"))
    has_word = (F.ascii("line") > ord(" ")) | col("line").rlike(WORD_PATTERN)
    hash_cols = (xxhash64(lit(name), "line").alias(name) for name in ("high", "low"))
    digests = reliable_checkpoint(lines.filter(has_word).select(*_LINE_KEY, *hash_cols))
    groups = digests.groupBy("high", "low").agg(
        F.min(struct(*_LINE_KEY)).alias("first"), count("*").alias("copies")
    )
    duplicates = lookup_join(
        digests, groups.filter(col("copies") > 1).drop("copies"), ["high", "low"]
    )
    return reliable_checkpoint(
        duplicates.filter(struct(*_LINE_KEY) != col("first")).select(
            *_LINE_KEY, "first"
        )
    )


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy(ID).agg(sort_array(collect_list("line_no")).alias("line_nos"))


def _candidates(
    docs: DataFrame, exact_duplicates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return ``(node, doc_id, line_no, line, buckets)`` for distinct lines that share an LSH bucket with another line."""

    def compute_band_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, CACHE_BATCH_BYTES // 2, TEXT):
            distinct_lines = []
            for doc_id, text, line_nos in zip(*batch.to_pydict().values()):
                lines, duplicate_nos = enumerate(text.split("\n")), set(line_nos or ())
                distinct_lines += [
                    (doc_id, i, line)
                    for i, line in lines
                    if i not in duplicate_nos and line.strip(WHITE_SPACE)
                ]
            if distinct_lines:
                *line_keys, lines = zip(*distinct_lines)
                keys = similarity.band_keys(lines).ravel()
                line_key_cols = {
                    name: np.repeat(values, similarity.bands)
                    for name, values in zip(_LINE_KEY, line_keys)
                }
                yield pa.record_batch(
                    {
                        "key": keys,
                        "weight": np.ones(len(keys), np.int8),
                        **line_key_cols,
                    }
                )

    members = filter_shared_keys(
        join_by_id(texts(docs), _collect_line_numbers(exact_duplicates), "left"),
        compute_band_keys,
        _LINE_KEY,
    )
    by_line = members.groupBy(ID, col("line_no").cast("int").alias("line_no"))
    line_buckets = reliable_checkpoint(
        by_line.agg(collect_list("key").alias("buckets"))
    )
    line_structs = let(
        split(TEXT, "\n"),
        lambda lines: transform(
            "line_nos", lambda i: struct(i.alias("line_no"), lines[i].alias("line"))
        ),
    )
    candidate_lines = join_by_id(docs, _collect_line_numbers(line_buckets)).select(
        ID, inline_outer(line_structs)
    )
    return reliable_checkpoint(
        candidate_lines.join(line_buckets.hint("merge"), list(_LINE_KEY)).withColumn(
            "node", monotonically_increasing_id()
        )
    )


def _find_pivot_edges(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return edges from each line to the similar pivots (lowest node ids) of its buckets. Each pair is compared once."""

    def verify_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, CACHE_BATCH_BYTES // 2, "line"):
            is_similar = similarity.holds_in_pairs(
                batch["line"].to_pylist(), batch["pivot_line"].to_pylist()
            )
            yield batch.select(["node", "pivot"]).filter(is_similar)

    members = lines.select("node", explode("buckets").alias("bucket"))
    line_texts = lines.select("node", "line")
    pairs = lookup_join(
        members, members.groupBy("bucket").agg(F.min("node").alias("pivot")), "bucket"
    )
    pairs = reliable_checkpoint(
        pairs.filter(col("node") != col("pivot")).select("node", "pivot").distinct()
    )
    with_pivot = salted_join(pairs, line_texts.toDF("pivot", "pivot_line"), ["pivot"])
    return with_pivot.join(line_texts.hint("merge"), "node").mapInArrow(
        verify_pairs, "node long, pivot long"
    )


def _find_tile_edges(tiles: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return spanning edges that connect components with similar lines on opposite sides of a tile."""

    def find_edges(tile: dict) -> np.ndarray:
        sides = [tile["left"], tile["right"]]
        similar_pairs = np.nonzero(
            similarity.holds_in_tile(
                *([member["line"] for member in side] for side in sides)
            )
        )
        components = (
            np.array([member["component"] for member in side]) for side in sides
        )
        return np.stack(
            local_components(
                *(side[indices] for side, indices in zip(components, similar_pairs))
            )
        )

    def verify_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _TILES_AT_ONCE):
            yield pa.record_batch(
                list(np.hstack([find_edges(tile) for tile in batch.to_pylist()])),
                ["node", "root"],
            )

    return tiles.select("left", "right").mapInArrow(
        verify_tiles, "node long, root long"
    )


def _build_remaining_tiles(lines: DataFrame, components: DataFrame) -> DataFrame | None:
    """Build comparison tiles for buckets that still span several components, or return None if none need them.

    The tiles pair the lines outside a bucket's largest component with all members of that bucket.
    """
    with_component = lookup_join(lines, components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    members = with_component.select(
        "node", "line", "component", explode("buckets").alias("bucket")
    )
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("n"), bit_xor(xxhash64("node")).alias("who")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        max_by("component", "n").alias("main"),
        F.sum("n").alias("n_right"),
        (F.sum("n") - F.max("n")).alias("n_left"),
        bit_xor("who").alias("who"),
        F.min("component").alias("first"),
    )
    # The pivot pass already resolved two-line buckets. Buckets with identical members are deduplicated across bands.
    unresolved = bucket_stats.filter(
        (col("n_left") > 0) & (col("n_right") > 2)
    ).dropDuplicates(["first", "who"])
    unresolved, n_unresolved = materialize_with_count(
        reliable_checkpoint(unresolved.drop("first", "who"))
    )
    if not n_unresolved:
        return None
    members = reliable_checkpoint(lookup_join(members, unresolved, "bucket"))
    is_main = col("component") == col("main")

    def build_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        n_chunks, n_other_chunks = (
            ceil(col(f"n_{name}") / TILE_LINES.of(df)) for name in (side, other_side)
        )
        by_chunk = df.groupBy(
            "bucket",
            hash_bucket(n_chunks, "node").alias(f"{side}_no"),
            n_other_chunks.alias("others"),
        )
        chunks = by_chunk.agg(collect_list(struct("component", "line")).alias(side))
        return chunks.withColumn(
            f"{other_side}_no", explode_buckets(col("others"))
        ).drop("others")

    left = build_side(members.filter(~is_main), "left", "right")
    right = build_side(members, "right", "left")
    return left.join(right.hint("merge"), ["bucket", "left_no", "right_no"])


def _find_near_duplicates(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return ``(doc_id, line_no, kept)`` for candidates that are not the first line of their connected component."""
    components = reliable_checkpoint(
        connected_components(_find_pivot_edges(lines, similarity))
    )
    if (tiles := _build_remaining_tiles(lines, components)) is not None:
        components = connected_components(
            components.union(_find_tile_edges(tiles, similarity))
        )
    line_components = reliable_checkpoint(
        lines.select("node", *_LINE_KEY).join(components.hint("merge"), "node")
    )
    first_lines = line_components.groupBy("component").agg(
        F.min(struct(*_LINE_KEY)).alias("kept")
    )
    return (
        lookup_join(line_components, first_lines, "component")
        .filter(struct(*_LINE_KEY) != col("kept"))
        .select(*_LINE_KEY, "kept")
    )


def _find_exact_and_near_duplicates(
    docs: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, DataFrame]:
    docs = docs.select(col(ID).cast("long"), TEXT)
    exact_duplicates = _find_exact_duplicates(docs)
    return exact_duplicates, _find_near_duplicates(
        _candidates(docs, exact_duplicates, similarity), similarity
    )


def duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return ``(doc_id, line_no, kept_doc_id, kept_line_no)``, mapping each duplicate line to the line retained for it."""
    exact_duplicates, near_duplicates = _find_exact_and_near_duplicates(
        deduplicate_by_id(docs.select(ID, TEXT)), similarity
    )
    exact_with_kept = lookup_join(
        exact_duplicates,
        near_duplicates.select(struct(*_LINE_KEY).alias("first"), "kept"),
        "first",
        "left",
    )
    removed = near_duplicates.unionByName(
        exact_with_kept.select(*_LINE_KEY, coalesce("kept", "first").alias("kept"))
    )
    return removed.select(
        *_LINE_KEY, *(col("kept")[name].alias(f"kept_{name}") for name in _LINE_KEY)
    )


def _with_removed_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return ``(doc_id, row, line_nos)``: each document as a struct, and the line numbers to remove (null if none)."""
    docs = deduplicate_by_id(docs)
    exact_duplicates, near_duplicates = _find_exact_and_near_duplicates(
        docs, similarity
    )
    removed = _collect_line_numbers(
        exact_duplicates.select(*_LINE_KEY).union(near_duplicates.select(*_LINE_KEY))
    )
    return join_by_id(docs.select(ID, struct("*").alias("row")), removed, "left")


def _deduplicated_text() -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_nos = array_except(sequence(lit(0), size(lines) - 1), "line_nos")
        return array_join(transform(retained_nos, lambda i: lines[i]), "\n")

    text = col("row")[TEXT]
    return when(col("line_nos").isNull(), text).otherwise(
        let(split(text, "\n"), join_retained_lines)
    )


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each document's deduplicated ``text``, ``n_removed`` and the zero-based indices of its ``removed_lines``.

    Lines are split on ``\\n``. In each cluster of transitively similar lines, within or across documents,
    the first by ``doc_id`` and position is kept. Blank lines are always kept, and lines are compared in
    full regardless of length. Null text becomes an empty string. Rows with a null id are dropped and the
    rest are deduplicated by id. Empty input produces no rows. Other columns are ignored.
    """
    removed_lines = coalesce("line_nos", array().cast("array<int>"))
    return _with_removed_lines(
        docs.select(ID, TEXT).fillna("", [TEXT]), similarity
    ).select(
        ID,
        _deduplicated_text().alias(TEXT),
        size(removed_lines).cast("long").alias("n_removed"),
        removed_lines.alias("removed_lines"),
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, preserving all columns and dropping documents that become blank."""
    deduplicated = _with_removed_lines(docs, similarity).withColumn(
        "row", col("row").withField(TEXT, _deduplicated_text())
    )
    return deduplicated.filter(
        col("line_nos").isNull() | col("row")[TEXT].rlike(WORD_PATTERN)
    ).select("row.*")
