"""Benchmark decontamination: approximate matching of benchmark items in documents, up to a maximum edit rate.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a string: each step
emits the current character, and a shared random bit decides whether to advance. Walks over strings
with a small edit distance resynchronize, so their embeddings have a small Hamming distance and
locality-sensitive hash (LSH) keys sampled from them often collide. Item-sized windows are embedded
with as many walks as the target recall requires, and each collision is verified by exact edit distance.

Embedding a window at every offset would cost thousands of steps per character of the corpus. However,
``k`` edits leave at least two of an item's ``k + 2`` disjoint seeds intact, so only windows with two
seed hits are considered. This prefilter has no false negatives. Document text is never shuffled.

A long excerpt also leaks an item, and line deduplication leaves exactly such excerpts behind. When
cleaning a corpus, each excerpt is therefore searched for as a separate item.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from basketlens import limits
from basketlens.functions.numbers import hash_bucket
from basketlens.llm.arrays import (
    Batches,
    NormalizedTexts,
    from_code_points,
    to_code_points,
    fold,
    find_matching_indices,
    concat_ranges,
    rebatch,
    run_start_mask,
)
from basketlens.llm.corpus import (
    ID,
    TEXT,
    join_by_id,
    reliable_checkpoint,
    texts,
    sanitize_text,
)
from basketlens.sources.storage import materialize_with_size

# Bytes of benchmark items indexed at once. A larger benchmark is split into blocks, with one corpus scan per block.
BENCHMARK_BYTES = limits.Limit("spark.basketlens.llm.benchmarkBytes", 8 * 2**20)

# Walks diverge over long strings, so longer items are indexed in parts. If an item matches, at least one part does.
_PART_CHARS = 400
# A long run of letters counts as several words, so that scripts without spaces also produce excerpts.
_WORD_PATTERN = re.compile(r"[^ ]{1,16}")
_SEED_CHARS = 8
_FILTER_BITS = 20
_KEY_SYMBOLS, _KEYS_PER_WALK = 5, 16
# Each walk uses one bit of a 64-bit random value.
_MAX_WALKS, _WALKS_AT_ONCE = 60, 4
_TRIALS = 1000
# With excerpts indexed, a search needs about 80 times its batch size in working memory.
_BATCH_BYTES, _WINDOWS_AT_ONCE = 2**19, 2048

_MATCH_SCHEMA = pa.schema(
    {
        ID: pa.int64(),
        "item_id": pa.int64(),
        "edits": pa.int32(),
        "item_chars": pa.int32(),
        "start": pa.int32(),
        "stop": pa.int32(),
    }
)


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a benchmark item in a text. Case, punctuation and spacing are always ignored."""

    edit_rate: float = 0.1
    """Insertions, deletions and substitutions allowed per character of the item."""
    recall: float = 0.99
    """Target recall for passages at the maximum edit distance. Exact matches are always found."""
    min_chars: int = 20
    """Shorter items must match whole lines exactly, since they occur in clean sentences by chance."""
    seed: int = 42
    excerpt_words: int = 13
    """Every sequence of this many consecutive words in an item is an excerpt."""
    line_words: int = 8
    """Every line of an item with at least this many words is also an excerpt."""

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate <= 0.25 and 0 < self.recall < 1 and self.min_chars >= 2
        ):
            raise ValueError(
                "need an edit rate from 0 to 0.25, a recall between 0 and 1, and items of two characters"
            )
        if min(self.excerpt_words, self.line_words) < 1:
            raise ValueError("an excerpt needs at least one word")

    def edits(self, length: int) -> int:
        """Return the maximum number of edits allowed in ``length`` characters."""
        return math.floor(self.edit_rate * length + 1e-9)

    def excerpts(self, item: str) -> list[str]:
        """Return the item's normalized word n-grams and lines that are long enough to count as contamination."""
        words = list(_WORD_PATTERN.finditer(normalized := fold(item)))
        ngrams = [
            normalized[first.start() : last.end()]
            for first, last in zip(words, words[self.excerpt_words - 1 :])
        ]
        lines = [
            line
            for line in map(fold, item.split("\n"))
            if len(_WORD_PATTERN.findall(line)) >= self.line_words
        ]
        return [excerpt for excerpt in ngrams + lines if len(excerpt) >= self.min_chars]


def find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and its earliest end offset.

    Uses the bit-vector algorithm of Myers (1999).
    """
    char_masks: dict[str, int] = {}
    for pos, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, char in enumerate(text, 1):
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_bit) - bool(horiz_neg & last_row_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _find_closest_passage(
    item: str, text: str, max_edits: int
) -> tuple[int, int, int] | None:
    """Return ``(edits, start, stop)`` for the item's best match in ``text``, or None if it exceeds ``max_edits``."""
    if (start := text.find(item)) >= 0:
        return 0, start, start + len(item)
    edits, stop = find_best_match_end(item, text)
    return (
        (edits, stop - find_best_match_end(item[::-1], text[:stop][::-1])[1], stop)
        if edits <= max_edits
        else None
    )


def _compute_seeds(symbols: np.ndarray, width: int) -> np.ndarray:
    """Pack the ``width`` bytes starting at each position into one integer."""
    padded = np.append(symbols, np.zeros(_SEED_CHARS, np.uint8))
    return np.ndarray(len(symbols), "<u8", padded, strides=(1,)) & np.uint64(
        2 ** (8 * width) - 1
    )


def _filter_slots(values: np.ndarray) -> np.ndarray:
    slots = values * np.uint64(0x9E3779B97F4A7C15)
    slots >>= np.uint64(64 - _FILTER_BITS)
    return slots.view(np.int64)


class _BenchmarkIndex:
    """Index of the seeds and LSH keys of one block of benchmark items. Both use only each character's low byte."""

    def __init__(
        self, items: Sequence[tuple[int, str]], tolerance: MatchTolerance
    ) -> None:
        self.items, self.tolerance = items, tolerance
        parts = []
        for item_idx, (_, text) in enumerate(items):
            boundaries = np.linspace(
                0, len(text), math.ceil(len(text) / _PART_CHARS) + 1
            ).astype(int)
            parts += [
                (item_idx, start, text[start:stop])
                for start, stop in zip(boundaries, boundaries[1:])
            ]
        self.item_nos, self.item_offsets, part_texts = zip(*parts)
        code_points, offsets = to_code_points(part_texts)
        symbols = code_points.astype(np.uint8)
        self.lengths = np.diff(offsets)
        self.edits = np.array([tolerance.edits(length) for length in self.lengths])
        self._index_seeds(symbols, offsets)

        rng = np.random.default_rng(tolerance.seed)
        self.coins = rng.integers(2**_MAX_WALKS, size=(2 * _PART_CHARS, 256))
        self.samples = rng.random((_MAX_WALKS, _KEYS_PER_WALK, _KEY_SYMBOLS))
        self.keys: list[np.ndarray] = []
        self._add_walks(symbols, offsets, rng)

    def _index_seeds(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        seed_counts = self.edits + 2
        widths = np.minimum(self.lengths // seed_counts, _SEED_CHARS)
        parts = np.repeat(np.arange(len(seed_counts)), seed_counts)
        seed_offsets = np.concatenate(
            [
                np.arange(count) * length // count
                for count, length in zip(seed_counts, self.lengths)
            ]
        )
        self.seeds, self.may_be_seed = {}, np.zeros(2**_FILTER_BITS, bool)
        for width in np.unique(widths).tolist():
            seed_indices = np.flatnonzero(widths[parts] == width)
            values = _compute_seeds(symbols, width)[
                offsets[parts[seed_indices]] + seed_offsets[seed_indices]
            ]
            seed_indices = seed_indices[np.argsort(values)]
            self.seeds[width] = (
                np.sort(values),
                parts[seed_indices],
                seed_offsets[seed_indices],
            )
            self.may_be_seed[_filter_slots(values)] = True

    def _add_walks(
        self, symbols: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Add walks until recall on randomly mutated parts (maximum edits) meets the target, with a safety margin."""
        sampled_parts = rng.integers(len(self.lengths), size=_TRIALS)
        trials = [
            bytearray(symbols[offsets[part] : offsets[part + 1]])
            for part in sampled_parts
        ]
        for part, trial in zip(sampled_parts, trials):
            for pos_draw, symbol_draw, op_draw in rng.random(
                (self.edits[part], 3)
            ).tolist():
                pos = int(pos_draw * len(trial))
                symbol = symbols[int(symbol_draw * len(symbols))]
                trial[pos : pos + (op_draw < 2 / 3)] = [symbol] * (op_draw > 1 / 3)
        trial_code_points, trial_offsets = to_code_points(
            [trial.decode("latin-1") for trial in trials]
        )
        trial_symbols = trial_code_points.astype(np.uint8)
        windows = self._windows(trial_symbols, trial_offsets)
        windows = windows[:, windows[0] == sampled_parts[windows[1]]]

        parts = np.arange(len(self.lengths))
        allowed_misses = _TRIALS * (1 - self.tolerance.recall)
        while not self.keys or len(np.unique(windows[1])) > max(
            allowed_misses - 2 * math.sqrt(allowed_misses), 0
        ):
            if len(self.keys) * _WALKS_AT_ONCE == _MAX_WALKS:
                raise ValueError(
                    f"{_MAX_WALKS} walks do not reach this recall; lower it or the edit rate"
                )
            self.keys.append(
                self._keys(
                    symbols,
                    offsets,
                    np.stack([parts, parts, offsets[:-1]]),
                    len(self.keys),
                )
            )
            matched_trials = windows[
                1,
                self._collide(
                    trial_symbols, trial_offsets, windows, len(self.keys) - 1
                ),
            ]
            windows = windows[:, ~np.isin(windows[1], matched_trials)]

    def _windows(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return candidate windows as three rows: part index, text index and start offset.

        A window requires two seed hits that agree on the part's start offset to within its allowed edits.
        """
        hits = []
        for width, (seeds, parts, seed_offsets) in self.seeds.items():
            values = _compute_seeds(symbols, width)
            positions = np.flatnonzero(self.may_be_seed.take(_filter_slots(values)))
            hit_indices, seed_indices = find_matching_indices(seeds, values[positions])
            hits.append(
                np.stack(
                    [
                        parts[seed_indices],
                        seed_offsets[seed_indices],
                        positions[hit_indices],
                    ]
                )
            )
        parts, seed_offsets, positions = np.hstack(hits)
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        order = np.lexsort(
            (positions - seed_offsets, parts * len(offsets) + text_indices)
        )
        parts = parts[order]
        text_indices = text_indices[order]
        starts = (positions - seed_offsets)[order]
        seed_offsets = seed_offsets[order]
        is_chain_start = run_start_mask(parts, text_indices) | (
            np.diff(starts, prepend=0) > self.edits[parts]
        )
        chain_ids = np.cumsum(is_chain_start)
        has_two_seeds = np.isin(
            chain_ids, chain_ids[run_start_mask(seed_offsets) & ~is_chain_start]
        )
        return np.stack([parts, text_indices, starts])[
            :, has_two_seeds & run_start_mask(chain_ids, starts)
        ]

    def _embed(
        self, window_symbols: np.ndarray, lengths: np.ndarray, walks: np.ndarray
    ) -> np.ndarray:
        """Return CGK embeddings indexed by (step, walk, row). Rows must be longest first; each takes two steps per character."""
        cursors = np.tile(
            np.arange(len(window_symbols)) * window_symbols.shape[1], (len(walks), 1)
        )
        embeddings = np.zeros((window_symbols.shape[1], *cursors.shape), np.uint8)
        walk_bits = walks[:, None]
        for step, n_rows in enumerate(
            np.searchsorted(-2 * lengths, -np.arange(window_symbols.shape[1]))
        ):
            embeddings[step, :, :n_rows] = emitted = window_symbols.take(
                cursors[:, :n_rows]
            )
            cursors[:, :n_rows] += self.coins[step].take(emitted) >> walk_bits & 1
        return embeddings

    def _keys(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        windows: np.ndarray,
        repetition: int,
    ) -> np.ndarray:
        """Embed the windows with the walks of one repetition and sample LSH keys for each window."""
        walks = np.arange(_WALKS_AT_ONCE) + repetition * _WALKS_AT_ONCE
        keys = np.zeros((windows.shape[1], _WALKS_AT_ONCE, _KEYS_PER_WALK, 8), np.uint8)
        length_order = np.argsort(-self.lengths[windows[0]])
        for batch_start in range(0, len(keys), _WINDOWS_AT_ONCE):
            parts, text_indices, starts = windows[
                :, batch := length_order[batch_start : batch_start + _WINDOWS_AT_ONCE]
            ]
            lengths = self.lengths[parts]
            rows = np.arange(len(batch))
            # Windows are zero-padded outside their text and past their own end.
            window_symbols = np.zeros((len(batch), 2 * lengths[0]), np.uint8)
            clipped_starts = np.maximum(starts, offsets[text_indices])
            sizes = (
                np.minimum(starts + lengths, offsets[text_indices + 1]) - clipped_starts
            )
            window_symbols.put(
                concat_ranges(
                    rows * window_symbols.shape[1] + clipped_starts - starts, sizes
                ),
                symbols[concat_ranges(clipped_starts, sizes)],
            )
            sampled_steps = np.multiply.outer(2 * lengths, self.samples[walks]).astype(
                np.int64
            )
            flat_offsets = np.add.outer(rows, np.arange(_WALKS_AT_ONCE) * len(batch))[
                :, :, None, None
            ]
            keys[batch, ..., :_KEY_SYMBOLS] = self._embed(
                window_symbols, lengths, walks
            ).take(sampled_steps * flat_offsets.size + flat_offsets)
        return keys.view(np.int64)[..., 0]

    def _collide(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        windows: np.ndarray,
        repetition: int,
    ) -> np.ndarray:
        return (
            self._keys(symbols, offsets, windows, repetition)
            == self.keys[repetition][windows[0]]
        ).any(axis=(1, 2))

    def _candidates(
        self, normalized: NormalizedTexts
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text_idx, item_idx, start, stop)`` spans around colliding windows that could contain the whole item."""
        symbols = normalized.points.astype(np.uint8)
        windows = self._windows(symbols, normalized.offsets)
        for repetition in range(len(self.keys)):
            collides = self._collide(symbols, normalized.offsets, windows, repetition)
            for part, text_idx, start in windows[:, collides].T.tolist():
                item_idx = self.item_nos[part]
                start = start - self.item_offsets[part]
                length = len(self.items[item_idx][1])
                max_edits, (text_start, text_stop) = (
                    self.tolerance.edits(length),
                    normalized.offsets[text_idx : text_idx + 2],
                )
                yield text_idx, item_idx, max(start - max_edits, text_start), min(
                    start + length + max_edits, text_stop
                )
            windows = windows[:, ~collides]

    def search(
        self, strings: Sequence[str]
    ) -> dict[tuple[int, int], tuple[int, int, int]]:
        """Map each matching ``(text_idx, item_idx)`` pair to the ``(edits, start, stop)`` of its closest passage."""
        normalized = NormalizedTexts.of(strings)
        merged_spans = []
        best_matches = {}
        for text_idx, item_idx, start, stop in sorted(self._candidates(normalized)):
            if (
                merged_spans
                and merged_spans[-1][0] == (text_idx, item_idx)
                and start < merged_spans[-1][2]
            ):
                merged_spans[-1][2] = stop
            else:
                merged_spans.append([(text_idx, item_idx), start, stop])
        for pair, start, stop in merged_spans:
            item = self.items[pair[1]][1]
            if match := _find_closest_passage(
                item,
                from_code_points(normalized.points[start:stop]),
                self.tolerance.edits(len(item)),
            ):
                passage = (
                    match[0],
                    *normalized.source_span(start + match[1], start + match[2]),
                )
                best_matches[pair] = min(passage, best_matches.get(pair, passage))
        return best_matches


class _ShortItemIndex:
    """Exact-match index of one block's short items. An item must equal a whole line or several consecutive lines."""

    def __init__(self, items: Sequence[tuple[int, str]]) -> None:
        self.items, self.item_nos = items, {}
        for item_idx, (_, text) in enumerate(items):
            self.item_nos.setdefault(text, []).append(item_idx)
        self.lengths = sorted(set(map(len, self.item_nos)))

    def search(
        self, strings: Sequence[str]
    ) -> dict[tuple[int, int], tuple[int, int, int]]:
        """Map each matching ``(text_idx, item_idx)`` pair to the ``(0, start, stop)`` of its first occurrence."""
        normalized = NormalizedTexts.of(strings)
        best_matches = {}
        line_breaks = np.searchsorted(
            normalized.sources,
            np.flatnonzero(to_code_points(strings)[0] == ord("\n")),
            "right",
        )
        boundaries = np.union1d(line_breaks, normalized.offsets)
        starts = boundaries[:-1]
        stops = boundaries[1:] - (normalized.points[boundaries[1:] - 1] == ord(" "))
        text_indices = normalized.text_at(starts)
        # Each extra line adds a space and at least one character, which bounds how many lines an item can span.
        for extra_lines in range((self.lengths[-1] + 1) // 2):
            first_lines = np.arange(len(starts) - extra_lines)
            is_candidate = np.isin(
                stops[extra_lines:] - starts[first_lines], self.lengths
            ) & (text_indices[extra_lines:] == text_indices[first_lines])
            for text_idx, start, stop in np.stack(
                [text_indices[first_lines], starts[first_lines], stops[extra_lines:]]
            )[:, is_candidate].T.tolist():
                for item_idx in self.item_nos.get(
                    from_code_points(normalized.points[start:stop]), ()
                ):
                    passage = (0, *normalized.source_span(start, stop))
                    best_matches[text_idx, item_idx] = min(
                        passage, best_matches.get((text_idx, item_idx), passage)
                    )
        return best_matches


def _search_batches(
    batches: Batches, indexes: Sequence[_BenchmarkIndex | _ShortItemIndex]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _BATCH_BYTES, TEXT):
        doc_ids = batch[ID].to_pylist()
        matches = [
            (
                doc_ids[text_idx],
                index.items[item_idx][0],
                edits,
                len(index.items[item_idx][1]),
                start,
                stop,
            )
            for index in indexes
            for (text_idx, item_idx), (edits, start, stop) in index.search(
                batch[TEXT].to_pylist()
            ).items()
        ]
        if matches:
            yield pa.record_batch(list(map(list, zip(*matches))), _MATCH_SCHEMA)


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    with_excerpts: bool,
) -> DataFrame:
    """Find matches of the benchmark items and, optionally, of their excerpts, reported under the item's id."""
    items, size_bytes = materialize_with_size(
        benchmark.select(
            col("item_id").cast("long"), sanitize_text().alias(TEXT)
        ).distinct()
    )
    # Each word is indexed once for its item, once for its line and once for every n-gram that contains it.
    expansion_factor = tolerance.excerpt_words + 2 if with_excerpts else 1
    n_blocks = math.ceil(size_bytes * expansion_factor / BENCHMARK_BYTES.of(items))
    match_dfs = []
    for block in range(n_blocks):
        rows = items.where(hash_bucket(n_blocks, "item_id", TEXT) == block).collect()
        patterns = [
            (item_id, pattern)
            for item_id, text in sorted(rows, key=lambda row: row[TEXT])
            for pattern in dict.fromkeys(
                [fold(text), *(tolerance.excerpts(text) if with_excerpts else ())]
            )
        ]
        indexes: list[_BenchmarkIndex | _ShortItemIndex] = []
        if long_items := [
            (item_id, text)
            for item_id, text in patterns
            if len(text) >= tolerance.min_chars
        ]:
            indexes.append(_BenchmarkIndex(long_items, tolerance))
        if short_items := [
            (item_id, text)
            for item_id, text in patterns
            if 0 < len(text) < tolerance.min_chars
        ]:
            indexes.append(_ShortItemIndex(short_items))
        if indexes:
            search = partial(_search_batches, indexes=indexes)
            match_dfs.append(
                reliable_checkpoint(
                    texts(docs).mapInArrow(search, from_arrow_schema(_MATCH_SCHEMA))
                )
            )
    return (
        reduce(DataFrame.union, match_dfs)
        if match_dfs
        else docs.sparkSession.createDataFrame(_MATCH_SCHEMA.empty_table())
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item ``(item_id, text)`` found in that document.

    Each row has the ``edits`` of the closest passage, the number of ``item_chars`` compared, and the
    passage's ``start`` and ``stop`` character offsets. Ties go to the earliest passage. An item shorter
    than ``tolerance.min_chars`` only matches if it equals whole lines or the whole text.

    Texts and items are never truncated. Null or empty values and empty tables produce no matches. Each
    row of ``docs`` is searched independently, regardless of its id; duplicate benchmark rows count once.
    Null ids are reported as null. Other columns are ignored.
    """
    return _find_matches(docs, benchmark, tolerance, with_excerpts=False)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop all rows of any document id that matches a benchmark item or an excerpt of one, preserving all columns.

    Excerpts use the same edit rate as items. Rows with a null id are also dropped.
    """
    docs = docs.where(col(ID).isNotNull())
    return join_by_id(
        docs,
        _find_matches(docs, benchmark, tolerance, with_excerpts=True)
        .select(ID)
        .distinct(),
        "left_anti",
    )
