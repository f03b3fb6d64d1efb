"""Construction and merging of multi-string Burrows-Wheeler transforms (Holt and McMillan, 2014).

Each symbol is a UTF-8 byte plus one. Every string ends with its own 0 sentinel, and sentinels sort by string index.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from basketlens.llm.arrays import lengths_to_offsets, run_start_mask

_WORD_BYTES = 8


def _tied_row_mask(run_starts: np.ndarray) -> np.ndarray:
    """Given a mask of run starts, return a mask of the rows in runs of length two or more."""
    return ~(run_starts & np.append(run_starts[1:], True))


def _build_suffix_array(symbols: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build a suffix array by sorting on the first eight symbols, then resolving ties by prefix doubling."""
    padded = np.append(symbols, np.zeros(_WORD_BYTES, np.uint8))
    excess_bits = (8 * np.maximum(_WORD_BYTES - 1 - suffix_lengths, 0)).astype(
        np.uint64
    )
    prefixes = (
        np.ndarray(len(symbols), ">u8", padded, strides=(1,)).astype(np.uint64)
        >> excess_bits
        << excess_bits
    )
    order = np.argsort(prefixes)
    tied = np.arange(len(order))
    run_starts = run_start_mask(prefixes[order])
    depth = _WORD_BYTES
    ranks = np.empty_like(order)
    while len(tied):
        ranks[order[tied]] = np.maximum.accumulate(np.where(run_starts, tied, 0))
        tied = tied[_tied_row_mask(run_starts)]
        suffixes = order[tied]
        # Break ties between identical suffixes by string index.
        next_ranks = np.where(
            suffix_lengths[suffixes] < depth,
            suffixes,
            ranks.take(suffixes + depth, mode="clip"),
        )
        keys = ranks[suffixes] << 32 | next_ranks
        key_order = np.argsort(keys)
        order[tied], run_starts, depth = (
            suffixes[key_order],
            run_start_mask(keys[key_order]),
            2 * depth,
        )
    return order


def compute_bwt(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the BWT of the strings: the symbol preceding each suffix, in suffix array order."""
    symbols = np.insert(data + 1, offsets[1:], 0)
    sizes = np.diff(offsets) + 1
    suffix_lengths = np.repeat(np.cumsum(sizes) - 1, sizes) - np.arange(len(symbols))
    return symbols[_build_suffix_array(symbols, suffix_lengths) - 1]


class MergedBWT:
    """The concatenated BWTs of several shards. Each row corresponds to one suffix of one shard."""

    def __init__(self, shard_bwts: Sequence[np.ndarray]) -> None:
        self.symbols = np.concatenate(shard_bwts)
        self.longer = np.empty(len(self.symbols), np.int64)
        """LF mapping: for each row, the row of the suffix that starts one symbol earlier."""
        sentinel_rows = []
        for offset, shard in zip(
            lengths_to_offsets(list(map(len, shard_bwts))), shard_bwts
        ):
            self.longer[offset + np.argsort(shard, kind="stable")] = offset + np.arange(
                len(shard)
            )
            sentinel_rows.append(
                offset + np.arange(len(shard) - np.count_nonzero(shard))
            )
        self.ends = np.concatenate(sentinel_rows)
        """For each string, the row of its empty suffix."""

    def locate(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the string index and start offset of each row's suffix by traversing all strings backwards."""
        string_ids, offsets = np.empty((2, len(self.symbols)), np.int32)
        rows = self.ends
        active_ids = np.arange(len(lengths))
        remaining = lengths
        while len(rows):
            string_ids[rows], offsets[rows] = active_ids, remaining
            is_active = remaining > 0
            rows = self.longer[rows[is_active]]
            active_ids = active_ids[is_active]
            remaining = remaining[is_active] - 1
        return string_ids, offsets

    def _stride(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's ``length`` preceding symbols packed into an integer, and the ``length``-step LF mapping."""
        symbols = self.symbols.astype(np.uint64)
        lf_mapping = self.longer
        for step in range(1, length):
            symbols.view(np.uint8)[step::_WORD_BYTES], lf_mapping = (
                self.symbols[lf_mapping],
                self.longer[lf_mapping],
            )
        return symbols, lf_mapping

    def refine(self, rows: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Interleave the suffixes that start ``depth`` symbols before ``rows``, which must be in ascending order.

        Each pass is a stable radix sort step on the next few symbols preceding each suffix. This extends
        the sorted prefix without comparing suffixes directly, and splits the common-prefix intervals.
        A suffix in a singleton interval cannot share a longer prefix with any other, so later passes
        skip it (Egidi and Manzini, 2017).

        Returns the rows that share a prefix of ``depth`` symbols with another row, in merged order, and
        the interval id of each.
        """
        # Each pass handles as many symbols as fit in a 64-bit word alongside an index into the interleave.
        index_bits = len(rows).bit_length() + 1
        indices = np.arange(len(rows), dtype=np.uint64)
        stride = (64 - index_bits) // 8
        interval_ids = np.zeros(len(rows), np.int32)
        for length, n_passes in ((stride, depth // stride), (1, depth % stride)):
            preceding, lf_mapping = self._stride(length)
            preceding <<= np.uint64(index_bits)
            for _ in range(n_passes):
                sort_keys = preceding[rows] | indices[: len(rows)]
                sort_keys.sort()
                order = sort_keys.view(np.int64) & 2**index_bits - 1
                run_starts = run_start_mask(
                    sort_keys >> np.uint64(index_bits), interval_ids[order]
                )
                tied = np.flatnonzero(_tied_row_mask(run_starts))
                rows = lf_mapping[rows[order[tied]]]
                interval_ids = np.cumsum(run_starts[tied], dtype=np.int32)
        return rows, interval_ids
