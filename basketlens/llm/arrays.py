"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

Batches = Iterable[pa.RecordBatch]

# Text batch size at which per-character arrays still fit in the CPU cache.
CACHE_BATCH_BYTES = 2**18

_ROW_BYTES = 32
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def rebatch(
    batches: Batches, batch_size: int, column: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Regroup whole rows into batches of ``batch_size`` rows, or about ``batch_size`` bytes of ``column`` if given."""
    pending, remaining = [], batch_size
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
            if column
            else np.ones(len(batch), np.int8)
        )
        offsets, start = lengths_to_offsets(row_sizes), 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(batch)
            )
            pending.append(batch.slice(start, stop - start))
            remaining = remaining - (offsets[stop] - offsets[start])
            start = stop
            if remaining <= 0:
                yield pa.concat_batches(pending)
                pending, remaining = [], batch_size
    if pending:
        yield pa.concat_batches(pending)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because rows are large."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_matching_indices(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into ``query_keys`` and ``sorted_keys`` for every pair of equal keys."""
    starts = np.searchsorted(sorted_keys, query_keys)
    matched = np.flatnonzero(sorted_keys.take(starts, mode="clip") == query_keys)
    counts = (
        np.searchsorted(sorted_keys, query_keys[matched], "right") - starts[matched]
    )
    return np.repeat(matched, counts), concat_ranges(starts[matched], counts)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array. The array must not contain nulls."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of the strings, and the offset of each string."""
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(list(map(len, strings)))


def from_code_points(code_points: np.ndarray) -> str:
    """Decode code points, as returned by ``to_code_points``, into a string."""
    return code_points.astype(np.uint32).tobytes().decode("utf-32-le")


class NormalizedTexts(NamedTuple):
    """Lowercased texts with each run of non-alphanumeric characters collapsed to a single space."""

    points: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray
    """Position of each normalised character in the concatenated original texts."""
    source_offsets: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[str]) -> NormalizedTexts:
        """Normalise the strings, dropping any leading spaces."""
        code_points, offsets = to_code_points(strings)
        char_map = np.zeros(code_points.max(initial=0) + 1, np.uint32)
        char_map[code_points] = 1
        alphabet = np.flatnonzero(char_map)
        char_map[alphabet] = [
            ord(char.lower()[0] if char.isalnum() else " ")
            for char in map(chr, alphabet)
        ]
        code_points = char_map.take(code_points)
        in_word = code_points != ord(" ")
        after_word = np.concatenate([[False], in_word])
        after_word[offsets] = False
        source_positions = np.flatnonzero(in_word | after_word[:-1])
        return cls(
            code_points[source_positions],
            np.searchsorted(source_positions, offsets),
            source_positions,
            offsets,
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def source_span(self, start: int, stop: int) -> tuple[int, int]:
        """Map a non-empty range of normalised positions to character offsets in the original text."""
        text_start = self.source_offsets[self.text_at(start)]
        return int(self.sources[start] - text_start), int(
            self.sources[stop - 1] + 1 - text_start
        )


def fold(text: str) -> str:
    """Normalise a single text with ``NormalizedTexts`` and strip the trailing space."""
    return from_code_points(NormalizedTexts.of([text]).points).rstrip(" ")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values in which each input bit affects all output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(
    symbols: np.ndarray, length: int, dtype: type[np.unsignedinteger] = np.uint64
) -> np.ndarray:
    """Hash every n-gram of ``length`` symbols, doubling the width on each pass. The high bits are well mixed."""
    multiplier = _GOLDEN_RATIO
    hashes = symbols.astype(dtype)
    width = 1
    mask = np.iinfo(dtype).max
    scratch = np.empty_like(hashes)
    while width < length:
        step = min(width, length - width)
        combined = np.multiply(
            hashes[:-step], dtype(multiplier & mask), scratch[: len(hashes[step:])]
        )
        combined += hashes[step:]
        multiplier, hashes, scratch, width = (
            (multiplier * _GOLDEN_RATIO + 2) & mask,
            combined,
            hashes,
            width + step,
        )
    hashes *= dtype(_GOLDEN_RATIO & mask)
    return hashes


def minimizer_positions(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, comparing the high 32 bits. Ties go to the leftmost."""
    minima = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort 64-bit hashes as unsigned integers, returning the sorted hashes and their original indices.

    ``sort`` is several times faster than ``argsort``, so each hash's index is packed into its low bits.
    """
    hashes, index_mask = hashes.view(np.uint64), np.uint64(
        2 ** len(hashes).bit_length() - 1
    )
    sort_keys = hashes & ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    order = np.bitwise_and(sort_keys, index_mask, sort_keys).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    return sorted_hashes, order


def restore_order(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Invert the sort permutation ``order``, returning ``values`` in the original row order."""
    restored = np.empty_like(values)
    restored[order] = values
    return restored


def pack(values: np.ndarray) -> bytes:
    """Compress integers with a byte shuffle and Zstandard, so small values take only a few bits each."""
    values = np.ascontiguousarray(values.astype(np.uint64, copy=False))
    byte_width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    byte_planes = np.ascontiguousarray(
        values.view(np.uint8).reshape(-1, 8).T[:byte_width]
    )
    return bytes([byte_width]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into 64-bit integers."""
    byte_planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    value_bytes = np.zeros((byte_planes.shape[1], 8), np.uint8)
    for i, plane in enumerate(byte_planes):
        value_bytes[:, i] = plane
    return value_bytes.view(np.int64).ravel()
