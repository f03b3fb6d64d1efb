"""SentencePiece encoding as a Viterbi (max-plus) search over a lattice of vocabulary pieces.

In a unigram model, a piece's weight is its score. BPE has no additive score, but its encoding is the only
segmentation in which every adjacent pair, encoded on its own, yields the same two pieces (Berglund and
van der Merwe, 2023). A BPE piece therefore has weight 0 after a compatible piece and -inf otherwise.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from basketlens.llm.arrays import (
    from_code_points,
    to_code_points,
    to_flat_bytes,
    lengths_to_offsets,
    run_start_mask,
)

# Sentinel that separates sequences and replaces omitted text. It lies outside the Unicode range.
GAP = 0x110000

_CHAR_BITS, _PAIR_BITS = 21, 20
_NEVER = np.iinfo(np.int32).max
_FEW_PAIRS, _REMEMBERED_PAIRS = 32, 100_000


class BestPaths(NamedTuple):
    """Viterbi state for a batch of character sequences. Each starts with a sentinel for its preceding context."""

    chars: np.ndarray
    origins: np.ndarray
    weights: np.ndarray
    """Weight of the best path ending at each position."""
    pieces: np.ndarray
    """Last piece of the best path ending at each position."""


def _pair_slots(code_points: np.ndarray) -> np.ndarray:
    return (code_points[:-1] * np.uint32(0x9E3779B1) + code_points[1:]) * np.uint32(
        0x85EBCA6B
    ) >> np.uint32(32 - _PAIR_BITS)


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False


class _BpeMerges:
    """Checks whether two adjacent BPE pieces remain separate by replaying the merges that build each one."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray) -> None:
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        rank_by_piece = {piece: ranks[piece_id] for piece, piece_id in ids.items()}
        self.size = len(scores)
        # For each piece and merge step: the rank of the next merge, and the first and last part before that merge.
        self.steps = np.full((3, self.size, max(map(len, ids))), _NEVER, np.int32)
        self.steps[1:] = np.arange(self.size)[:, None]
        self.reachable, rank_by_pair, history = {}, {}, []
        for piece, piece_id in ids.items():
            splits = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
            rank_by_pair |= {
                ids[head] * self.size + ids[tail]: ranks[piece_id]
                for head, tail in splits
                if head in ids and tail in ids
            }
            parts = list(piece)
            while len(parts) > 1:
                candidate_ranks = [
                    rank_by_piece.get(head + tail, _NEVER)
                    for head, tail in zip(parts, parts[1:])
                ]
                if (
                    (rank := min(candidate_ranks)) == _NEVER
                    or parts[0] not in ids
                    or parts[-1] not in ids
                ):
                    break
                history.append(
                    (
                        piece_id,
                        len(piece) - len(parts),
                        rank,
                        ids[parts[0]],
                        ids[parts[-1]],
                    )
                )
                merge_idx = candidate_ranks.index(rank)
                parts[merge_idx : merge_idx + 2] = [
                    parts[merge_idx] + parts[merge_idx + 1]
                ]
            else:
                self.reachable[piece] = piece_id
        pieces, steps, *values = np.array(history, np.int32).reshape(-1, 5).T
        self.steps[:, pieces, steps] = values
        self.joints = pd.Index(list(rank_by_pair), dtype=np.int64)
        self.joint_ranks = np.array([*rank_by_pair.values(), _NEVER])
        self.remembered: dict[int, bool] = {}

    def _replay(self, pairs: np.ndarray) -> np.ndarray:
        (next_rank, first, last), max_steps = (
            self.steps.reshape(3, -1),
            self.steps.shape[2],
        )
        is_separate = np.ones(len(pairs), bool)
        rows = np.arange(len(pairs))
        left = pairs // self.size * max_steps
        right = pairs % self.size * max_steps
        while len(rows):
            cross_rank = self.joint_ranks[
                self.joints.get_indexer(
                    last[left].astype(np.int64) * self.size + first[right]
                )
            ]
            left_rank = next_rank[left]
            right_rank = next_rank[right]
            # Rank ties are broken in favour of the leftmost merge.
            is_merged = (cross_rank < left_rank) & (cross_rank <= right_rank)
            advance_left = left_rank <= right_rank
            is_separate[rows[is_merged]] = False
            active = ~is_merged & (np.minimum(left_rank, right_rank) < _NEVER)
            rows = rows[active]
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
        return is_separate

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of piece ids remains separate.

        Small batches are cached because a long unbroken run looks up the same few pairs at every character.
        """
        pairs = left * self.size + right
        if len(pairs) > _FEW_PAIRS:
            inverse, unique_pairs = pd.factorize(pairs)
            return self._replay(unique_pairs)[inverse]
        cache_keys = pairs.tolist()
        if len(self.remembered) > _REMEMBERED_PAIRS:
            self.remembered.clear()
        if not all(pair in self.remembered for pair in cache_keys):
            self.remembered.update(zip(cache_keys, self._replay(pairs).tolist()))
        return np.array([self.remembered[pair] for pair in cache_keys], bool)


class Lattice:
    """Lattice for a unigram or BPE model. Unknown characters use byte fallback if available, else the unknown id.

    Raises ``ValueError`` for a BPE model with user-defined symbols that cannot be built by merges.
    """

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.neutral = model.unk_id()
        """Placeholder id for an unknown character or a sequence start. Has weight 0 and may be next to any piece."""
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.has_bytes = self.neutral not in self.byte_ids
        all_ids = list(range(model.vocab_size()))
        is_special = np.any(
            [
                check(all_ids)
                for check in (model.is_byte, model.is_control, model.is_unknown)
            ],
            axis=0,
        )
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(model.id_to_piece(all_ids))
            if not is_special[piece_id]
        }
        self.scores = np.where(is_special, 0, model.get_score(all_ids))
        self.merges = None if _is_unigram(model) else _BpeMerges(ids, self.scores)
        self.ids = self.merges.reachable if self.merges else ids
        if any(
            ids[piece] in model.encode(piece) for piece in ids.keys() - self.ids.keys()
        ):
            raise ValueError(
                "byte-pair models with user-defined symbols are not supported"
            )
        self.max_length = max(map(len, self.ids))

        code_points, offsets = to_code_points(list(ids))
        self.joinable = np.zeros(2**_PAIR_BITS, bool)
        self.joinable[np.delete(_pair_slots(code_points), offsets[1:-1] - 1)] = True
        self._index_suffixes()

    def _index_suffixes(self) -> None:
        """Build a trie of the reversed pieces and link each piece to its longest proper suffix in the vocabulary."""
        nodes: dict[int, int] = {}
        node_pieces = [self.neutral]
        self.lengths, self.shorter = np.ones(len(self.scores), np.int64), np.full(
            len(self.scores), -1
        )
        for piece in sorted(self.ids, key=len):
            node = 0
            for char in reversed(piece):
                parent = node
                node = nodes.setdefault(
                    node << _CHAR_BITS | ord(char), len(node_pieces)
                )
                if node == len(node_pieces):
                    node_pieces.append(node_pieces[parent])
            piece_id = self.ids[piece]
            self.lengths[piece_id], self.shorter[piece_id] = len(piece), (
                node_pieces[node] if len(piece) > 1 else -1
            )
            node_pieces[node] = piece_id
        self.edges, self.node_pieces = pd.Index(list(nodes), dtype=np.int64), np.array(
            node_pieces
        )

    def _longest_pieces(self, chars: np.ndarray) -> np.ndarray:
        longest = np.full(len(chars), self.neutral)
        ends = np.arange(len(chars))
        nodes = np.zeros(len(chars), np.int64)
        for depth in range(self.max_length):
            nodes = (
                self.edges.get_indexer(nodes << _CHAR_BITS | chars[ends - depth]) + 1
            )
            matching = np.flatnonzero(nodes)
            ends, nodes = ends[matching], nodes[matching]
            longest[ends] = self.node_pieces[nodes]
        return longest

    def forced_cuts(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of boundaries that no piece can span, including both ends of the input."""
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(_pair_slots(code_points))
        return is_boundary

    def weight(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the weight of appending each piece to a path that ends with the ``previous`` piece."""
        return (
            np.where(self.merges.stay_apart(previous, pieces), 0, -np.inf)
            if self.merges
            else self.scores[pieces]
        )

    def best_paths(
        self,
        code_points: np.ndarray,
        offsets: np.ndarray,
        initial_pieces: np.ndarray | int,
    ) -> BestPaths:
        """Run the Viterbi forward pass, vectorised over all sequences, each starting after its initial piece."""
        chars = np.insert(code_points, offsets[:-1], GAP)
        lengths = np.diff(offsets)
        origins = offsets[:-1] + np.arange(len(lengths))
        weights = np.full(len(chars), -np.inf)
        last_pieces = np.full(len(chars), self.neutral)
        weights[origins], last_pieces[origins] = 0, initial_pieces
        longest = self._longest_pieces(chars)
        origins_by_length = origins[np.argsort(-lengths)]
        for step, n_sequences in enumerate(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1], 1
        ):
            positions = origins_by_length[:n_sequences] + step
            pieces = longest[positions]
            while len(positions):
                prev_positions = positions - self.lengths[pieces]
                total = weights[prev_positions] + self.weight(
                    last_pieces[prev_positions], pieces
                )
                improved = total > weights[positions]
                weights[positions[improved]], last_pieces[positions[improved]] = (
                    total[improved],
                    pieces[improved],
                )
                pieces = self.shorter[pieces]
                # BPE has only one valid path to each position, so stop at the first match.
                active = (pieces >= 0) & ~improved if self.merges else pieces >= 0
                positions = positions[active]
                pieces = pieces[active]
        return BestPaths(chars, origins, weights, last_pieces)

    def _backtrace(self, paths: BestPaths) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids on the best paths, with unknown characters as bytes, and each sequence's offset into them."""
        n_ids = np.zeros(len(paths.chars), np.int64)
        positions = np.append(paths.origins[1:], len(paths.chars)) - 1
        while len(positions := positions[paths.chars[positions] != GAP]):
            n_ids[positions] = 1
            positions = positions - self.lengths[paths.pieces[positions]]
        unknown = np.flatnonzero((n_ids > 0) & (paths.pieces == self.neutral))
        n_ids[unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], paths.chars[unknown], "right"
        )
        ids = np.repeat(paths.pieces.astype(np.int32), n_ids)
        ids[ids == self.neutral] = self.byte_ids[
            np.frombuffer(from_code_points(paths.chars[unknown]).encode(), np.uint8)
        ]
        return ids, lengths_to_offsets(np.add.reduceat(n_ids, paths.origins))

    def encode(self, normalized_texts: list[str]) -> pa.ListArray:
        """Encode normalised texts as piece ids. Each distinct segment between forced boundaries is encoded once."""
        code_points, offsets = to_code_points(normalized_texts)
        if not len(code_points):
            return pa.array([[]] * len(normalized_texts), pa.list_(pa.int32()))
        is_boundary = self.forced_cuts(code_points)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(boundaries * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        data, segment_offsets = to_flat_bytes(segments.dictionary)
        ids, id_offsets = self._backtrace(
            self.best_paths(
                data.view(np.uint32),
                segment_offsets // code_points.itemsize,
                self.neutral,
            )
        )
        encoded = pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids).take(
            segments.indices
        )
        id_lists = pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(boundaries, offsets)), encoded.values
        )
        return id_lists if self.has_bytes else self._fuse_unknown(id_lists)

    def _fuse_unknown(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Collapse each run of unknown characters into a single id."""
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        keep_mask = np.append((ids != self.neutral) | run_start_mask(ids), True)
        keep_mask[offsets] = True
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets].astype(np.int32), ids[keep_mask[:-1]]
        )
