"""SentencePiece encoding using a max-plus parallel scan, and the corresponding decoding.

A text is encoded as the best path through its piece lattice. Long texts are split into chunks at fixed
offsets, regardless of piece boundaries. A state at a chunk boundary is a piece that may cover the preceding
character, and a chunk's transfer matrix holds the best weight from each entry state to each exit state.
Max-plus matrix multiplication is associative, so a tree reduction finds the boundary states on the best
path. Each chunk is then backtracked independently, in whichever task holds it.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    get,
    length,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    substr,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from basketlens import limits
from basketlens.llm.arrays import (
    Batches,
    to_code_points,
    to_flat_bytes,
    lengths_to_offsets,
    rebatch,
)
from basketlens.llm.corpus import (
    ID,
    TEXT,
    select_unique_texts,
    let,
    reliable_checkpoint,
)
from basketlens.llm.piece_lattice import GAP, Lattice
from basketlens.operators.joins import lookup_join
from basketlens.sources.storage import materialize_with_count

CHUNK_CHARS = 2**15

_DEFAULT_MODEL = "piece_bpe_32k.model"
_BATCH_BYTES, _TASK_CHARS = 2**21, 2**24
_DECODE_BATCH_ROWS = 256
_SPACE_MARK = "▁"
_CHUNK_KEY = [ID, "chunk_no"]


def read_model(path: str | None = None) -> bytes:
    """Read a model file, by default from the ``TOKENIZER_DIR`` directory. Executors do not need a copy of the file."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)).read_bytes()


def max_plus_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring, where max replaces addition and addition replaces multiplication."""
    return (left[:, :, None] + right[None]).max(axis=1)


def viterbi_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state before each matrix and after the last one, on the best path from state 0 to state 0."""
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = viterbi_states(
        [max_plus_matmul(*pair) for pair in pairs] + list(matrices[2 * len(pairs) :])
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int(np.argmax(left[entry_state] + right[:, exit_state])),
        ]
    return states + outer_states[len(pairs) :]


def _split_into_chunks(
    batches: Batches, model: bytes, chunk_chars: int, margin: int
) -> Iterator[pa.RecordBatch]:
    """Normalize texts and split them evenly. ``start`` and ``stop`` locate each chunk in a ``text`` that includes margins."""
    normalize = SentencePieceProcessor(model_proto=model).normalize
    for batch in rebatch(batches, _BATCH_BYTES, TEXT):
        chunks = []
        for doc in batch.to_pylist():
            text = normalize(doc[TEXT])
            n_chunks = max(math.ceil(len(text) / chunk_chars), 1)
            for chunk_no in range(n_chunks):
                start = chunk_no * len(text) // n_chunks
                stop = (chunk_no + 1) * len(text) // n_chunks
                offset = max(start - margin, 0)
                position = {
                    "chunk_no": chunk_no,
                    "start": start - offset,
                    "stop": stop - offset,
                }
                chunks.append(doc | {TEXT: text[offset : stop + margin], **position})
        yield pa.RecordBatch.from_pylist(chunks)


def _get_boundary_states(lattice: Lattice, text: str, boundary: int) -> np.ndarray:
    """Return rows of piece ids, starts and stops for the states at a boundary. Each end of a document has one state."""
    if boundary in (0, len(text)):
        return np.array([[lattice.neutral], [boundary], [boundary]])
    spans = (
        (start, stop)
        for start in range(boundary - lattice.max_length, boundary)
        for stop in range(boundary, start + lattice.max_length + 1)
    )
    states = [
        (lattice.ids[text[start:stop]], start, stop)
        for start, stop in spans
        if text[start:stop] in lattice.ids
    ]
    return np.array(states or [(lattice.neutral, boundary - 1, boundary)]).T


def _compute_transfer_matrices(
    batches: Batches, lattice: Lattice
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's row-major transfer ``matrix`` and how far each exit state extends past the chunk boundary."""
    for batch in rebatch(batches, _BATCH_BYTES // 4, TEXT):
        sequences, entry_pieces, exit_lookups, overhangs = [], [], [], []
        for text, start, stop in zip(
            *batch.select([TEXT, "start", "stop"]).to_pydict().values()
        ):
            entry_ids, _, entry_stops = _get_boundary_states(lattice, text, start)
            exit_ids, exit_starts, exit_stops = _get_boundary_states(
                lattice, text, stop
            )
            code_points = to_code_points([text])[0]
            # All paths agree between two forced cuts. That span adds a constant to every matrix entry, so skip it.
            forced_cuts = start + np.flatnonzero(
                lattice.forced_cuts(code_points)[start:stop]
            )
            if len(forced_cuts) > 1:
                code_points = np.concatenate(
                    [
                        code_points[: forced_cuts[0]],
                        np.uint32([GAP]),
                        code_points[forced_cuts[-1] :],
                    ]
                )
                exit_starts = exit_starts - (forced_cuts[-1] - forced_cuts[0] - 1)
            exit_lookups.append(
                (
                    len(sequences) + np.arange(len(entry_ids))[:, None],
                    exit_starts - entry_stops[:, None],
                    exit_ids,
                )
            )
            sequences += [
                code_points[entry_stop : exit_starts.max()]
                for entry_stop in entry_stops
            ]
            entry_pieces.append(entry_ids)
            overhangs.append(exit_stops - stop)

        paths = lattice.best_paths(
            np.concatenate(sequences),
            lengths_to_offsets(list(map(len, sequences))),
            np.concatenate(entry_pieces),
        )
        cells = [
            np.reshape(np.broadcast_arrays(*lookup), (3, -1)) for lookup in exit_lookups
        ]
        sequence_indices, distances, exit_ids = np.hstack(cells)
        path_indices = paths.origins[sequence_indices] + np.maximum(distances, 0)
        weights = np.where(
            distances < 0,
            -np.inf,
            paths.weights[path_indices]
            + lattice.weight(paths.pieces[path_indices], exit_ids),
        )
        matrices = pa.ListArray.from_arrays(
            lengths_to_offsets([chunk_cells.shape[1] for chunk_cells in cells]).astype(
                np.int32
            ),
            weights,
        )
        yield batch.select(_CHUNK_KEY).append_column("matrix", matrices).append_column(
            "overhangs", pa.array(overhangs)
        )


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Return how far the best path's pieces extend past the start and end of each chunk in one document."""
    chunks = chunks.sort_by("chunk_no")
    overhangs = chunks["overhangs"].to_pylist()
    matrices = [
        np.reshape(cells, (-1, len(exits)))
        for cells, exits in zip(chunks["matrix"].to_pylist(), overhangs)
    ]
    best_overhangs = [
        0,
        *(
            exits[state]
            for exits, state in zip(overhangs, viterbi_states(matrices)[1:])
        ),
    ]
    return (
        chunks.select(_CHUNK_KEY)
        .append_column("taken", [best_overhangs[:-1]])
        .append_column("added", [best_overhangs[1:]])
    )


def _encode_chunk_batches(
    batches: Batches, lattice: Lattice
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _BATCH_BYTES, TEXT):
        yield batch.drop_columns(TEXT).append_column(
            "token_ids", lattice.encode(batch[TEXT].to_pylist())
        )


def _encode_chunks(chunks: DataFrame, lattice: Lattice) -> DataFrame:
    matrices = chunks.mapInArrow(
        partial(_compute_transfer_matrices, lattice=lattice),
        "doc_id long, chunk_no long, matrix array<double>, overhangs array<long>",
    )
    boundaries = matrices.groupBy(ID).applyInArrow(
        lambda doc_chunks: _resolve_chunk_boundaries(doc_chunks),
        "doc_id long, chunk_no long, taken long, added long",
    )
    start = col("start") + col("taken")
    stop = col("stop") + col("added")
    chunk_text = substr(TEXT, (start + 1).cast("int"), (stop - start).cast("int"))
    encoded = (
        lookup_join(chunks, boundaries, _CHUNK_KEY)
        .select(*_CHUNK_KEY, "text_hash", chunk_text.alias(TEXT))
        .mapInArrow(
            partial(_encode_chunk_batches, lattice=lattice),
            "doc_id long, chunk_no long, text_hash long, token_ids array<int>",
        )
    )
    ordered_ids = sort_array(collect_list(struct("chunk_no", "token_ids")))["token_ids"]

    def collapse_unknown_runs(ids: Column) -> Column:
        # A run of unknown characters maps to a single id, even when it crosses a chunk boundary.
        return F.filter(
            ids,
            lambda token_id, i: (token_id != lattice.neutral)
            | ~get(ids, i - 1).eqNullSafe(token_id),
        )

    token_ids = (
        flatten(ordered_ids)
        if lattice.has_bytes
        else let(flatten(ordered_ids), collapse_unknown_runs)
    )
    return encoded.groupBy(ID, "text_hash").agg(token_ids.alias("token_ids"))


class _Decoder:
    """Lookup table from token id to bytes. Its second half holds the variants used at the start of a text."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        surfaces = []
        leading_surfaces = []
        self.size = processor.vocab_size()
        self.unknown = processor.unk_id()
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE_MARK)
        for piece_id, piece in enumerate(processor.id_to_piece(list(range(self.size)))):
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(piece_id) or piece_id == self.unknown:
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
            leading_surfaces.append(
                surfaces[-1][adds_dummy_prefix and piece.startswith(_SPACE_MARK) :]
            )
        self.surfaces = pa.array(surfaces + leading_surfaces, pa.large_binary())
        self.is_visible = np.array(list(map(bool, surfaces)))

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown)
        starts = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        empty_indices = np.flatnonzero(~self.is_visible[ids])
        ids = np.delete(ids, empty_indices)
        starts = starts - np.searchsorted(empty_indices, starts)
        ids[starts[:-1][np.diff(starts) > 0]] += self.size
        data, offsets = to_flat_bytes(self.surfaces.take(ids))
        buffers = [
            None,
            pa.py_buffer(offsets[starts].astype(np.int32)),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        starts = range(0, len(id_lists), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [self._spell(id_lists.slice(start, _DECODE_BATCH_ROWS)) for start in starts]
        )


def decode(token_ids: Column | str, model: bytes) -> Column:
    """Decode an array column of token ids to text.

    A null array decodes to an empty string. Null or out-of-vocabulary ids decode as the unknown piece,
    control ids are skipped, and invalid UTF-8 bytes become the replacement character.
    """
    decoder = _Decoder(model)

    def decoded(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return make_valid_utf8(arrow_udf(decoded, "binary")(token_ids).cast("string"))


def _encode_short_texts(
    batches: Batches, lattice: Lattice, decoder: _Decoder, model: bytes
) -> Iterator[pa.RecordBatch]:
    """Encode single-chunk texts without the scan. The round-trip check runs here too, so ids leave Python only once."""
    normalize = SentencePieceProcessor(model_proto=model).normalize
    for batch in rebatch(batches, _BATCH_BYTES, TEXT):
        ids = lattice.encode([normalize(text) for text in batch[TEXT].to_pylist()])
        round_trip = pc.equal(decoder.decode(ids), batch[TEXT].cast(pa.binary()))
        yield pa.record_batch(
            {ID: batch[ID], "token_ids": ids, "round_trip": round_trip}
        )


def encode(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Return ``(doc_id, n_tokens, token_ids, round_trip)`` with the SentencePiece token ids of each full text.

    ``round_trip`` is true if the ids decode to the original text. It is false if the model's normalizer
    changes the text, the text contains the model's whitespace marker, or a model without byte fallback
    lacks one of its characters. Texts longer than ``chunk_chars`` characters are distributed across tasks
    without affecting the ids; other texts are not shuffled. Ties between unigram paths are broken arbitrarily.

    A null or empty text has no token ids. Rows with a null document id are dropped and the rest are
    deduplicated by id. Empty input produces no rows. Other columns are ignored.
    """
    lattice = Lattice(SentencePieceProcessor(model_proto=model))
    if chunk_chars < 2 * lattice.max_length:
        raise ValueError(
            f"a chunk must hold at least {2 * lattice.max_length} characters"
        )
    docs = select_unique_texts(docs)
    # Check the byte length first: it is O(1), whereas counting characters scans the text.
    is_long = (octet_length(TEXT) > chunk_chars) & (length(TEXT) > chunk_chars)
    encoded = docs.filter(~is_long).mapInArrow(
        partial(
            _encode_short_texts, lattice=lattice, decoder=_Decoder(model), model=model
        ),
        "doc_id long, token_ids array<int>, round_trip boolean",
    )
    chunks = (
        docs.filter(is_long)
        .withColumn("text_hash", xxhash64(TEXT))
        .mapInArrow(
            partial(
                _split_into_chunks,
                model=model,
                chunk_chars=chunk_chars,
                margin=lattice.max_length,
            ),
            "doc_id long, text string, text_hash long, chunk_no long, start long, stop long",
        )
    )
    chunks, n_chunks = materialize_with_count(reliable_checkpoint(chunks))
    if n_chunks:
        n_partitions = limits.task_count(chunks, n_chunks * chunk_chars, _TASK_CHARS)
        encoded_long_docs = _encode_chunks(
            chunks.repartition(n_partitions, *_CHUNK_KEY), lattice
        )
        round_trip = xxhash64(decode("token_ids", model)) == col("text_hash")
        encoded = encoded.union(encoded_long_docs.select(ID, "token_ids", round_trip))
    return encoded.select(
        ID, size("token_ids").cast("long").alias("n_tokens"), "token_ids", "round_trip"
    )
