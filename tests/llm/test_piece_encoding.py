"""Tests for SentencePiece encoding and decoding, using the SentencePiece library as the reference."""

import random
import struct
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from basketlens.llm import piece_encoding, queries
from basketlens.llm.piece_lattice import Lattice
from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
)
from tests.support import rows, get_sample_data_dir

MODEL = piece_encoding.read_model()
PROCESSOR = SentencePieceProcessor(model_proto=MODEL)
# Later protobuf fields override earlier ones, so this suffix sets the model type to unigram and keeps the pieces and scores.
UNIGRAM_MODEL = MODEL + b"\x12\x02\x18\x01"


def make_small_model(model_type, user_defined_symbols=()):
    """Build a synthetic serialized model without byte fallback. ``model_type`` is 1 (unigram) or 2 (BPE)."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_pieces = ["ab", "▁a", "bc", "abc", "ca", "▁ab", "a", "b", "c", "▁"]
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, 0, 4) for text in user_defined_symbols),
    ]
    pieces += [
        encode_piece(text, -(1.3**rank), 1) for rank, text in enumerate(normal_pieces)
    ]
    return b"".join(
        [
            *pieces,
            encode_field(2, bytes([0x18, model_type])),
            encode_field(3, encode_field(1, b"identity")),
        ]
    )


@pytest.fixture(scope="module")
def lattice():
    return Lattice(PROCESSOR)


@given(st.lists(st.text() | st.text(" =-*.ertha\n", max_size=80), max_size=4))
def test_best_path_matches_bpe_encoding(lattice, texts):
    assert lattice.encode(
        [PROCESSOR.normalize(text) for text in texts]
    ).to_pylist() == list(map(PROCESSOR.encode, texts))


def test_best_path_matches_bpe_encoding_for_random_piece_sequences(lattice):
    pieces, rng = list(lattice.ids), random.Random(0)
    texts = [
        "".join(rng.choices(pieces, k=4)).replace("▁", " " * (i % 3))
        for i in range(20_000)
    ]
    assert lattice.encode(
        [PROCESSOR.normalize(text) for text in texts]
    ).to_pylist() == PROCESSOR.encode(texts)


@pytest.mark.parametrize("n_matrices", range(1, 8))
def test_viterbi_finds_optimal_state_sequence(n_matrices):
    rng = np.random.default_rng(n_matrices)
    sizes = [1, *rng.integers(1, 4, n_matrices - 1), 1]
    matrices = [rng.random(shape) for shape in zip(sizes, sizes[1:])]
    best_path = max(
        product(*map(range, sizes)),
        key=lambda path: sum(m[a, b] for m, a, b in zip(matrices, path, path[1:])),
    )
    assert piece_encoding.viterbi_states(matrices) == list(best_path)


@pytest.mark.parametrize("chunk_chars", [32, 101])
def test_chunked_encoding_matches_full_text_encoding(spark, chunk_chars):
    texts = [
        make_random_text(0, 3000),
        make_random_text(1, 200).replace(" ", ""),
        " " * 333,
        "a" * 301,
        "-" * 250 + "=" * 99,
        "梦😀\n" * 70,
    ]
    input_rows = [
        *enumerate([*texts, "therethenthe" * 40, "<s> internationalization </s> " * 9]),
        *make_edge_case_rows(),
    ]
    expected = [
        (doc_id, len(token_ids), token_ids, True)
        for doc_id, text in texts_by_id(input_rows).items()
        for token_ids in [PROCESSOR.encode(text)]
    ]
    assert rows(
        piece_encoding.encode(make_documents_df(spark, input_rows), MODEL, chunk_chars)
    ) == sorted(expected)


def test_unigram_paths_have_optimal_score(spark, lattice):
    processor = SentencePieceProcessor(model_proto=UNIGRAM_MODEL)
    texts = ["the" + make_random_text(seed, 40).replace(" ", "") for seed in range(20)]
    for doc_id, _, token_ids, round_trip in rows(
        piece_encoding.encode(
            make_documents_df(spark, enumerate(texts)), UNIGRAM_MODEL, 40
        )
    ):
        assert round_trip and token_ids != PROCESSOR.encode(texts[doc_id])
        text, best_scores = processor.normalize(texts[doc_id]), [0.0]
        for stop in range(1, len(text) + 1):
            arcs = ((start, lattice.ids.get(text[start:stop])) for start in range(stop))
            best_scores.append(
                max(
                    best_scores[start] + processor.get_score(piece_id)
                    for start, piece_id in arcs
                    if piece_id
                )
            )
        # SentencePiece sums scores in single precision, so it can miss the optimal path.
        assert (
            sum(processor.get_score(token_ids))
            == best_scores[-1]
            >= sum(processor.get_score(processor.encode(texts[doc_id])))
        )


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "byte-pair"])
def test_consecutive_unknown_characters_become_one_token_without_byte_fallback(
    spark, model_type
):
    model = make_small_model(model_type)
    rng = random.Random(0)
    texts = ["", "x", "梦", "abc ab", "ab" + "x" * 40 + "c"]
    texts += ["".join(rng.choices("aabbcc x梦", k=length)) for length in range(60)]
    processor = SentencePieceProcessor(model_proto=model)
    expected = [
        (doc_id, token_ids, processor.decode(token_ids) == texts[doc_id])
        for doc_id, token_ids in enumerate(processor.encode(texts))
    ]
    encoded_df = piece_encoding.encode(
        make_documents_df(spark, enumerate(texts)), model, 8
    )
    assert rows(encoded_df, "doc_id", "token_ids", "round_trip") == expected


@pytest.mark.parametrize("symbol", ["<ab>", "ccc"])
def test_rejects_user_defined_bpe_symbols(symbol):
    with pytest.raises(ValueError, match="user-defined"):
        Lattice(SentencePieceProcessor(model_proto=make_small_model(2, [symbol])))


def test_decodes_edge_case_token_ids(spark):
    word_ids = PROCESSOR.encode(" two words")
    partial_utf8_ids = [PROCESSOR.piece_to_id("<0xE6>")]
    token_id_lists = [None, [], [1, *word_ids, 2], partial_utf8_ids, [None, -1, 10**6]]
    decoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "no int, ids array<int>"
    ).select("no", piece_encoding.decode("ids", MODEL))
    assert [text for _, text in rows(decoded_df)] == [
        "",
        "",
        " two words",
        "�",
        PROCESSOR.decode([0, 0, 0]),
    ]


def test_empty_table(spark):
    assert piece_encoding.encode(make_documents_df(spark, []), MODEL).isEmpty()


def test_sample_corpus(spark):
    expected = [
        (doc_id, len(token_ids), token_ids, True)
        for doc_id, text in load_sample_rows()
        for token_ids in [PROCESSOR.encode(text)]
    ]
    assert rows(
        queries.piece_round_trip(spark, get_sample_data_dir("sf0.01"))
    ) == sorted(expected)
