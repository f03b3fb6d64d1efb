"""Tests for merging Burrows-Wheeler transforms (BWTs) and using them to remove repeated substrings."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from basketlens.llm import bwt, queries, substring_dedup
from basketlens.llm.arrays import to_flat_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
)
from tests.support import rows, get_sample_data_dir

_STRINGS_STRATEGY = st.lists(
    st.text("ab\x00é", max_size=40) | st.text("a", max_size=40), min_size=1, max_size=5
)


def _compute_bwt(strings):
    return bwt.compute_bwt(*to_flat_bytes(pa.array(strings)))


@given(_STRINGS_STRATEGY)
def test_bwt_matches_naive_suffix_sort(strings):
    encoded = [[byte + 1 for byte in string.encode()] + [0] for string in strings]
    suffixes = sorted(
        (symbols[start:], string_id, symbols[start - 1])
        for string_id, symbols in enumerate(encoded)
        for start in range(len(symbols))
    )
    assert _compute_bwt(strings).tolist() == [
        prev_symbol for *_, prev_symbol in suffixes
    ]


@given(st.lists(_STRINGS_STRATEGY, min_size=1, max_size=4), st.integers(1, 11))
def test_merged_bwt_returns_sorted_common_prefix_intervals(shards, depth):
    strings = [string.encode() for shard in shards for string in shard]
    merged_bwt = bwt.MergedBWT(list(map(_compute_bwt, shards)))
    string_ids, offsets = merged_bwt.locate(np.array(list(map(len, strings))))
    matched_rows, intervals = merged_bwt.refine(np.flatnonzero(offsets >= depth), depth)
    prefixes = [
        strings[string_ids[row]][offsets[row] :][:depth] for row in matched_rows
    ]
    counts = Counter(
        string[start : start + depth]
        for string in strings
        for start in range(len(string) - depth + 1)
    )
    assert prefixes == sorted(
        prefix for prefix in counts.elements() if counts[prefix] > 1
    )
    assert (
        len(set(zip(prefixes, intervals))) == len(set(prefixes)) == len(set(intervals))
    )


def _assert_matches_brute_force(spark, input_rows, window):
    output_rows = substring_dedup.remove_repeated_substrings(
        make_documents_df(spark, input_rows), window
    ).collect()
    actual = [
        (row.doc_id, (row.n_bytes, list(map(tuple, row.spans)), row.kept))
        for row in output_rows
    ]
    assert sorted(actual) == sorted(
        brute_force.find_repeated_spans(texts_by_id(input_rows), window).items()
    )


def test_handles_duplicates_shared_passages_periodic_text_and_edge_cases(spark):
    base_text = make_random_text(1, 400)
    passage = make_random_text(2, 60)
    ascii_text = make_random_text(3, 200).encode("ascii", "ignore").decode()
    texts = [
        base_text,
        base_text,
        *(apply_random_edits(base_text, 6, seed) for seed in range(5)),
        "a" * 200,
        "b" * 201,
        "ñb" * 3000,
    ]
    texts += [
        f"{make_random_text(10 + i, 50)} {passage} {make_random_text(20 + i, i)}"
        for i in range(4)
    ]
    texts += [
        f"1{ascii_text[:199]}2",
        f"3{ascii_text[:199]}4",
        f"5{ascii_text[300:500]}6",
        f"7{ascii_text[300:500]}8",
    ]
    texts += [
        ascii_text[600:700],
        ascii_text[700:850],
        ascii_text[600:850],
        f"{make_random_text(4, 50)} {make_random_text(7, 60_000)} {make_random_text(4, 50)}",
    ]
    _assert_matches_brute_force(spark, [*enumerate(texts), *make_edge_case_rows()], 200)


def test_skewed_anchors_are_split_without_losing_matches(
    spark, configure, tight_limits, no_broadcasts
):
    configure(substring_dedup.ANCHOR_SEGMENTS.key, 3)
    configure(substring_dedup.BUCKET_BYTES.key, 2000)
    texts = [
        f"{make_random_text(seed, 3)} {apply_random_edits(make_random_text(-1, 12), seed % 3, seed)} {make_random_text(seed, 8, vocabulary=3)}"
        for seed in range(90)
    ]
    _assert_matches_brute_force(spark, list(enumerate(texts)), 30)


def test_empty_table(spark):
    assert substring_dedup.remove_repeated_substrings(
        make_documents_df(spark, [])
    ).isEmpty()


def test_sample_corpus_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in brute_force.find_repeated_spans(
            texts_by_id(load_sample_rows()), 200
        ).items()
    ]
    assert rows(
        queries.repeated_substrings(spark, get_sample_data_dir("sf0.01"))
    ) == sorted(expected)
