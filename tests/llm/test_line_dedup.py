"""Tests for fuzzy line deduplication."""

from itertools import product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from basketlens.llm import line_dedup
from tests.llm import brute_force
from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import rows


def test_keeps_first_line_of_each_duplicate_group(spark):
    line = make_random_text(1, 40)
    long_line = make_random_text(2, 30_000)
    overlapping_lines = [
        make_random_text(3, 90)[start : start + 400] for start in range(0, 150, 25)
    ]
    texts = [
        f"{line}\n\nMenu\n{line}\n",
        f"menu \r\n{apply_random_edits(line, 2, 0)}\n\n{make_random_text(7, 9)}",
        apply_random_edits(line, 20, 0),
    ]
    texts += [
        long_line,
        apply_random_edits(long_line, 50, 0),
        "\n".join(overlapping_lines),
    ]
    input_rows = [*enumerate(texts), *make_edge_case_rows()]
    duplicate_keys = [
        duplicate[:2]
        for duplicate in brute_force.duplicate_lines(texts_by_id(input_rows))
    ]
    assert {(0, 3), (1, 0), (1, 1), (4, 0), (5, 5)} <= set(duplicate_keys) and (
        2,
        0,
    ) not in duplicate_keys

    expected = []
    for doc_id, text in sorted(texts_by_id(input_rows).items()):
        removed_line_nos = [
            line_no
            for duplicate_doc_id, line_no in duplicate_keys
            if duplicate_doc_id == doc_id
        ]
        kept_lines = [
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in removed_line_nos
        ]
        expected.append(
            (doc_id, "\n".join(kept_lines), len(removed_line_nos), removed_line_nos)
        )
    assert (
        rows(line_dedup.dedup_lines(make_documents_df(spark, input_rows))) == expected
    )


def test_finds_all_duplicates_in_oversized_buckets(
    spark, configure, tight_limits, no_broadcasts
):
    configure(line_dedup.TILE_LINES.key, 8)
    input_rows = [
        (
            i,
            f"{apply_random_edits(make_random_text(i % 2, 25), i % 5, i)}\nthe same footer",
        )
        for i in range(150)
    ]
    # Single-row LSH bands put all variants of a line in one bucket, where most are not similar to the bucket's pivot.
    coarse_similarity = line_dedup.LineSimilarity(band_rows=1, recall=1 - 1e-6)
    assert rows(
        line_dedup.duplicate_lines(
            make_documents_df(spark, input_rows), coarse_similarity
        )
    ) == brute_force.duplicate_lines(texts_by_id(input_rows))


@given(st.lists(st.text("abAé", min_size=1, max_size=12), min_size=1, max_size=6))
def test_pair_and_tile_verification_match_exact_jaccard_similarity(lines):
    similarity = line_dedup.LineSimilarity(3, 0.5)
    pairs = list(product(lines, lines[::2]))
    expected = [
        bool(brute_force.duplicate_lines(dict(enumerate(pair)), 3, 0.5))
        for pair in pairs
    ]
    assert similarity.holds_in_pairs(*zip(*pairs)).tolist() == expected
    assert similarity.holds_in_tile(lines, lines[::2]).ravel().tolist() == expected


def test_lsh_banding_meets_recall_near_threshold_and_separates_unrelated_lines():
    similarity = line_dedup.LineSimilarity()
    pairs = [
        (line, apply_random_edits(line, 4, seed))
        for seed in range(3000)
        for line in [make_random_text(seed, 38)]
    ]
    similar_pairs = [
        pair
        for pair, is_similar in zip(pairs, similarity.holds_in_pairs(*zip(*pairs)))
        if is_similar
    ]
    left_keys, right_keys = (
        similarity.band_keys(lines) for lines in zip(*similar_pairs)
    )
    assert (
        len(similar_pairs) > 1000
        and (left_keys == right_keys).any(axis=1).mean() >= similarity.recall
    )
    assert len(np.unique(left_keys)) == left_keys.size


def test_drops_documents_emptied_by_dedup_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a line\nanother"),
            (2, "a line\n\n"),
            (3, "a line\nnews"),
            (4, None),
            (5, " "),
        ],
    )
    deduplicated_df = line_dedup.drop_duplicate_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (1, "a line\nanother"),
        (3, "news"),
        (4, None),
        (5, " "),
    ]


def test_empty_table(spark):
    assert line_dedup.dedup_lines(make_documents_df(spark, [])).isEmpty()
