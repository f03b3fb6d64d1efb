"""Tests for SimHash near-duplicate grouping and multi-index Hamming search."""

from itertools import combinations

import numpy as np
import pytest

from basketlens import limits
from basketlens.llm import queries, simhash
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


def test_groups_match_brute_force_and_dedup_keeps_one_document_per_group(spark):
    base_text = make_random_text(0, 2000)
    texts = [
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\n\t"),
        *(apply_random_edits(base_text, 3, seed) for seed in range(20)),
    ]
    texts += [
        "One",
        "one",
        "one  two",
        "exactly four words here",
        make_random_text(1, 70_000),
    ]
    docs_df = make_documents_df(
        spark, input_rows := [*enumerate(texts), *make_edge_case_rows()]
    )
    expected = brute_force.simhash_groups(texts_by_id(input_rows))
    assert rows(simhash.find_near_duplicate_groups(docs_df)) == expected
    assert len({fingerprint for _, fingerprint, group in expected if group == 0}) > 3

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == sorted(
        {(group,) for *_, group in expected}
    )


@pytest.mark.parametrize(
    ("distance", "crowded_above"),
    [(0, 1000), (1, 1000), (2, 1000), (2, 3), (3, 3), (4, 1000)],
)
def test_search_finds_exactly_the_pairs_within_hamming_distance(
    spark, configure, distance, crowded_above
):
    configure(limits.MAX_POSTING_LENGTH.key, crowded_above)
    rng = np.random.default_rng(distance)
    centers = rng.integers(-(2**63), 2**63, 4).repeat(60)
    flip_masks = np.bitwise_xor.reduce(
        (rng.random((240, 3)) < 0.6) << rng.integers(0, 64, (240, 3)), axis=1
    )
    fingerprints = list(enumerate(set((centers ^ flip_masks).tolist())))
    edges_df = simhash.find_hamming_edges(
        spark.createDataFrame(fingerprints, "node long, bits long"), distance
    )
    expected = {
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints, 2)
        if ((x ^ y) % 2**64).bit_count() <= distance
    }
    assert {tuple(sorted(edge)) for edge in edges_df.collect()} == expected


def test_empty_table(spark):
    assert simhash.find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark):
    assert rows(
        queries.simhash_groups(spark, get_sample_data_dir("sf0.01"))
    ) == brute_force.simhash_groups(texts_by_id(load_sample_rows()))
