"""Tests for array helpers, corpus-wide counts, connected components and document ID handling."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketlens import limits
from basketlens.llm import arrays, components, corpus, counting
from tests.llm import brute_force
from tests.llm.corpora import texts_by_id, make_documents_df, make_edge_case_rows
from tests.support import get_physical_plan, rows


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_unpack_round_trip(values):
    assert arrays.unpack(arrays.pack(np.array(values, np.int64))).tolist() == values


@given(st.text("abc", max_size=60), st.integers(1, 13))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(text, length):
    hashes = arrays.ngram_hashes(arrays.to_code_points([text])[0], length).tolist()
    ngrams = [text[i : i + length] for i in range(len(text) - length + 1)]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 9))
def test_minimizer_is_leftmost_minimum_of_each_window(values, window):
    expected = [
        i + int(np.argmin(values[i : i + window]))
        for i in range(len(values) - window + 1)
    ]
    assert (
        arrays.minimizer_positions(
            np.array(values, np.uint64) << np.uint64(32), window
        ).tolist()
        == expected
    )


@given(st.lists(st.integers(0, 3) | st.integers(0, 2**64 - 1)))
def test_sort_hashes_is_stable_even_when_only_low_bits_differ(values):
    sorted_hashes, indices = arrays.sort_hashes(np.array(values, np.uint64))
    assert list(zip(sorted_hashes.tolist(), indices.tolist())) == sorted(
        (value, i) for i, value in enumerate(values)
    )


def test_rebatch_preserves_row_order_and_limits_batch_size():
    texts = ["x" * size for size in (0, 5000, 10, 10, 400, 400, 400, 1)]
    batches = list(
        arrays.rebatch(
            (pa.record_batch({"text": [text] * 2}) for text in texts), 1000, "text"
        )
    )
    assert [
        text for batch in batches for text in batch["text"].to_pylist()
    ] == np.repeat(texts, 2).tolist()
    assert all(
        sum(map(len, batch["text"].to_pylist()[:-1])) < 1000 for batch in batches
    )


def test_normalization_tracks_source_offsets():
    normalized = arrays.NormalizedTexts.of(["Ab", "", " -- ÉTÉ,\n(2.0)"])
    assert arrays.from_code_points(
        normalized.points
    ) == "abété 2 0 " and normalized.offsets.tolist() == [0, 2, 2, 10]
    assert normalized.source_span(2, 7) == (4, 11)


@pytest.mark.parametrize("fan_out", [1024, 3], ids=["direct", "through two relays"])
def test_each_block_receives_corpus_totals_for_its_keys(spark, configure, fan_out):
    configure(counting.KEYS_PER_BUCKET.key, 100)
    configure(counting.FAN_OUT.key, fan_out)
    keys = (
        arrays.splitmix64(
            np.random.default_rng(0).zipf(1.3, (12, 150)).astype(np.uint64)
        )
        .view(np.int64)
        .tolist()
    )
    blocks_df = counting.assign_block_ids(
        spark.createDataFrame(
            [(block_keys,) for block_keys in keys], "keys array<long>"
        )
    )
    count_keys = counting.tally_of
    counts = counting.compute_corpus_counts(
        blocks_df,
        lambda row: count_keys(np.array(row["keys"]), np.ones(150, int)),
        1800,
    )
    expected = Counter(key for block_keys in keys for key in block_keys)
    joined_rows = blocks_df.join(counts.replies, "block").collect()
    assert len(joined_rows) == 12 and counts.n_distinct.first()[0] == len(expected)
    for row in joined_rows:
        totals = counting.lookup_totals(np.array(row["keys"]), row.totals)
        assert totals.tolist() == [expected[key] for key in row["keys"]]


def test_connected_components_on_path_star_and_random_graphs_across_tasks(
    spark, configure
):
    configure(components.EDGES_PER_TASK.key, 100)
    rng = np.random.default_rng(1)
    shuffled_nodes = (2000 + rng.permutation(300)).tolist()
    edges = [(node, node + 1) for node in range(300)] + [
        (1500, leaf) for leaf in range(1000, 1400)
    ]
    edges += [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *rng.integers(-400, -1, (250, 2)).tolist(),
        (7000, 7000),
    ]
    components_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long").repartition(5)
    )
    assert dict(rows(components_df)) == brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_deduplicate_by_id_preserves_all_columns(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    deduplicated_df = corpus.deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        (doc_id, text or "") for doc_id, text in rows(deduplicated_df, "doc_id", "text")
    ] == sorted(texts_by_id(make_edge_case_rows()).items())


def test_join_by_id_broadcasts_only_within_size_limit(spark, configure):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    ids_df = spark.range(100).toDF("doc_id")
    assert "BroadcastHashJoin" in get_physical_plan(corpus.join_by_id(docs_df, ids_df))
    configure(limits.BROADCAST_BYTES.key, 100)
    assert "SortMergeJoin" in get_physical_plan(corpus.join_by_id(docs_df, ids_df))


def test_invalid_utf8_is_replaced(spark):
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert rows(corpus.texts(invalid_df)) == [(1, "a�b")]
