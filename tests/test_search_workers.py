"""Python worker memory stays bounded during sparse neighbour search, even with large blocks."""

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, floor, lit, md5

from basketlens import limits
from basketlens.similarity import blocks, neighbors, sparse_kernels
from basketlens.similarity.dense_kernels import normalize_rows, to_list_array
from tests.builders import make_entries_df, make_skewed_matrix
from tests.support import assert_same_ranking, brute_force_top_k, cosine_matrix, rows


def make_paired_vector_block(n_vectors, size, n_rare):
    """Build a block of unit vectors in identical pairs (0 and 1, 2 and 3, ...) with no features shared across pairs."""
    ids = np.arange(n_vectors)
    features = (ids // 2 * size)[:, None] + np.arange(size)
    constants = {"size": float(size), "n_rare": n_rare, "k": 1, "floor": 0.0}
    columns = {
        "id": ids,
        "features": to_list_array(features),
        "weights": to_list_array(normalize_rows(np.ones(features.shape))),
    }
    return pa.table(
        columns | {name: np.full(n_vectors, value) for name, value in constants.items()}
    )


def measure_pair_search_peak_bytes(kernel, queries, targets, jaccard=False):
    tracemalloc.start()
    try:
        result = kernel(queries, iter([targets]), jaccard, 32).sort_by("id")
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = [(i, i ^ 1, 1.0) for i in range(min(len(queries), len(targets)))]
    assert_same_ranking(list(zip(*result.to_pydict().values())), expected)
    return peak_bytes


def test_likely_neighbors_memory_is_bounded_for_large_query_block():
    block = make_paired_vector_block(100_000, 8, n_rare=6)
    assert (
        measure_pair_search_peak_bytes(
            sparse_kernels.likely_neighbors, block, block[:1000]
        )
        < 45e6
    )


def test_chunked_cosine_search_matches_brute_force(
    spark, tight_limits, configure, monkeypatch
):
    configure(limits.BLOCK_ENTRIES.key, 200)
    monkeypatch.setattr(sparse_kernels, "_PART_LOAD", 20)
    cosines = cosine_matrix(matrix := make_skewed_matrix(5))
    expected = brute_force_top_k(
        cosines, 3, (cosines > 0) & ~np.eye(len(matrix), dtype=bool)
    )
    neighbors_df = neighbors.cosine_neighbors(make_entries_df(spark, matrix), 3)
    assert_same_ranking(rows(neighbors_df, "id", "rank", "other", "score"), expected)


def test_common_neighbors_memory_is_bounded_for_large_jaccard_query_block():
    block = make_paired_vector_block(100_000, 8, n_rare=0)
    assert (
        measure_pair_search_peak_bytes(
            sparse_kernels.common_neighbors, block, block[:1000], jaccard=True
        )
        < 45e6
    )


def test_chunked_jaccard_search_breaks_ties_by_id(
    spark, tight_limits, configure, monkeypatch
):
    configure(limits.BLOCK_ENTRIES.key, 200)
    monkeypatch.setattr(sparse_kernels, "_PART_LOAD", 20)
    sets = (np.random.default_rng(6).random((120, 9)) < 0.4).astype(float)
    intersection_sizes = sets @ sets.T
    set_sizes = sets.sum(axis=1)
    scores = intersection_sizes / np.maximum(
        set_sizes[:, None] + set_sizes - intersection_sizes, 1
    )
    expected = brute_force_top_k(
        scores, 3, (intersection_sizes > 0) & ~np.eye(len(sets), dtype=bool)
    )
    neighbors_df = neighbors.jaccard_neighbors(make_entries_df(spark, sets), 3)
    assert_same_ranking(rows(neighbors_df, "id", "rank", "other", "score"), expected)


def test_sweep_results_stay_compressed_until_deserialized(spark, monkeypatch):
    payload_sizes = []

    def block_rows_spy(session, results, schema, original_block_rows=blocks.block_rows):
        payload_sizes.extend(len(data) for _, data in results.collect())
        return original_block_rows(session, results, schema)

    monkeypatch.setattr(blocks, "block_rows", block_rows_spy)
    ids_df = spark.range(5000).select(
        md5(floor(col("id") / 5).cast("string")).alias("id")
    )
    id_blocks = blocks.materialize_blocks(ids_df, 1, lit(0))
    assert rows(
        blocks.sweep(
            id_blocks, id_blocks, lambda queries, targets: queries, "id string"
        )
    ) == rows(ids_df)
    assert 0 < sum(payload_sizes) < 5000 * 32 / 2


@pytest.fixture
def swept(monkeypatch):
    """Record the serialized query and target blocks of each sweep in a neighbour search."""
    calls = []

    def sweep_spy(queries, targets, kernel, schema):
        calls.append(
            [[block.data for block in side.collect()] for side in (queries, targets)]
        )
        return blocks.sweep(queries, targets, kernel, schema)

    monkeypatch.setattr(neighbors, "sweep", sweep_spy)
    return calls


def test_weighted_vector_blocks_are_compressed(spark, swept):
    rng = np.random.default_rng(7)
    matrix = rng.random((200, 300)) * (rng.random((200, 300)) < 0.3)
    assert (
        neighbors.cosine_neighbors(make_entries_df(spark, matrix), 5).count() == 200 * 5
    )
    for serialized_blocks in swept[0]:
        assert sum(map(len, serialized_blocks)) < 12 * np.count_nonzero(matrix)


@pytest.mark.parametrize(
    "kernel", [sparse_kernels.likely_neighbors, sparse_kernels.common_neighbors]
)
def test_target_block_is_freed_before_next_is_read(kernel):
    block_refs = []

    def read_block(offset):
        assert all(ref() is None for ref in block_refs)
        block_refs.append(
            weakref.ref(
                block := make_paired_vector_block(30, 4, n_rare=0).slice(offset, 10)
            )
        )
        return block

    result = kernel(
        make_paired_vector_block(30, 4, n_rare=0),
        map(read_block, (0, 10, 20)),
        False,
        32,
    )
    assert result.sort_by("id")["other"].to_pylist() == [i ^ 1 for i in range(30)]


def test_likely_neighbors_memory_is_bounded_with_many_common_features():
    block = make_paired_vector_block(1000, 30, n_rare=2)
    assert (
        measure_pair_search_peak_bytes(sparse_kernels.likely_neighbors, block, block)
        < 40e6
    )


def test_query_block_size_accounts_for_large_k(spark, swept, configure, monkeypatch):
    configure(limits.BLOCK_ENTRIES.key, 4000)
    monkeypatch.setattr(
        limits,
        "task_count",
        lambda df, work, capacity: limits.stable_task_count(work, capacity, 1),
    )
    matrix = 1 + np.random.default_rng(8).random((400, 3))
    assert (
        neighbors.cosine_neighbors(make_entries_df(spark, matrix), 40).count()
        == 400 * 40
    )
    total_k_per_block = [
        sum(pa.ipc.open_stream(data).read_all()["k"].to_pylist())
        for data in swept[0][0]
    ]
    assert max(total_k_per_block) <= 4000
