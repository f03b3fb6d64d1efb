"""Tests that per-task memory in the sparse neighbor search scales with the blocks, not their pairwise products."""

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest

from basketlens.similarity import sparse_kernels
from basketlens.similarity.dense_kernels import normalize_rows
from tests.support import assert_same_ranking, brute_force_top_k


def make_common_feature_block(matrix):
    """Build a block of unit vectors with no rare features, each querying for its nearest neighbor (k=1)."""
    block = [
        {
            "id": vector_id,
            "features": np.flatnonzero(row),
            "weights": row[row > 0],
            "size": float((row > 0).sum()),
        }
        for vector_id, row in enumerate(normalize_rows(matrix))
    ]
    return pa.Table.from_pylist(
        [vector | {"n_rare": 0, "k": 1, "floor": 0.0} for vector in block]
    )


def measure_exact_search_peak_bytes(kernel, matrix, jaccard=False):
    block = make_common_feature_block(matrix)
    dot_products = matrix @ matrix.T
    tracemalloc.start()
    try:
        neighbors = kernel(block, iter([block]), jaccard, 32)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    squared_norms = np.diag(dot_products)
    scores = dot_products / (
        squared_norms[:, None] + squared_norms - dot_products
        if jaccard
        else np.sqrt(squared_norms[:, None] * squared_norms)
    )
    expected = [
        (a, b, score)
        for a, _, b, score in brute_force_top_k(
            scores, 1, ~np.eye(len(squared_norms), dtype=bool)
        )
    ]
    assert_same_ranking(
        [tuple(row.values()) for row in neighbors.sort_by("id").to_pylist()], expected
    )
    return peak_bytes


def test_vectors_with_many_common_features_are_compared_in_batches():
    matrix = 1 + np.random.default_rng(0).random((30, 400))
    assert (
        measure_exact_search_peak_bytes(sparse_kernels.likely_neighbors, matrix) < 20e6
    )


def test_dot_product_is_computed_once_per_pair_regardless_of_shared_features(
    monkeypatch,
):
    pair_counts = []
    original_dot = sparse_kernels._Overlap.dot

    def count_and_dot(overlap, pairs):
        pair_counts.append(len(pairs.query))
        return original_dot(overlap, pairs)

    monkeypatch.setattr(sparse_kernels._Overlap, "dot", count_and_dot)
    measure_exact_search_peak_bytes(
        sparse_kernels.likely_neighbors, 1 + np.random.default_rng(1).random((20, 100))
    )
    assert sum(pair_counts) <= 20 * 20


def test_queries_with_many_candidates_scan_full_block_in_batches():
    binary_matrix = (np.random.default_rng(2).random((800, 6000)) < 0.04).astype(float)
    assert (
        measure_exact_search_peak_bytes(
            sparse_kernels.common_neighbors, binary_matrix, jaccard=True
        )
        < 120e6
    )


@pytest.mark.parametrize(
    "kernel", [sparse_kernels.likely_neighbors, sparse_kernels.common_neighbors]
)
def test_posting_lists_are_freed_before_next_block_is_read(kernel, monkeypatch):
    queries = make_common_feature_block(1 + np.random.default_rng(3).random((30, 5)))
    live_overlaps = weakref.WeakSet()

    def make_tracked_overlap(*args, overlap_cls=sparse_kernels._Overlap):
        live_overlaps.add(overlap := overlap_cls(*args))
        return overlap

    def iter_blocks():
        for offset in (0, 10, 20):
            assert not live_overlaps
            yield queries.slice(offset, 10)

    monkeypatch.setattr(sparse_kernels, "_Overlap", make_tracked_overlap)
    assert len(kernel(queries, iter_blocks(), False, 32)) == 30
