"""Per-task kernels that process one tile of the singular value decomposition."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketlens.similarity.dense_kernels import to_list_array, to_matrix

_BATCH_CELLS = 2048


def transform_vectors(vectors: pa.Array, transform: np.ndarray) -> pa.ListArray:
    """Multiply the vectors by a small matrix."""
    return to_list_array(to_matrix(vectors) @ transform)


def apply_transform(table: pa.Table, transform: np.ndarray | None) -> pa.Table:
    """Apply ``transform_vectors`` to the ``vector`` column if a transform is given."""
    if transform is None:
        return table
    return table.drop_columns("vector").append_column(
        "vector", transform_vectors(table["vector"], transform)
    )


def _sum_sorted_by_id(keys: pa.Table, matrix: np.ndarray) -> pa.Table:
    """Sum the rows of ``matrix`` over each run of equal ``id`` values in ``keys``."""
    codes = keys["id"].combine_chunks().dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    return keys.take(starts).append_column(
        "vector", to_list_array(np.add.reduceat(matrix, starts))
    )


def multiply_sparse_block(entries: pa.Table, blocks: Iterator[pa.Table]) -> pa.Table:
    """Multiply a sparse matrix block, sorted by ``id``, by blocks of a tall dense matrix.

    The dense blocks hold partial vectors that sum to one vector per ``source`` id. Each sparse entry adds
    its weight times its source vector to the result for its ``id``. Ids with no matching source are omitted.
    """
    ids, sources = (
        entries[name].combine_chunks().dictionary_encode() for name in ("id", "source")
    )
    row = ids.indices.to_numpy()
    source = sources.indices.to_numpy()
    weight = entries["weight"].to_numpy()
    sums = None
    has_match = np.zeros(len(ids.dictionary), bool)
    for partials in blocks:
        block = (
            partials
            if len(pc.unique(partials["id"])) == len(partials)
            else sum_partial_vectors(partials)
        )
        vectors = to_matrix(block["vector"])
        sums = np.zeros((len(has_match), vectors.shape[1])) if sums is None else sums
        positions = (
            pc.index_in(sources.dictionary, value_set=block["id"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero((positions >= 0)[source])
        has_match[row[matched]] = True
        for offset in range(0, len(matched), _BATCH_CELLS):
            batch = matched[offset : offset + _BATCH_CELLS]
            starts = np.flatnonzero(np.diff(row[batch], prepend=-1))
            sums[row[batch[starts]]] += np.add.reduceat(
                vectors[positions[source[batch]]] * weight[batch, None], starts
            )
    keys = entries.select(["id", "spread"]).take(
        np.flatnonzero(np.diff(row, prepend=-1))[has_match]
    )
    return keys.append_column(
        "vector", to_list_array(sums if has_match.all() else sums[has_match])
    )


def sum_partial_vectors(partials: pa.Table) -> pa.Table:
    """Sum partial vectors per id, sorting first so that the summation order is independent of the input order."""
    matrix = to_matrix(partials["vector"])
    keys = pa.table({"id": partials["id"], "lead": matrix[:, 0]})
    order = pc.sort_indices(keys, [("id", "ascending"), ("lead", "ascending")])
    return _sum_sorted_by_id(
        partials.select(["id", "spread"]).take(order), matrix[order.to_numpy()]
    )


def sum_and_qr_factorize(partials: pa.Table) -> pa.Table:
    """Run ``sum_partial_vectors`` and append a row with a null id holding the flattened R factor of the sums."""
    sums = sum_partial_vectors(partials)
    factor = _qr_factor_row(partials["tile"][0], to_matrix(sums["vector"]))
    return pa.concat_tables([sums, factor], promote_options="default")


def merge_qr_factors(factors: pa.Table) -> pa.Table:
    """Merge the R factors of several tiles into the R factor of the stacked tiles."""
    flattened = to_matrix(factors.sort_by("tile")["vector"])
    return _qr_factor_row(
        factors["group"][0], flattened.reshape(-1, math.isqrt(flattened.shape[1]))
    )


def _qr_factor_row(tile: pa.Scalar, matrix: np.ndarray) -> pa.Table:
    factor = np.linalg.qr(matrix, mode="r")
    square = np.pad(factor, ((0, matrix.shape[1] - len(factor)), (0, 0)))
    return pa.table(
        {
            "vector": to_list_array(square.reshape(1, -1)),
            "tile": pa.array([tile.as_py()], pa.int32()),
        }
    )
