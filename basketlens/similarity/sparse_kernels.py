"""Per-task kernels that compute one tile of a sparse matrix product.

Spark partitions the product into tiles; see ``tiles``. A tile consists of two Arrow tables: query
vectors ``(id, features, weights)`` and postings ``(feature, ids, weights)``, which list the vectors
containing a feature. Scores are aggregated and reduced to the top k here, so only results are shuffled.
Kernels with a ``blocks`` argument stream their targets block by block; see ``blocks``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketlens.similarity.dense_kernels import (
    SCORE_TOLERANCE,
    TIE_SCALE,
    TopKAccumulator,
    select_top_k_targets,
)

# Slack below this threshold is treated as floating-point error.
_SLACK_EPSILON = 1e-13

# Maximum products and accumulator slots per batch, chosen so that a batch stays in cache.
_BATCH_PRODUCTS = 1 << 16
_BATCH_SLOTS = 1 << 22
# Features present in more than this fraction of a block's vectors use dense multiplication.
_DENSITY_THRESHOLD = 0.05
# Maximum number of entries plus results per chunk of a query block.
_PART_LOAD = 1 << 17
# Cost of one weight in the dense lookup buffer, measured in accumulator slots.
_SLOTS_PER_WEIGHT = 4


class _SparseRows(NamedTuple):
    """A CSR matrix: row ``r`` holds the entries from ``starts[r]`` up to ``starts[r + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners(), values, len(self.starts) - 1)

    def entries_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each entry of the given rows, return its index into ``rows`` and its position in the matrix."""
        lengths = self.starts[rows + 1] - self.starts[rows]
        row_idx = np.repeat(np.arange(len(rows)), lengths)
        return (
            row_idx,
            np.arange(len(row_idx))
            + (self.starts[rows + 1] - np.cumsum(lengths))[row_idx],
        )

    def dense(self, rows: np.ndarray, kept: np.ndarray) -> np.ndarray:
        """Return the given rows as a dense matrix of the columns selected by the ``kept`` mask."""
        row_idx, entry = self.entries_of(rows)
        matrix = np.zeros((len(rows), kept.sum() + 1))
        matrix[row_idx, (np.cumsum(kept) * kept)[self.columns[entry]]] = self.weights[
            entry
        ]
        return matrix[:, 1:]


class _ScoredPairs(NamedTuple):
    """Scored query-target pairs, grouped by query. ``slack`` bounds how much each score can still increase."""

    query: np.ndarray
    target: np.ndarray
    score: np.ndarray
    slack: np.ndarray

    def pick(self, selector: np.ndarray) -> _ScoredPairs:
        positions = np.flatnonzero(selector) if selector.dtype == bool else selector
        return _ScoredPairs(*(field[positions] for field in self))


def _concat_pairs(parts: list[_ScoredPairs]) -> _ScoredPairs:
    empty = _ScoredPairs(np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0))
    return _ScoredPairs(*(np.concatenate(fields) for fields in zip(empty, *parts)))


def _flatten(lists: pa.ChunkedArray) -> pa.ChunkedArray:
    return pc.list_flatten(lists)


def _index_of(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``len(value_set)`` if it is missing."""
    return (
        pc.index_in(values, value_set=value_set)
        .fill_null(len(value_set))
        .to_numpy()
        .astype(np.intp)
    )


def _rows(
    keys: pa.ChunkedArray, weights: pa.ChunkedArray, column_keys: pa.Array
) -> _SparseRows:
    """Convert parallel list columns to CSR, appending an empty sentinel row for unmatched lookups."""
    ends = np.cumsum(np.append(pc.list_value_length(keys).to_numpy(), 0))
    return _SparseRows(
        np.append(0, ends),
        _index_of(_flatten(keys), column_keys),
        _flatten(weights).to_numpy(),
    )


def _read_tile(
    queries: pa.Table, postings: pa.Table
) -> tuple[_SparseRows, _SparseRows, pa.Array]:
    """Return the query-by-posting matrix, the posting-by-target matrix and the sorted target ids."""
    targets = pc.unique(_flatten(postings["ids"])).sort()
    left = _rows(
        queries["features"], queries["weights"], postings["feature"].combine_chunks()
    )
    return left, _rows(postings["ids"], postings["weights"], targets), targets


def _iter_batches(
    rows: np.ndarray, costs: np.ndarray, max_rows: int, max_cost: int = _BATCH_PRODUCTS
) -> Iterator[np.ndarray]:
    """Yield consecutive batches bounded by ``max_rows`` and ``max_cost``, each with at least one row."""
    cum_costs, end = np.append(0, np.cumsum(costs)), 0
    while (start := end) < len(rows):
        end = max(
            min(
                np.searchsorted(cum_costs, cum_costs[start] + max_cost, "right") - 1,
                start + max_rows,
            ),
            start + 1,
        )
        yield rows[start:end]


def _sparse_matmul(
    left: _SparseRows,
    right: _SparseRows,
    width: int,
    omitted_bounds: np.ndarray | None = None,
) -> Iterator[_ScoredPairs]:
    """Yield the non-empty cells of ``left @ right`` in batches of complete rows.

    ``omitted_bounds`` holds, for each entry of ``left``, its maximum contribution to a target that is
    omitted from its posting. These bounds are summed into each pair's slack.
    """
    cum_costs = np.append(
        0, np.cumsum(left.totals(np.diff(right.starts)[left.columns]))
    )
    entry_rows = left.owners()
    batch_rows = max(1, _BATCH_SLOTS // max(width, 1))
    row_bounds = None if omitted_bounds is None else left.totals(omitted_bounds)
    slot_groups = np.empty(batch_rows * width, np.int32)
    end = 0
    while (start := end) < len(cum_costs) - 1:
        end = np.clip(
            np.searchsorted(cum_costs, cum_costs[start] + _BATCH_PRODUCTS, "right") - 1,
            start + 1,
            start + batch_rows,
        )
        left_entry, right_entry = right.entries_of(
            left.columns[left.starts[start] : left.starts[end]]
        )
        if not len(left_entry):
            continue
        left_entry += left.starts[start]
        query = entry_rows[left_entry]
        target = right.columns[right_entry]
        # A pair's products all write their index to one slot. The surviving index is the group id, which avoids a sort.
        slot = (query - start) * width + target
        product_idx = np.arange(len(left_entry), dtype=np.int32)
        slot_groups[slot] = product_idx
        group_ids = slot_groups[slot]
        unique_idx = np.flatnonzero(group_ids == product_idx)
        sums = np.bincount(
            group_ids, left.weights[left_entry] * right.weights[right_entry]
        )[unique_idx]
        slack = np.zeros(len(unique_idx))
        if omitted_bounds is not None:
            slack = (
                row_bounds[query[unique_idx]]
                - np.bincount(group_ids, omitted_bounds[left_entry])[unique_idx]
            )
        yield _ScoredPairs(query[unique_idx], target[unique_idx], sums, slack)


def _prune_by_bounds(
    pairs: _ScoredPairs, k: int, low: np.ndarray, high: np.ndarray
) -> _ScoredPairs:
    """Prune pairs whose upper bound is below the lower bounds of ``k`` others for the same query, without sorting."""
    if len(low) <= 4 * k:
        return pairs
    row = np.cumsum(np.diff(pairs.query, prepend=pairs.query[0]) > 0)
    if len(low) <= k * (row[-1] + 1):
        return pairs
    n_buckets = 1 << (4 * k).bit_length()
    maxima = np.full((row[-1] + 1) * n_buckets, -np.inf)
    np.maximum.at(
        maxima, row * n_buckets + (np.arange(len(row)) & (n_buckets - 1)), low
    )
    threshold = np.partition(maxima.reshape(-1, n_buckets), -k, axis=1)[:, -k]
    return pairs.pick(high >= threshold[row] - SCORE_TOLERANCE)


def _sort_pairs(pairs: _ScoredPairs) -> _ScoredPairs:
    """Sort pairs by query and descending score, breaking ties by target."""
    return pairs.pick(
        np.lexsort((pairs.target, -np.rint(pairs.score * TIE_SCALE), pairs.query))
    )


def _ranks_within_query(ranked: _ScoredPairs) -> np.ndarray:
    return np.arange(len(ranked.query)) - np.searchsorted(ranked.query, ranked.query)


def _top_k_pairs(pairs: _ScoredPairs, k: int) -> _ScoredPairs:
    ranked = _sort_pairs(_prune_by_bounds(pairs, k, pairs.score, pairs.score))
    return ranked.pick(_ranks_within_query(ranked) < k)


def _kth_scores(
    ranked: _ScoredPairs, k: int | np.ndarray, n_queries: int
) -> np.ndarray:
    """Return each query's k-th highest score, or 0 if it has fewer pairs. ``k`` may be given per pair."""
    kth_pairs = ranked.pick(_ranks_within_query(ranked) == k - 1)
    scores = np.zeros(n_queries)
    scores[kth_pairs.query] = kth_pairs.score
    return scores


def _pairs_to_table(
    queries: pa.Table, targets: pa.Array, pairs: _ScoredPairs
) -> pa.Table:
    return pa.table(
        {
            "id": queries["id"].take(pairs.query),
            "other": targets.take(pairs.target),
            "score": pairs.score,
        }
    )


def _jaccard(
    cosine: np.ndarray, size: np.ndarray, other_size: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard index of two sets from the cosine similarity of their indicator vectors."""
    intersection = np.floor(cosine * np.sqrt(size * other_size) + 1e-6)
    return intersection / (size + other_size - intersection)


def multiply_tile(queries: pa.Table, postings: pa.Table, k: int | None) -> pa.Table:
    """Return the positive dot products as ``(id, other, score)``, limited to the top ``k`` per query if given."""
    left, right, targets = _read_tile(queries, postings)
    batches = (
        pairs.pick(pairs.score > 0)
        for pairs in _sparse_matmul(left, right, len(targets))
    )
    return _pairs_to_table(
        queries,
        targets,
        _concat_pairs([_top_k_pairs(pairs, k) if k else pairs for pairs in batches]),
    )


def compute_posting_heads(
    queries: pa.Table, postings: pa.Table, depth: int
) -> pa.Table:
    """Return each query's top ``depth`` products as ``(feature, cut, ids, weights)``; omitted ones are below ``cut``."""
    left, right, targets = _read_tile(queries, postings)
    top_pairs = _concat_pairs(
        [
            _top_k_pairs(pairs, depth)
            for pairs in _sparse_matmul(left, right, len(targets))
        ]
    )
    offsets = np.searchsorted(top_pairs.query, np.arange(len(queries) + 1)).astype(
        np.int32
    )
    ids, weights = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (targets.take(top_pairs.target), top_pairs.score)
    )
    cutoff = _kth_scores(top_pairs, depth, len(queries))
    return pa.table(
        {
            "feature": queries["id"],
            "cut": cutoff + (cutoff > 0) / TIE_SCALE,
            "ids": ids,
            "weights": weights,
        }
    )


def joined_lists(queries: pa.Table, postings: pa.Table, names: list[str]) -> pa.Table:
    """Return each query's ``(id, features)`` and, per column in ``names``, the concatenated lists of its features."""
    features = queries["features"].combine_chunks()
    feature_offsets = np.append(
        0, np.cumsum(features.value_lengths().to_numpy())
    ).astype(np.int32)
    posting_idx = pc.index_in(
        features.flatten(), value_set=postings["feature"].combine_chunks()
    )
    columns = {
        "id": queries["id"],
        "features": pa.ListArray.from_arrays(feature_offsets, features.flatten()),
    }
    for name in names:
        lists = postings[name].combine_chunks().take(posting_idx)
        offsets = np.append(
            0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
        ).astype(np.int32)
        columns[name] = pa.ListArray.from_arrays(
            offsets[feature_offsets], lists.flatten()
        )
    return pa.table(columns)


def with_own_postings(
    queries: pa.Table, blocks: Iterator[pa.Table], kernel: Callable[..., pa.Table]
) -> pa.Table:
    """Filter the blocks to the postings of the queries' features and run the kernel on the resulting tile."""
    features = pc.unique(_flatten(queries["features"]))
    postings = []
    for block in blocks:
        postings.append(
            block.take(
                pc.index_in(
                    features, value_set=block["feature"].combine_chunks()
                ).drop_null()
            )
        )
    postings = pa.concat_tables(postings).combine_chunks()
    return kernel(queries, postings)


def to_postings(entries: pa.Table) -> pa.Table:
    """Group ``(feature, id, weight)`` rows into one posting list per feature."""
    postings = entries.group_by("feature", use_threads=False).aggregate(
        [("id", "list"), ("weight", "list")]
    )
    return postings.select(["feature", "id_list", "weight_list"]).rename_columns(
        ["feature", "ids", "weights"]
    )


def find_candidate_pairs(
    queries: pa.Table, blocks: Iterator[pa.Table], k: int
) -> pa.Table:
    """Find the pairs that could be in each query's top ``k``, using truncated postings.

    An entry contributes at most ``unseen`` to a target omitted from its posting. A pair's ``slack`` sums these bounds.
    """
    top_k = TopKAccumulator(k, np.zeros(len(queries)))
    omitted_bounds = _flatten(queries["unseen"]).to_numpy()
    candidates = []
    for postings in blocks:
        left, right, targets = _read_tile(queries, postings)
        top_k.meet(pa.chunked_array([targets]))
        for pairs in _sparse_matmul(left, right, len(targets), omitted_bounds):
            pairs = pairs.pick(
                (pairs.score > 0)
                & (
                    pairs.score + pairs.slack
                    >= top_k.floor[pairs.query] - SCORE_TOLERANCE
                )
            )
            pairs = _prune_by_bounds(pairs, k, pairs.score, pairs.score + pairs.slack)
            top_k.offer(pairs.query, pairs.target, pairs.score)
            pairs = pairs.pick(pairs.slack > _SLACK_EPSILON)
            candidates.append(
                pa.table(pairs._replace(target=targets.take(pairs.target))._asdict())
            )
        top_k.settle()
        if candidates:
            merged = pa.concat_tables(candidates).combine_chunks()
            upper_bound = merged["score"].to_numpy() + merged["slack"].to_numpy()
            candidates = [
                merged.filter(
                    upper_bound
                    >= top_k.floor[merged["query"].to_numpy()] - SCORE_TOLERANCE
                )
            ]
    top_pairs = top_k.table(pa.array(np.arange(len(queries)))).append_column(
        "slack", [np.zeros(len(top_k.query))]
    )
    all_pairs = pa.concat_tables(
        [top_pairs.rename_columns(list(_ScoredPairs._fields)), *candidates]
    )
    merged = all_pairs.group_by(["query", "target"], use_threads=False).aggregate(
        [("score", "max"), ("slack", "max")]
    )
    merged = merged.sort_by("query").select(
        ["query", "target", "score_max", "slack_max"]
    )
    return pa.table(
        [queries["id"].take(merged["query"]), *merged.columns[1:]],
        ["id", "other", "score", "slack"],
    )


def estimates(queries: pa.Table, blocks: Iterator[pa.Table], k: int) -> pa.Table:
    """Return each query's top ``k`` partial scores from the truncated postings used by ``find_candidate_pairs``.

    Additional rows with a null ``other`` hold the ``k`` highest upper bounds on the scores of the query's pairs.
    """
    top_lower, top_upper = (
        TopKAccumulator(k, np.zeros(len(queries))) for _ in range(2)
    )
    omitted_bounds = _flatten(queries["unseen"]).to_numpy()
    for postings in blocks:
        left, right, targets = _read_tile(queries, postings)
        for acc in (top_lower, top_upper):
            acc.meet(pa.chunked_array([targets]))
        for pairs in _sparse_matmul(left, right, len(targets), omitted_bounds):
            for acc, score in (
                (top_lower, pairs.score),
                (top_upper, pairs.score + pairs.slack),
            ):
                eligible = pairs._replace(score=score).pick(
                    (pairs.score > 0)
                    & (score > acc.floor[pairs.query] - SCORE_TOLERANCE)
                )
                acc.offer(
                    *_prune_by_bounds(eligible, k, eligible.score, eligible.score)[:3]
                )
    tables = top_lower.table(queries["id"]), top_upper.table(
        queries["id"]
    ).drop_columns("other")
    return pa.concat_tables(tables, promote_options="default")


def _to_sparse_rows(
    rows: np.ndarray, n_rows: int, columns: np.ndarray, weights: np.ndarray
) -> _SparseRows:
    """Convert COO entries to CSR. The entries must be sorted by row."""
    return _SparseRows(
        np.append(0, np.cumsum(np.bincount(rows, minlength=n_rows))), columns, weights
    )


def _expand_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span index and the absolute position of every element in the given spans."""
    span_idx = np.repeat(np.arange(len(starts)), lengths)
    return span_idx, np.arange(len(span_idx)) + np.repeat(
        starts + lengths - np.cumsum(lengths), lengths
    )


class _VectorLookup:
    """Matrix entries filtered to the given ids and features, sorted for binary search."""

    def __init__(self, entries: pa.Table, ids: pa.Array, features: pa.Array) -> None:
        self.width = len(features)
        column = _index_of(entries["feature"], features)
        entries = entries.filter(column < self.width)
        column = column[column < self.width]
        row = _index_of(entries["id"], ids)
        matched = np.flatnonzero(row < len(ids))
        matched = matched[np.argsort(row[matched] * self.width + column[matched])]
        self.rows = _to_sparse_rows(
            row[matched],
            len(ids),
            column[matched],
            entries["weight"].to_numpy()[matched],
        )
        self.keys, self.sizes = row[matched] * self.width + column[matched], np.diff(
            self.rows.starts
        )

    def dot(
        self, rows: np.ndarray, other: _VectorLookup, other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute row-wise dot products by looking up the entries of ``rows`` in the non-empty ``other_rows``."""
        pair, entry = self.rows.entries_of(rows)
        keys = other_rows[pair] * self.width + self.rows.columns[entry]
        other_entry = np.minimum(np.searchsorted(other.keys, keys), len(other.keys) - 1)
        terms = (
            self.rows.weights[entry]
            * other.rows.weights[other_entry]
            * (other.keys[other_entry] == keys)
        )
        return np.bincount(pair, terms, len(rows))


def compute_candidate_dot_products(
    rows: pa.Table, blocks: Iterator[pa.Table], kept: list[str], names: list[str]
) -> pa.Table:
    """Compute, for each ``matrix``, the dot products between a row's ``id`` and its candidates in ``others``.

    Rows with a candidate list are returned with their ``kept`` columns. The remaining rows hold the
    matrix entries of the query ids, and the blocks hold those of the candidates.
    """
    has_candidates = rows["others"].is_valid()
    requests = rows.filter(has_candidates)
    query_entries = rows.filter(pc.invert(has_candidates))
    candidate_lists = requests["others"].combine_chunks()
    ids = pc.unique(requests["id"])
    candidates = candidate_lists.flatten().dictionary_encode()
    lengths = candidate_lists.value_lengths().to_numpy()
    width = max(len(candidates.dictionary), 1)
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    pair_keys = (
        np.repeat(_index_of(requests["id"], ids) * width, lengths)
        + candidates.indices.to_numpy()
    )
    pairs, inverse = np.unique(pair_keys, return_inverse=True)
    (query, target), scores = np.divmod(pairs, width), np.zeros(
        (len(names), len(pairs))
    )
    matrices = [
        query_entries.filter(pc.equal(query_entries["matrix"], i))
        for i in range(len(names))
    ]
    features = [pc.unique(matrix["feature"]) for matrix in matrices]
    query_lookups = [
        _VectorLookup(matrix, ids, matrix_features)
        for matrix, matrix_features in zip(matrices, features)
    ]
    for block in blocks:
        for i, left in enumerate(query_lookups):
            right = _VectorLookup(
                block.filter(pc.equal(block["matrix"], i)),
                candidates.dictionary,
                features[i],
            )
            in_block = np.flatnonzero((right.sizes > 0)[target])
            size = left.sizes[query[in_block]]
            other_size = right.sizes[target[in_block]]
            for batch in _iter_batches(
                in_block[size <= other_size], size[size <= other_size], _BATCH_PRODUCTS
            ):
                scores[i, batch] = left.dot(query[batch], right, target[batch])
            for batch in _iter_batches(
                in_block[size > other_size],
                other_size[size > other_size],
                _BATCH_PRODUCTS,
            ):
                scores[i, batch] = right.dot(target[batch], left, query[batch])
    products = [pa.ListArray.from_arrays(offsets, values[inverse]) for values in scores]
    return pa.table([*requests.select(kept).columns, *products], [*kept, *names])


def lookup_candidate_values(
    rows: pa.Table, blocks: Iterator[pa.Table], name: str
) -> pa.Table:
    """Replace ``others`` with a list column ``name`` holding each candidate's ``value``, looked up by ``id`` in the blocks."""
    candidate_lists = rows["others"].combine_chunks()
    candidates = candidate_lists.flatten().dictionary_encode()
    values = pa.nulls(len(candidates.dictionary), pa.float64())
    for block in blocks:
        positions = pc.index_in(
            candidates.dictionary, value_set=block["id"].combine_chunks()
        )
        values = pc.coalesce(values, block["value"].combine_chunks().take(positions))
    offsets = np.append(
        0, np.cumsum(candidate_lists.value_lengths().to_numpy())
    ).astype(np.int32)
    value_lists = pa.ListArray.from_arrays(offsets, values.take(candidates.indices))
    return rows.drop_columns("others").append_column(name, value_lists)


class _UnitVectorEntries(NamedTuple):
    """Entries of unit vectors, with the suffix norm including (``tail``) and excluding (``rest``) each entry."""

    owner: np.ndarray
    feature: np.ndarray
    weight: np.ndarray
    tail: np.ndarray
    rest: np.ndarray

    def pick(self, positions: np.ndarray) -> _UnitVectorEntries:
        return _UnitVectorEntries(*(field[positions] for field in self))


def _entries(vectors: pa.Table, rare: bool) -> _SparseRows:
    """Return the vectors' rare or common entries as a CSR matrix with feature numbers as column indices."""
    n_rare = vectors["n_rare"].to_numpy()
    n_common = pc.list_value_length(vectors["features"]).to_numpy() - n_rare
    mask = np.repeat(
        np.tile([rare, not rare], len(vectors)),
        np.column_stack([n_rare, n_common]).ravel(),
    )
    features, weights = (
        _flatten(vectors[name]).to_numpy()[mask] for name in ("features", "weights")
    )
    return _SparseRows(
        np.append(0, np.cumsum(n_rare if rare else n_common)), features, weights
    )


def _suffix_norms(
    vectors: _SparseRows, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive (``tail``) and exclusive (``rest``) suffix norms at the given positions."""
    # Rounding up to fixed-point integers keeps the norms valid upper bounds, however long the cumulative sum.
    sums = np.append(
        0, np.cumsum(np.ceil(vectors.weights**2 * 2.0**40).astype(np.int64))
    )
    end_sums = np.repeat(sums[vectors.starts[1:]], np.diff(vectors.starts))[positions]
    return (
        np.sqrt(end_sums - sums[positions]) / 2**20,
        np.sqrt(end_sums - sums[1:][positions]) / 2**20,
    )


class _Postings:
    """An inverted index of target entries. Pass ``order``, a sort by feature, to control the order within postings."""

    def __init__(self, targets: _SparseRows, order: np.ndarray | None = None) -> None:
        order = np.argsort(targets.columns) if order is None else order
        # Append a sentinel greater than any real feature so that binary searches stay in bounds.
        self.features = np.append(targets.columns[order], np.iinfo(np.int64).max)
        starts = np.flatnonzero(
            np.append(True, self.features[1:] != self.features[:-1])
        )
        self.features = self.features[starts]
        self.width = len(starts) - 1
        self.rows = _SparseRows(starts, targets.owners()[order], targets.weights[order])

    def shared(self, queries: _SparseRows) -> tuple[_SparseRows, np.ndarray]:
        """Return the query-by-posting matrix and the positions of the query entries that match a posting."""
        column = np.searchsorted(self.features, queries.columns)
        matched = np.flatnonzero(self.features[column] == queries.columns)
        return (
            _SparseRows(
                np.searchsorted(matched, queries.starts),
                column[matched],
                queries.weights[matched],
            ),
            matched,
        )


class _CommonPostings(_Postings):
    """An inverted index of a block's common features, with each posting sorted by descending suffix norm."""

    def __init__(self, block: pa.Table) -> None:
        self.targets = _entries(block, rare=False)
        order = np.lexsort(
            (
                -_suffix_norms(self.targets, np.arange(len(self.targets.columns)))[0],
                self.targets.columns,
            )
        )
        norms = _suffix_norms(self.targets, order)
        super().__init__(self.targets, order)
        self.members = _UnitVectorEntries(
            self.rows.columns, self.rows.owners(), self.rows.weights, *norms
        )
        self.targets.columns[order] = self.members.feature
        self.keys = 4 * self.members.feature - self.members.tail

    @cached_property
    def dense(self) -> tuple[np.ndarray, np.ndarray]:
        """A mask of the postings that use dense multiplication, and their dense matrix."""
        n_targets = len(self.targets.starts) - 1
        degree = np.diff(self.rows.starts)
        is_dense = degree > _DENSITY_THRESHOLD * n_targets
        is_dense[np.argsort(-degree)[_BATCH_SLOTS // n_targets :]] = False
        matrix = np.zeros((is_dense.sum(), n_targets))
        for row, start, end in zip(
            matrix, self.rows.starts[:-1][is_dense], self.rows.starts[1:][is_dense]
        ):
            row[self.rows.columns[start:end]] = self.rows.weights[start:end]
        return is_dense, matrix


class _Overlap:
    """Query entries restricted to the common features of a target block."""

    def __init__(self, queries: pa.Table, index: _CommonPostings) -> None:
        self.queries, matched = index.shared(entries := _entries(queries, rare=False))
        self.asking = _UnitVectorEntries(
            self.queries.owners(),
            self.queries.columns,
            self.queries.weights,
            *_suffix_norms(entries, matched),
        )
        self.index = index
        self.width = index.width
        self.keys = index.keys
        self.members = index.members
        self.targets = index.targets
        self.postings = index.rows
        self.batch_rows = max(
            1, min(len(queries), _BATCH_SLOTS // max(_SLOTS_PER_WEIGHT * self.width, 1))
        )
        self.slots = np.zeros(self.batch_rows * self.width)

    def reach(self, min_cosine: np.ndarray) -> np.ndarray:
        """For each query entry, count the posting entries whose suffix norm is large enough to reach ``min_cosine``."""
        min_norm = (
            min_cosine[self.asking.owner] / np.maximum(self.asking.tail, 1e-300) - 1e-8
        )
        scan_depth = np.zeros(len(min_norm), int)
        feasible = np.flatnonzero(min_norm < 1.001)
        column = self.asking.feature[feasible]
        min_norm = min_norm[feasible].clip(-1)
        scan_depth[feasible] = (
            np.searchsorted(self.keys, 4 * column - min_norm, "right")
            - self.postings.starts[column]
        )
        return scan_depth

    def dot(self, pairs: _ScoredPairs) -> np.ndarray:
        """Compute the dot products of the pairs, which may span at most ``batch_rows`` queries."""
        is_first = np.diff(pairs.query, prepend=-1) > 0
        offset = (np.cumsum(is_first) - 1) * self.width
        row_idx, entry = self.queries.entries_of(pairs.query[is_first])
        self.slots[filled := row_idx * self.width + self.queries.columns[entry]] = (
            self.queries.weights[entry]
        )
        sums = np.zeros(len(offset))
        sizes = (
            self.targets.starts[pairs.target + 1] - self.targets.starts[pairs.target]
        )
        for batch in _iter_batches(np.arange(len(sums)), sizes, len(sums)):
            pair, entry = self.targets.entries_of(pairs.target[batch])
            products = (
                self.slots[offset[batch][pair] + self.targets.columns[entry]]
                * self.targets.weights[entry]
            )
            sums[batch] = np.bincount(pair, products, len(batch))
        self.slots[filled] = 0
        return sums

    def probe(
        self, start: int, counts: np.ndarray, min_cosine: np.ndarray
    ) -> Iterator[_ScoredPairs]:
        """Scan ``counts`` posting entries per query entry from offset ``start``; yield pairs that may reach ``min_cosine``."""
        query_entries = self.asking
        target_entries = self.members
        costs = self.queries.totals(counts)
        for batch in _iter_batches(
            np.flatnonzero(costs), costs[costs > 0], self.batch_rows
        ):
            entry = self.queries.entries_of(batch)[1]
            span_idx, target_entry = _expand_spans(
                self.postings.starts[query_entries.feature[entry]] + start,
                counts[entry],
            )
            query = query_entries.owner[entry := entry[span_idx]]
            bound = (
                query_entries.weight[entry] * target_entries.weight[target_entry]
                + query_entries.rest[entry] * target_entries.rest[target_entry]
            )
            # A pair appears once per shared feature, so deduplicate before computing dot products.
            keys = np.sort(
                (query * len(self.targets.starts) + target_entries.owner[target_entry])[
                    bound >= min_cosine[query]
                ]
            )
            keys = keys[np.diff(keys, prepend=-1) > 0]
            pairs = _ScoredPairs(
                *np.divmod(keys, len(self.targets.starts)), *np.zeros((2, len(keys)))
            )
            yield pairs._replace(score=self.dot(pairs))

    def products(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the given queries, each with its full query-by-target matrix of dot products."""
        n_targets = len(self.targets.starts) - 1
        degree = np.diff(self.postings.starts)
        is_dense, right = self.index.dense
        for batch in _iter_batches(
            queries, np.zeros(len(queries)), _BATCH_SLOTS // (4 * n_targets)
        ):
            scores = np.ascontiguousarray(self.queries.dense(batch, is_dense)) @ right
            row, entry = self.queries.entries_of(batch)
            column = self.queries.columns[entry]
            lengths = degree[column] * ~is_dense[column]
            for chunk in _iter_batches(np.arange(len(entry)), lengths, len(entry)):
                span_idx, target_entry = _expand_spans(
                    self.postings.starts[column[chunk]], lengths[chunk]
                )
                terms = (
                    self.queries.weights[entry[chunk]][span_idx]
                    * self.members.weight[target_entry]
                )
                np.add.at(
                    scores.reshape(-1),
                    (row[chunk] * n_targets)[span_idx]
                    + self.members.owner[target_entry],
                    terms,
                )
            yield batch, scores


class _NeighborAccumulator:
    """Accumulates each query's top-k neighbors across target blocks, excluding self-matches."""

    def __init__(self, queries: pa.Table, floor: np.ndarray, jaccard: bool) -> None:
        self.queries = queries
        self.size = queries["size"].to_numpy()
        self.k = queries["k"].to_numpy()
        self.best = TopKAccumulator(self.k, floor)
        self.jaccard = jaccard
        self.outsider = np.zeros(len(queries))

    def meet(self, targets: pa.Table) -> None:
        self.best.meet(targets["id"])
        query = _index_of(targets["id"], self.queries["id"].combine_chunks())
        self.itself, self.target_size = (
            np.full(len(self.queries) + 1, len(targets)),
            targets["size"].to_numpy(),
        )
        self.itself[query] = np.arange(len(targets))

    def leave(self) -> None:
        """Release the current block, retaining only the ids that entered a top-k list."""
        self.best.meet(pa.chunked_array([], self.best.ids.type))
        del self.itself, self.target_size

    def needed(self) -> np.ndarray:
        """Return the minimum cosine for each query's score threshold. Jaccard index j implies cosine >= 2j / (1 + j)."""
        self.best.settle()
        threshold = self.best.floor
        return (
            2 * threshold / (1 + threshold) if self.jaccard else threshold
        ) - 2 * SCORE_TOLERANCE

    def similarity(
        self, query: np.ndarray, target: np.ndarray, cosine: np.ndarray
    ) -> np.ndarray:
        return (
            _jaccard(cosine, self.size[query], self.target_size[target])
            if self.jaccard
            else cosine
        )

    def hopeful(
        self, pairs: _ScoredPairs, slack: np.ndarray | float = 0.0
    ) -> _ScoredPairs:
        """Return the pairs that could enter the top k if their cosine increased by ``slack``."""
        upper_bound = self.similarity(pairs.query, pairs.target, pairs.score + slack)
        is_candidate = (
            upper_bound > self.best.floor[pairs.query] - SCORE_TOLERANCE
        ) & (pairs.target != self.itself[pairs.query])
        return pairs._replace(slack=upper_bound).pick(is_candidate)

    def shortlist(
        self, pairs: _ScoredPairs, slack: np.ndarray | float = 0.0
    ) -> _ScoredPairs:
        """Filter with ``hopeful``, then prune the pairs against each other's bounds. The pairs must be distinct."""
        pairs = self.hopeful(pairs, slack)
        lower_bound = self.similarity(pairs.query, pairs.target, pairs.score)
        return _prune_by_bounds(
            pairs, int(self.k[pairs.query].max(initial=1)), lower_bound, pairs.slack
        )

    def offer(self, pairs: _ScoredPairs) -> None:
        self.best.offer(
            pairs.query,
            pairs.target,
            self.similarity(pairs.query, pairs.target, pairs.score),
        )


def _iter_query_chunks(queries: pa.Table) -> Iterator[pa.Table]:
    costs = queries["size"].to_numpy() + queries["k"].to_numpy()
    for rows in _iter_batches(np.arange(len(queries)), costs, len(queries), _PART_LOAD):
        yield queries.slice(rows[0], len(rows))


def _score_likely_candidates(
    acc: _NeighborAccumulator,
    targets: pa.Table,
    rare: _Postings,
    index: _CommonPostings,
    n_leaders: int,
) -> None:
    acc.meet(targets)
    common, (queries, _) = _Overlap(acc.queries, index), rare.shared(
        _entries(acc.queries, rare=True)
    )
    query_norms, target_norms = (
        np.sqrt(rows.totals(rows.weights**2))
        for rows in (common.queries, common.targets)
    )
    for pairs in _sparse_matmul(
        queries, rare.rows, max(len(targets), _SLOTS_PER_WEIGHT * common.width)
    ):
        if common.width:
            pairs = acc.shortlist(
                pairs, query_norms[pairs.query] * target_norms[pairs.target]
            )
            pairs = pairs._replace(score=pairs.score + common.dot(pairs))
        acc.offer(acc.shortlist(pairs))
    min_cosine = acc.needed()
    scan_depth = common.reach(min_cosine)
    for pairs in common.probe(0, np.minimum(scan_depth, n_leaders), min_cosine):
        acc.offer(acc.hopeful(pairs))
    truncated = common.asking.pick(np.flatnonzero(scan_depth > n_leaders))
    next_suffix_norm = common.members.tail[
        common.postings.starts[truncated.feature] + n_leaders
    ]
    np.maximum.at(acc.outsider, truncated.owner, truncated.tail * next_suffix_norm)
    acc.leave()


def likely_neighbors(
    queries: pa.Table, blocks: Iterator[pa.Table], jaccard: bool, n_leaders: int
) -> pa.Table:
    """Return each query's top ``k`` neighbors among the likely candidates; ``k`` is set per query.

    Candidates share a rare feature or are among the first ``n_leaders`` of a common feature's posting in their block.
    If an unscanned target could still enter the top ``k``, an extra row with a null ``other`` holds the score threshold.
    """
    accumulators = [
        _NeighborAccumulator(chunk, np.zeros(len(chunk)), jaccard)
        for chunk in _iter_query_chunks(queries)
    ]
    results = []
    for targets in blocks:
        rare = _Postings(_entries(targets, rare=True))
        common = _CommonPostings(targets)
        for acc in accumulators:
            _score_likely_candidates(acc, targets, rare, common, n_leaders)
        # Free this block and its postings before the next block is read.
        del targets, rare, common
    while accumulators:
        acc = accumulators.pop()
        is_unresolved = (acc.outsider > 0) & (acc.outsider >= acc.needed())
        thresholds = pa.table(
            {"id": acc.queries["id"], "score": acc.best.floor}
        ).filter(is_unresolved)
        results += [acc.best.table(acc.queries["id"]), thresholds]
    return pa.concat_tables(results, promote_options="default")


def _score_common_feature_candidates(
    acc: _NeighborAccumulator, targets: pa.Table, index: _CommonPostings, n_leaders: int
) -> None:
    acc.meet(targets)
    common = _Overlap(acc.queries, index)
    n_queries = len(acc.queries)
    pair_cost = 4 + 2 * len(common.keys) / len(targets)
    use_brute_force = np.zeros(n_queries, bool)
    start, end = 0, n_leaders
    while (
        remaining := np.maximum(common.reach(min_cosine := acc.needed()) - start, 0)
    ).any():
        if start or pair_cost * end * len(remaining) > n_queries * len(targets):
            use_brute_force |= common.queries.totals(remaining) * pair_cost > len(
                targets
            )
        counts = (
            np.minimum(remaining, end - start) * ~use_brute_force[common.asking.owner]
        )
        for pairs in common.probe(start, counts, min_cosine):
            acc.offer(acc.hopeful(pairs))
        if counts.max() < end - start:
            break
        start, end = end, 16 * end
    for batch, cosines in (
        common.products(np.flatnonzero(use_brute_force))
        if use_brute_force.any()
        else ()
    ):
        candidates = np.flatnonzero((cosines >= min_cosine[batch, None]).any(axis=0))
        scores = acc.similarity(batch, candidates[:, None], cosines.T[candidates])
        scores[candidates[:, None] == acc.itself[batch]] = -np.inf
        query, candidate = select_top_k_targets(
            scores,
            np.maximum(acc.best.floor[batch] - SCORE_TOLERANCE, 0),
            acc.k[batch].max(),
        )
        acc.best.offer(batch[query], candidates[candidate], scores[candidate, query])
    acc.leave()


def common_neighbors(
    queries: pa.Table, blocks: Iterator[pa.Table], jaccard: bool, n_leaders: int
) -> pa.Table:
    """Return each query's top ``k`` neighbors that reach its ``floor`` threshold on common features alone.

    Postings are scanned to increasing depth as the thresholds rise. A query whose bounds prune too little
    falls back to brute-force multiplication with the whole block. Blocks are sorted by ``id``, which breaks ties.
    """
    accumulators = [
        _NeighborAccumulator(chunk, chunk["floor"].to_numpy(), jaccard)
        for chunk in _iter_query_chunks(queries)
    ]
    results = []
    for targets in blocks:
        common = _CommonPostings(targets)
        for acc in accumulators:
            _score_common_feature_candidates(acc, targets, common, n_leaders)
        del targets, common
    while accumulators:
        acc = accumulators.pop()
        results.append(acc.best.table(acc.queries["id"]))
    return pa.concat_tables(results)
