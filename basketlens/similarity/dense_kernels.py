"""Per-task kernels for tiles and batches of dense vectors, passed as Arrow ``(id, vector)`` rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scores that are equal to 9 decimal places are ties. The tolerances keep bounds from pruning such ties.
TIE_SCALE = 1e9
SCORE_TOLERANCE = 2e-9
_ANGLE_TOLERANCE = 1e-6

QUERY_BATCH_SIZE = 200
_TARGET_BATCH_SIZE = 2048
_INITIAL_BAND_SIZE = 512
_GROUP_WIDTH = 32
_KMEANS_ITERATIONS = 8


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted column indices of each row's top ``k`` scores, breaking ties by lowest index."""
    keys = np.rint(np.maximum(scores, -1e290) * TIE_SCALE)
    rows = np.arange(len(scores))
    indices = np.empty((len(scores), min(k, scores.shape[1])), np.intp)
    for rank in range(indices.shape[1]):
        indices[:, rank] = keys.argmax(axis=1)
        keys[rows, indices[:, rank]] = -np.inf
    return np.sort(indices, axis=1)


def select_top_k_targets(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and target indices of each query's top ``k`` scores above its threshold.

    ``scores`` is targets by queries. One pass finds each target group's maximum; the top ``k`` lie in the top ``k`` groups.
    """
    n_targets, n_queries = scores.shape
    n_grouped = n_targets - n_targets % _GROUP_WIDTH
    remainder_max = scores[n_grouped:].max(axis=0, initial=-np.inf)
    group_max = np.vstack(
        [
            scores[:n_grouped].reshape(-1, _GROUP_WIDTH, n_queries).max(axis=1),
            remainder_max,
        ]
    )
    query = np.flatnonzero(group_max.max(axis=0) > thresholds)

    groups = _top_k_indices(group_max.T[query], k)
    target = np.repeat(groups * _GROUP_WIDTH, _GROUP_WIDTH, axis=1) + np.tile(
        np.arange(_GROUP_WIDTH), groups.shape[1]
    )
    candidate_scores = np.where(
        target < n_targets,
        scores[np.minimum(target, n_targets - 1), query[:, None]],
        -np.inf,
    )
    top_k = _top_k_indices(candidate_scores, k)
    row, col = np.nonzero(
        np.take_along_axis(candidate_scores, top_k, 1) > thresholds[query, None]
    )
    return query[row], target[row, top_k[row, col]]


class TopKAccumulator:
    """Track each query's running top ``k`` targets and the score threshold (``floor``) for new candidates."""

    def __init__(self, k: int | np.ndarray, floor: np.ndarray) -> None:
        self.k = np.broadcast_to(k, floor.shape)
        self.floor = floor.copy()
        self.ids = None
        self.query = np.empty(0, int)
        self.target = np.empty(0, int)
        self.score = np.empty(0)
        self.offers, self.n_offered = [], 0

    def meet(self, ids: pa.ChunkedArray) -> None:
        """Start a new target block, reindexing the new and retained targets by id so that ties break in id order."""
        self.settle()
        ids, (retained, target) = ids.combine_chunks(), np.unique(
            self.target, return_inverse=True
        )
        all_ids = (
            pa.concat_arrays([self.ids.take(retained), ids]) if len(retained) else ids
        )
        order = pc.sort_indices(all_ids).to_numpy()
        new_index = np.argsort(order)
        self.ids, self.target, self.number = (
            all_ids.take(order),
            new_index[target],
            new_index[len(retained) :],
        )

    def offer(self, query: np.ndarray, target: np.ndarray, score: np.ndarray) -> None:
        """Buffer candidate pairs from the current block. Duplicate pairs keep their highest score."""
        accepted = np.flatnonzero(score > self.floor[query] - SCORE_TOLERANCE)
        self.offers.append(
            (query[accepted], self.number[target[accepted]], score[accepted])
        )
        self.n_offered += len(accepted)
        if self.n_offered > 1 << 18:
            self.settle()

    def settle(self) -> None:
        """Merge the buffered candidates into the top-k results and raise the thresholds."""
        if not self.offers:
            return
        buffered = list(map(np.concatenate, zip(*self.offers)))
        has_updates = np.zeros(len(self.floor), bool)
        has_updates[buffered[0]] = True
        current = (self.query, self.target, self.score)
        is_stale = has_updates[self.query]
        query, target, score = (
            np.append(old[is_stale], new) for old, new in zip(current, buffered)
        )
        order = np.argsort(pair_key := query * len(self.ids) + target)
        starts = np.flatnonzero(np.diff(pair_key[order], prepend=-1))
        query, target, score = (
            query[order[starts]],
            target[order[starts]],
            np.maximum.reduceat(score[order], starts),
        )
        order = np.lexsort((-np.rint(score * TIE_SCALE), query))
        slots_left = (
            self.k[query] - 1 - (np.arange(len(query)) - np.searchsorted(query, query))
        )
        np.maximum.at(self.floor, query[slots_left == 0], score[order[slots_left == 0]])
        merged = (
            np.append(old[~is_stale], new[order[slots_left >= 0]])
            for old, new in zip(current, (query, target, score))
        )
        (self.query, self.target, self.score), self.offers, self.n_offered = (
            merged,
            [],
            0,
        )

    def table(self, ids: pa.ChunkedArray) -> pa.Table:
        """Return the top-k results as ``(id, other, score)``, given the query ids."""
        self.settle()
        return pa.table(
            {
                "id": ids.take(self.query),
                "other": self.ids.take(self.target),
                "score": self.score,
            }
        )


def top_k_dot_products(requests: pa.Table, targets: pa.Table, k: int) -> pa.Table:
    """Return ``(id, other, score)`` for each query's top ``k`` dot products that meet its ``floor`` threshold.

    Each request row holds a query's ``vector``, a target id to exclude for that query (``barred``), or both.
    """
    queries = requests.filter(requests["vector"].is_valid())
    targets = targets.sort_by("id")
    if not len(queries) or not len(targets):
        return pa.table(
            {"id": queries["id"][:0], "other": targets["id"][:0], "score": np.empty(0)}
        )
    query_matrix = to_matrix(queries["vector"])
    target_matrix = to_matrix(targets["vector"])
    thresholds = queries["floor"].to_numpy() - SCORE_TOLERANCE
    exclusions = pa.table(
        {
            "query": pc.index_in(requests["id"], queries["id"]),
            "target": pc.index_in(requests["barred"], targets["id"]),
        }
    )
    excluded_query, excluded_target = (
        column.to_numpy() for column in exclusions.drop_null().sort_by("query").columns
    )

    results = []
    for start in range(0, len(query_matrix), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        scores = target_matrix @ query_matrix[batch].T
        in_batch = slice(*np.searchsorted(excluded_query, [batch.start, batch.stop]))
        scores[excluded_target[in_batch], excluded_query[in_batch] - start] = -np.inf
        query, target = select_top_k_targets(scores, thresholds[batch], k)
        results.append((query + start, target, scores[target, query]))
    query, target, score = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "id": queries["id"].take(query),
            "other": targets["id"].take(target),
            "score": score,
        }
    )


def top_k_dot_products_in_leaves(
    queries: pa.Table, targets: pa.Table, k: int
) -> pa.Table:
    """Return each query's top ``k`` non-excluded targets among those whose ``leaf`` is in its ``leaves``."""
    leaf_lists = queries["leaves"].combine_chunks()
    query_rows = leaf_lists.value_parent_indices().to_numpy()
    probed_leaves = leaf_lists.flatten().to_numpy()
    queries, target_leaves = (
        queries.drop_columns("leaves").combine_chunks(),
        targets["leaf"].to_numpy(),
    )
    leaf_results = (
        top_k_dot_products(
            queries.take(query_rows[probed_leaves == leaf]),
            targets.filter(target_leaves == leaf),
            k,
        )
        for leaf in set(target_leaves)
    )
    candidates = pa.concat_tables(
        [top_k_dot_products(queries[:0], targets, k), *leaf_results]
    ).sort_by("other")
    query = pc.index_in(candidates["id"], queries["id"]).to_numpy()
    order = np.lexsort((-np.rint(candidates["score"].to_numpy() * TIE_SCALE), query))
    return candidates.take(
        order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
    )


def normalize_vectors(vectors: pa.Array, min_norm: float) -> pa.ListArray:
    """L2-normalize the vectors, zeroing those whose norm is below ``min_norm``."""
    matrix = to_matrix(vectors)
    return to_list_array(
        normalize_rows(matrix)
        * (np.linalg.norm(matrix, axis=1, keepdims=True) >= min_norm)
    )


def split_node(sample: pa.Table, fan_out: int) -> pa.Table:
    """Return the distinct centroids of a node's ``children``, using spherical k-means seeded in ``draw`` order."""
    points = normalize_rows(
        to_matrix(
            sample.sort_by([("draw", "ascending"), ("id", "ascending")])["vector"]
        )
    )
    points[~points.any(axis=1), 0] = 1.0
    centroids = points[: sample["children"][0].as_py()]
    cell = sample["cell"][0].as_py()
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * 1e-3
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = normalize_rows(sums)
    centroids = np.unique(centroids, axis=0)
    ids = cell * fan_out + np.arange(len(centroids))
    return pa.table(
        {"cell": np.full(len(ids), cell), "id": ids, "vector": to_list_array(centroids)}
    )


def _centroid_similarities(vectors: pa.Table, centroids: np.ndarray) -> np.ndarray:
    return (
        to_matrix(vectors["vector"]).reshape(-1, centroids.shape[1]) @ centroids.T
    ).clip(-1, 1)


def _route_to_children(
    vectors: pa.Table,
    nodes: pa.Table,
    rows: np.ndarray,
    children: np.ndarray,
    similarities: np.ndarray,
) -> pa.Table:
    routed = vectors.take(rows).append_column("parent", nodes["cell"].take(children))
    routed = routed.append_column("cell", nodes["id"].take(children))
    return routed.append_column("closeness", [similarities[rows, children]])


def find_nearest_children(
    vectors: pa.Table, nodes: pa.Table, columns: list[str], n: int = 1
) -> pa.Table:
    """Pair the ``columns`` of each unit vector with its ``n`` nearest nodes by centroid cosine similarity."""
    nodes = nodes.sort_by("id")
    similarities = _centroid_similarities(vectors, to_matrix(nodes["vector"]))
    nearest = (
        similarities.argmax(axis=1)[:, None]
        if n == 1
        else np.argsort(-similarities, axis=1, kind="stable")[:, :n]
    )
    return _route_to_children(
        vectors.select(columns),
        nodes,
        np.arange(len(nearest)).repeat(nearest.shape[1]),
        nearest.ravel(),
        similarities,
    )


def _may_reach_threshold(
    similarities: np.ndarray,
    thresholds: np.ndarray,
    nodes: pa.Table,
    selected: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Return a mask of the selected sibling nodes that may contain a target meeting each query's cosine threshold.

    A node's targets lie within its radius of its centroid, and on its side of the hyperplane separating it
    from the sibling nearest the query. Each constraint gives a lower bound on the query-to-target angle.
    """
    centroids = to_matrix(nodes["vector"])
    node_similarities = similarities[:, selected]
    radius = nodes["radius"].to_numpy()[selected]
    centroid_distance = (
        np.sqrt(np.maximum(2 - 2 * centroids @ centroids[selected].T, 0))[
            similarities.argmax(axis=1)
        ]
        + _ANGLE_TOLERANCE
    )
    angle_to_plane = np.arcsin(
        (
            (similarities.max(axis=1, keepdims=True) - node_similarities)
            / centroid_distance
        ).clip(0, 1)
    )
    min_angle = np.maximum(
        np.maximum(np.arccos(node_similarities) - radius, angle_to_plane)
        - _ANGLE_TOLERANCE,
        0,
    )
    # Clamp the bound at 0: any node may contain a zero vector, which has cosine 0 with every query.
    return np.maximum(np.cos(min_angle), 0) >= thresholds[:, None] - SCORE_TOLERANCE


def find_candidate_children(
    queries: pa.Table, nodes: pa.Table, columns: list[str]
) -> pa.Table:
    """Pair the ``columns`` of each unit query with every node that may contain a target meeting its cosine ``floor``."""
    similarities = _centroid_similarities(queries, to_matrix(nodes["vector"]))
    is_candidate = _may_reach_threshold(
        similarities, queries["floor"].to_numpy(), nodes
    )
    return _route_to_children(
        queries.select(columns), nodes, *np.nonzero(is_candidate), similarities
    )


class _TopKSearch:
    """Incremental top-k search over successive target blocks. Takes the same requests as ``top_k_dot_products``."""

    def __init__(self, requests: pa.Table, k: int) -> None:
        self.queries = requests.filter(requests["vector"].is_valid())
        self.k = k
        self.left, self.best = to_matrix(self.queries["vector"]), TopKAccumulator(
            k, self.queries["floor"].to_numpy()
        )
        self.length, self.rough = np.linalg.norm(self.left, axis=1), normalize_rows(
            self.left
        ).astype(np.float32)
        self.bars = pa.table(
            {
                "query": pc.index_in(requests["id"], self.queries["id"]),
                "id": requests["barred"],
            }
        )

    def meet(self, targets: pa.Table) -> None:
        self.best.meet(targets["id"])
        exclusions = self.bars.append_column(
            "target", pc.index_in(self.bars["id"], targets["id"])
        ).drop_null()
        self.right, self.barred = to_matrix(targets["vector"]), (
            exclusions["query"].to_numpy(),
            exclusions["target"].to_numpy(),
        )

    def _screened(
        self, query_indices: np.ndarray, target_matrix: np.ndarray
    ) -> np.ndarray:
        """Prefilter to the queries whose threshold a target may meet, using float32 with a rounding error margin."""
        scale = np.linalg.norm(target_matrix, axis=1).max() or 1.0
        targets_f32 = (target_matrix / scale).astype(np.float32)
        error_bound = (target_matrix.shape[1] + 4) * 2.0**-23
        batches = np.array_split(
            query_indices, len(query_indices) // QUERY_BATCH_SIZE + 1
        )
        max_scores = np.concatenate(
            [(targets_f32 @ self.rough[batch].T).max(axis=0) for batch in batches]
        ).astype(float)
        return query_indices[
            (max_scores + error_bound) * scale * self.length[query_indices]
            >= self.best.floor[query_indices] - SCORE_TOLERANCE
        ]

    def compare(self, query_indices: np.ndarray, target_indices: np.ndarray) -> None:
        """Score the given queries against the given targets and accumulate the top k. Both index arrays must be sorted."""
        if not len(query_indices):
            return
        for target_start in range(0, len(target_indices), _TARGET_BATCH_SIZE):
            target_matrix = self.right[
                target_batch := target_indices[
                    target_start : target_start + _TARGET_BATCH_SIZE
                ]
            ]
            active_queries = self._screened(query_indices, target_matrix)
            in_target_batch = np.isin(self.barred[1], target_batch)
            excluded_query = self.barred[0][in_target_batch]
            excluded_target = np.searchsorted(
                target_batch, self.barred[1][in_target_batch]
            )
            for query_start in range(0, len(active_queries), QUERY_BATCH_SIZE):
                query_batch = active_queries[
                    query_start : query_start + QUERY_BATCH_SIZE
                ]
                scores = target_matrix @ self.left[query_batch].T
                in_query_batch = np.isin(excluded_query, query_batch)
                scores[
                    excluded_target[in_query_batch],
                    np.searchsorted(query_batch, excluded_query[in_query_batch]),
                ] = -np.inf
                query, target = select_top_k_targets(
                    scores, self.best.floor[query_batch] - SCORE_TOLERANCE, self.k
                )
                self.best.offer(
                    query_batch[query], target_batch[target], scores[target, query]
                )


def top_k_in_blocks(requests: pa.Table, blocks: Iterator[pa.Table], k: int) -> pa.Table:
    """Compute ``top_k_dot_products`` across multiple target blocks."""
    search = _TopKSearch(requests, k)
    for block in blocks:
        search.meet(block.sort_by("id"))
        search.compare(np.arange(len(search.queries)), np.arange(len(block)))
    return search.best.table(search.queries["id"])


def top_k_with_norm_pruning(
    requests: pa.Table, blocks: Iterator[pa.Table], k: int
) -> pa.Table:
    """Compute ``top_k_in_blocks`` in bands of decreasing norm (as in Teflioudi, Gemulla and Mykytiuk, 2015).

    Each band of a block holds twice as many targets as the previous one. A query stops at the first
    band whose largest norm is too small to meet its threshold.
    """
    search = _TopKSearch(requests, k)
    for block in blocks:
        search.meet(block.sort_by("id"))
        norms = np.linalg.norm(search.right, axis=1) * (1 + SCORE_TOLERANCE)
        order, start = np.argsort(-norms), 0
        while len(band := order[start : 2 * start + _INITIAL_BAND_SIZE]):
            search.best.settle()
            is_active = (
                search.length * norms[band[0]] >= search.best.floor - SCORE_TOLERANCE
            )
            search.compare(np.flatnonzero(is_active), np.sort(band))
            start += len(band)
    return search.best.table(search.queries["id"])


def top_k_in_candidate_leaves(
    queries: pa.Table, blocks: Iterator[pa.Table], k: int
) -> pa.Table:
    """Compute ``top_k_in_blocks`` over a tree, skipping each query's ``home`` leaf and leaves that cannot meet its threshold."""
    search = _TopKSearch(queries, k)
    home_leaf = queries["home"].to_numpy()
    for block in blocks:
        is_leaf = block["radius"].is_valid()
        leaves = block.filter(is_leaf)
        targets = block.filter(pc.invert(is_leaf)).sort_by("id")
        search.meet(targets)
        target_cells = targets["cell"].to_numpy()
        for parent in pc.unique(targets["parent"]):
            siblings = leaves.filter(pc.equal(leaves["parent"], parent))
            selected = np.flatnonzero(
                np.isin(sibling_cells := siblings["cell"].to_numpy(), target_cells)
            )
            similarities = _centroid_similarities(
                queries, to_matrix(siblings["vector"])
            )
            for cell, query_mask in zip(
                sibling_cells[selected],
                _may_reach_threshold(
                    similarities, search.best.floor, siblings, selected
                ).T,
            ):
                search.compare(
                    np.flatnonzero(query_mask & (home_leaf != cell)),
                    np.flatnonzero(target_cells == cell),
                )
    return search.best.table(queries["id"])


def compute_probe_thresholds(
    queries: pa.Table, blocks: Iterator[pa.Table], n: int
) -> pa.Table:
    """Return ``(id, reach)``, where ``reach`` is each unit query's cosine with its ``n``-th nearest centroid in the blocks."""
    top_similarities = np.full((len(queries), n), -np.inf)
    for block in blocks:
        centroids = to_matrix(block["vector"])
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            top_similarities[batch] = np.partition(
                np.hstack(
                    [
                        top_similarities[batch],
                        _centroid_similarities(queries[batch], centroids),
                    ]
                ),
                -n,
            )[:, -n:]
    return pa.table({"id": queries["id"], "reach": top_similarities.min(axis=1)})


def top_k_in_probed_leaves(
    queries: pa.Table, blocks: Iterator[pa.Table], k: int
) -> pa.Table:
    """Compute ``top_k_in_blocks`` over a tree, probing only leaves whose centroid similarity meets the query's ``reach``."""
    search = _TopKSearch(queries, k)
    probe_thresholds = queries["reach"].to_numpy() - 1e-12
    for block in blocks:
        is_leaf = block["radius"].is_valid()
        leaves = block.filter(is_leaf)
        targets = block.filter(pc.invert(is_leaf)).sort_by("id")
        search.meet(targets)
        target_cells = targets["cell"].to_numpy()
        for leaf_batch in leaves.to_batches(QUERY_BATCH_SIZE):
            for cell, query_mask in zip(
                leaf_batch["cell"].to_numpy(),
                to_matrix(leaf_batch["vector"]) @ search.left.T >= probe_thresholds,
            ):
                search.compare(
                    np.flatnonzero(query_mask), np.flatnonzero(target_cells == cell)
                )
    return search.best.table(queries["id"])
