"""K-nearest-neighbor search over sparse vectors, by cosine or Jaccard similarity.

A self-join on features generates every pair of a best seller's buyers, or of a reseller's
items. This search returns exact results without that quadratic blowup.

1. Compare each vector with those that share a *rare* feature with it, and with a few top candidates
   (*leaders*) for each of its *common* features. The k-th best similarity found is a lower bound on the
   true one and becomes the query's threshold. Usually no other vector can meet it.
2. All remaining pairs share only common features. With these ordered by increasing frequency, a pair's
   similarity is at most the product of the weights on its first shared feature plus the product of
   the suffix norms after it (as in Anastasiu and Karypis, 2014). Each posting list is sorted by the
   norm from that feature onward, leaders first, and a query scans it only while its threshold can be met.
3. The few vectors too long for a single task are joined to the others on their features.

Steps 1 and 2 pair materialized blocks of whole vectors, so vectors are not replicated per feature or candidate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    rint,
    size,
    sort_array,
    sqrt,
    stack,
    struct,
    transform,
)

from basketlens import limits
from basketlens.functions.numbers import hash_bucket
from basketlens.operators.joins import lookup_join, with_group_stats
from basketlens.operators.ranking import top_k_per_group
from basketlens.similarity.blocks import materialize_blocks, sweep
from basketlens.similarity.sparse_kernels import common_neighbors, likely_neighbors
from basketlens.similarity.tiles import (
    top_k_pairs,
    scored_pairs_schema,
    limit_duplicate_vectors,
)
from basketlens.sources.storage import (
    materialize_with_count,
    materialize,
    materialize_with_size,
)

_MIN_TOP_CANDIDATES = 32
# Approximate search treats a feature as common above this fraction of the usual degree cutoff.
_APPROXIMATE_DEGREE_SHARE = 0.25


@dataclass(frozen=True)
class _SearchParams:
    """Parameters of a single neighbor search."""

    k: int
    """The maximum number of neighbors requested by any query."""
    n_leaders: int
    jaccard: bool
    wanted: DataFrame | None
    """``(id, k)`` of the query vectors, or None to query all vectors."""

    def asked(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the query vectors and add each one's ``k``."""
        return (
            df.withColumn("k", lit(self.k))
            if self.wanted is None
            else lookup_join(df, self.wanted, "id")
        )


def _long_ids(entries: DataFrame) -> DataFrame | None:
    """Return the ids of vectors with too many entries for a single row, or None if there are none."""
    sizes = entries.groupBy("id").count()
    ids, n_long = materialize_with_count(
        sizes.filter(col("count") > limits.MAX_VECTOR_LENGTH.of(entries)).select("id")
    )
    return ids if n_long else None


def _build_unit_vectors(entries: DataFrame, max_rare_degree: int) -> DataFrame:
    """Build one L2-normalized row per vector, with integer feature ids sorted by degree; the first ``n_rare`` are rare."""
    degrees = entries.groupBy("feature").agg(count("*").alias("degree"))
    indexed_entries = lookup_join(
        entries, degrees.withColumn("number", monotonically_increasing_id()), "feature"
    )
    grouped = indexed_entries.groupBy("id").agg(
        sort_array(
            collect_list(struct("degree", F.hash("feature"), "number", "weight"))
        ).alias("entries"),
        sqrt(F.sum(col("weight") * col("weight"))).alias("length"),
        count_if(col("degree") <= max_rare_degree).cast("int").alias("n_rare"),
    )
    vectors = grouped.select(
        "id",
        "n_rare",
        size("entries").cast("double").alias("size"),
        col("entries.number").alias("features"),
        transform("entries.weight", lambda weight: weight / col("length")).alias(
            "weights"
        ),
    )
    return materialize(vectors)


def _build_vector_blocks(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """Hash-partition vectors into blocks sorted by ``id``, compressed because a task holds several copies while reading a pair."""
    return materialize_blocks(
        vectors,
        n_blocks,
        hash_bucket(n_blocks, "id"),
        lambda table: table.sort_by("id"),
        "zstd",
    )


def _build_query_blocks(queries: DataFrame) -> DataFrame:
    """Build query blocks sized by vector entries plus requested results, since a result is at least as large as an entry."""
    total_size, n_queries = queries.agg(
        F.sum(col("size") + col("k")), count("*")
    ).first()
    n_blocks = min(
        limits.task_count(queries, total_size or 0, limits.BLOCK_ENTRIES.of(queries)),
        max(n_queries, 1),
    )
    return _build_vector_blocks(queries, n_blocks)


def _with_vector_sizes(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    sizes = materialize(
        entries.groupBy("id").agg(count("*").cast("double").alias("size"))
    )
    return lookup_join(
        lookup_join(pairs, sizes, "id"), sizes.toDF("other", "other_size"), "other"
    )


def _search_long_vectors(
    entries: DataFrame, long_ids: DataFrame, search: _SearchParams
) -> DataFrame:
    """Step 3: return each vector's top-k pairs in which either side is a long vector.

    Short vectors are partitioned by ``id``. As long as the long vectors can be broadcast, their scores are
    aggregated within the partition and only the top pairs are shuffled.
    """
    norm = sqrt(F.sum(col("weight") * col("weight")))
    entries_with_stats = with_group_stats(entries, "id", size=count("*"), length=norm)
    normalized = materialize(
        entries_with_stats.select(
            "id", "size", "feature", (col("weight") / col("length")).alias("weight")
        )
    )
    long_entries = materialize(lookup_join(normalized, long_ids, "id", "left_semi"))
    long_targets, _ = materialize_with_size(
        long_entries.toDF("other", "other_size", "feature", "other_weight")
    )
    if search.jaccard:
        score = count("*") / (col("size") + col("other_size") - count("*"))
    else:
        score = F.sum(col("weight") * col("other_weight"))

    def score_against_long_vectors(df: DataFrame) -> DataFrame:
        terms = lookup_join(df, long_targets, "feature").filter(
            col("id") != col("other")
        )
        return (
            terms.groupBy("id", "size", "other", "other_size")
            .agg(score.alias("score"))
            .drop("size", "other_size")
        )

    short_entries = lookup_join(normalized, long_ids, "id", "left_anti").repartition(
        "id"
    )
    both_directions = stack(lit(2), "id", "other", "other", "id").alias("id", "other")
    pairs = (
        score_against_long_vectors(short_entries)
        .select(both_directions, "score")
        .unionByName(score_against_long_vectors(long_entries))
    )
    return search.asked(top_k_pairs(pairs, search.k)).select("id", "other", "score")


class NeighborIndex:
    """A reusable nearest-neighbor index over a materialized sparse matrix with positive weights."""

    def __init__(
        self,
        entries: DataFrame,
        jaccard: bool = False,
        max_rare_degree: int | None = None,
    ) -> None:
        self._entries, self._jaccard = entries, jaccard
        self._max_rare_degree = max_rare_degree or limits.MAX_POSTING_LENGTH.of(entries)
        self._long_ids = _long_ids(entries)
        short_entries = (
            entries
            if self._long_ids is None
            else lookup_join(entries, self._long_ids, "id", "left_anti")
        )
        self._vectors = _build_unit_vectors(short_entries, self._max_rare_degree)
        self._n_blocks = math.ceil(
            max(materialize_with_count(entries)[1], 1)
            / limits.BLOCK_ENTRIES.of(entries)
        )

    def nearest(
        self, k: int, query_ids: DataFrame | None = None, recall: float = 1.0
    ) -> DataFrame:
        """Return ``(id, other, score, rank)`` for the ``k`` nearest neighbors of every vector, or only of ``query_ids``."""
        requests = (
            None
            if query_ids is None
            else materialize_with_size(
                query_ids.select("id", lit(k).alias("k")).distinct()
            )[0]
        )
        return self._run(
            _SearchParams(k, self._n_leaders(k), self._jaccard, requests), recall
        )

    def nearest_each(self, requests: DataFrame) -> DataFrame:
        """Run ``nearest`` with a separate ``k`` per unique ``id``, so one large ``k`` does not deepen the other searches."""
        requests, _ = materialize_with_size(requests.select("id", "k"))
        max_k, median_k = requests.agg(F.max("k"), percentile_approx("k", 0.5)).first()
        search = _SearchParams(
            max_k or 1, self._n_leaders(median_k or 1), self._jaccard, requests
        )
        return search.asked(self._run(search)).filter(col("rank") <= col("k")).drop("k")

    def _n_leaders(self, k: int) -> int:
        return min(max(2 * k, _MIN_TOP_CANDIDATES), self._max_rare_degree)

    def _run(self, search: _SearchParams, recall: float = 1.0) -> DataFrame:
        """Run the search steps needed for this matrix and merge their results."""
        extra_results = (
            []
            if self._long_ids is None
            else [_search_long_vectors(self._entries, self._long_ids, search)]
        )
        vectors, n_blocks = self._vectors, self._n_blocks
        target_vectors = limit_duplicate_vectors(
            vectors, ["features", "weights"], search.k
        )
        target_blocks = _build_vector_blocks(target_vectors, n_blocks)
        schema = scored_pairs_schema(vectors, vectors)
        kernel = partial(
            likely_neighbors,
            jaccard=search.jaccard,
            n_leaders=math.ceil(search.n_leaders / n_blocks),
        )
        candidates = materialize(
            sweep(
                _build_query_blocks(search.asked(vectors)),
                target_blocks,
                kernel,
                schema,
            )
        )
        n_found, n_unresolved = candidates.agg(
            count("other"), count_if(col("other").isNull())
        ).first()
        if n_unresolved and recall < 1:
            # Each range of blocks yields its own top-k list per query, so merge them before counting.
            n_found = top_k_pairs(
                candidates.filter(col("other").isNotNull()), search.k
            ).count()
        if n_unresolved * search.k > (1 - recall) * n_found:
            thresholds = (
                candidates.filter(col("other").isNull())
                .groupBy("id")
                .agg(F.max("score").alias("floor"))
            )
            kernel = partial(
                common_neighbors, jaccard=search.jaccard, n_leaders=search.n_leaders
            )
            extra_results.append(
                sweep(
                    _build_query_blocks(search.asked(vectors.join(thresholds, "id"))),
                    target_blocks,
                    kernel,
                    schema,
                )
            )

        pairs = candidates.filter(col("other").isNotNull())
        if extra_results:
            # A pair may also appear with a partial score; deduplicate by the maximum, which is the full similarity.
            pairs = reduce(DataFrame.unionByName, extra_results, pairs)
            pairs = pairs.groupBy("id", "other").agg(F.max("score").alias("score"))
        return top_k_pairs(pairs, search.k)


def build_cosine_index(
    entries: DataFrame, max_rare_degree: int | None = None
) -> NeighborIndex:
    """Build a cosine index from one row per ``(id, feature)``, ignoring rows without a positive ``weight``."""
    positive_entries = entries.select(
        "id", "feature", col("weight").cast("double")
    ).filter(col("weight") > 0)
    return NeighborIndex(materialize(positive_entries), max_rare_degree=max_rare_degree)


def cosine_neighbors(
    entries: DataFrame, k: int, query_ids: DataFrame | None = None
) -> DataFrame:
    """Return ``(id, other, score, rank)`` for each vector's ``k`` nearest neighbors with positive cosine similarity.

    ``query_ids`` restricts which vectors are queried; the default is all of them.
    """
    return build_cosine_index(entries).nearest(k, query_ids)


def jaccard_neighbors(
    entries: DataFrame, k: int, query_ids: DataFrame | None = None
) -> DataFrame:
    """Like ``cosine_neighbors``, but rank by Jaccard similarity of the feature sets and add an ``n_shared`` column."""
    binary_entries = materialize(
        entries.select("id", "feature").distinct().withColumn("weight", lit(1.0))
    )
    neighbors = NeighborIndex(binary_entries, jaccard=True).nearest(k, query_ids)
    n_shared = rint(
        col("score") * (col("size") + col("other_size")) / (1 + col("score"))
    )
    return _with_vector_sizes(neighbors, binary_entries).select(
        *neighbors.columns, n_shared.cast("long").alias("n_shared")
    )


def approximate_cosine_neighbors(
    entries: DataFrame, k: int, recall: float = 0.9
) -> DataFrame:
    """Approximate ``cosine_neighbors`` with at least the given overall ``recall``. Returned similarities are exact.

    Step 1 compares fewer candidates. Step 2, the only superlinear step, is skipped if the recall target
    would be met even if every unresolved query's results were wrong.
    """
    max_rare_degree = math.ceil(
        _APPROXIMATE_DEGREE_SHARE * limits.MAX_POSTING_LENGTH.of(entries)
    )
    return build_cosine_index(entries, max_rare_degree).nearest(k, recall=recall)


def to_neighbor_table(pairs: DataFrame, key: str) -> DataFrame:
    """Rename a search result's columns to ``(key, rank, neighbor_id, similarity)``, followed by any extra columns."""
    extra_columns = [
        name for name in pairs.columns if name not in ("id", "rank", "other", "score")
    ]
    return pairs.select("id", "rank", "other", "score", *extra_columns).toDF(
        key, "rank", "neighbor_id", "similarity", *extra_columns
    )
