"""Connected components using distributed union-find.

Each task runs union-find on its own edges and emits a forest of stars. When a node appears in several stars,
their roots are connected, and this much smaller contracted graph is solved recursively. The edges of a
high-degree node are spread across as many tasks as needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode

from basketlens import limits
from basketlens.llm.arrays import Batches, rebatch
from basketlens.llm.corpus import reliable_checkpoint
from basketlens.operators.joins import lookup_join
from basketlens.sources.storage import materialize_with_count

# Maximum number of edges a task processes in one union-find batch.
EDGES_PER_TASK = limits.Limit("spark.basketlens.llm.taskLinks", 1_000_000)


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list, and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for an edge list of two integer columns. A component's id is its smallest node."""
    edges, n_edges = materialize_with_count(reliable_checkpoint(edges))
    return _contract_graph(
        edges.coalesce(limits.task_count(edges, n_edges, EDGES_PER_TASK.of(edges)))
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    edges_per_task = EDGES_PER_TASK.of(edges)

    def find_local_roots(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, edges_per_task):
            yield pa.record_batch(
                list(
                    local_components(*(column.to_numpy() for column in batch.columns))
                ),
                ["node", "root"],
            )

    local_roots = edges.mapInArrow(find_local_roots, "node long, root long")
    forest = reliable_checkpoint(
        local_roots.groupBy("node").agg(collect_set("root").alias("roots"))
    )
    labels = forest.select("node", array_min("roots").alias("component"))
    root_pairs = forest.select(
        array_min("roots").alias("low"), explode("roots").alias("high")
    )
    root_edges, n_root_edges = materialize_with_count(
        root_pairs.filter(col("low") != col("high")).distinct()
    )
    if not n_root_edges:
        return labels
    n_partitions = math.ceil(n_root_edges / edges_per_task)
    contracted = (
        root_edges.repartitionByRange(n_partitions, "low", "high")
        if n_partitions > 1
        else root_edges.coalesce(1)
    )
    merged = lookup_join(
        labels,
        _contract_graph(contracted).toDF("component", "merged"),
        "component",
        "left",
    )
    return merged.select("node", coalesce("merged", "component").alias("component"))
