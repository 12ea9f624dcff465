"""Connected components using alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Before each iteration, every task reduces its partition's edges to star graphs, which avoids most of the shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.llm.frames import ceil_div, map_batches, materialize
from riskcube.operators.lookup import lookup_join

EDGES_PER_TASK = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every connected non-root node. The root is the smallest node in the component.

    ``input_edges`` has two integer columns. Ordering, duplicates, self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = input_edges.toDF("a", "b").filter("a != b")
    edges = materialize(
        valid_edges.selectExpr(
            "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root"
        )
    )
    while True:
        num_partitions = max(1, ceil_div(edges.count(), EDGES_PER_TASK))
        edges = materialize(
            map_batches(
                edges.coalesce(num_partitions),
                _local_components,
                "node long, root long",
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node reachable through this partition's edges."""
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *[np.stack(batch.columns) for batch in batches]]
    )
    nodes, edges = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    while (is_unmerged := parent[edges[0]] != parent[edges[1]]).any():
        roots = parent[edges[:, is_unmerged]]
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]}).filter(
        nodes != nodes[parent]
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.selectExpr("node", "true AS points").union(
        edges.selectExpr("root", "false")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1").alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined_df = lookup_join(
        edges, _min_neighbours(edges).toDF("root", "smallest"), ["root"]
    )
    return materialize(
        joined_df.select(
            "node", F.coalesce("smallest", "root").alias("root")
        ).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges, _min_neighbours(edges), ["node"])
    return materialize(
        joined_df.selectExpr(
            "if(root = smallest, node, root) AS node", "smallest AS root"
        ).distinct()
    )
