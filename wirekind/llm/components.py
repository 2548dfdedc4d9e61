"""Connected components of a graph with 64-bit node ids, used by the near-duplicate operators.

The algorithm alternates between partition-local union-find and pointer jumping until the graph is a star forest.
Edges are only grouped by their higher endpoint, so the centre of a large star does not become a hot key.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirekind.operators.joins import salted_join
from wirekind.scratch import stage

EDGES_SCHEMA = "high long, low long"

# Number of Arrow batches of edges processed in one union-find pass.
_BATCHES_AT_ONCE = 64


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id`` columns to ``nodes`` (node, first_id), given ``edges`` (high > low).

    ``root`` is the lowest node in the connected component, and ``component_id`` is its smallest ``first_id``.
    """
    with_roots = nodes.join(_find_roots(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    with_roots = stage(with_roots)
    return salted_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]`` in place. Each label is the lowest element of its set."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the lowest node in its set. ``nodes`` must be sorted."""
    is_non_root = labels != np.arange(len(labels))
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[labels[is_non_root]]}
    )


def _find_roots(edges: DataFrame) -> DataFrame:
    edges = _contract_edges(edges)
    while not _is_star_forest(edges):
        parents = (
            edges.groupBy("high")
            .agg(F.min("low").alias("parent"))
            .withColumnRenamed("high", "low")
        )
        with_parents = salted_join(edges, parents, ["low"], "left")
        edges = _contract_edges(
            with_parents.select("high", F.coalesce("parent", "low").alias("low"))
        )
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    return stage(
        edges.repartition("high")
        .sortWithinPartitions("high", "low")
        .mapInArrow(_union_find_partition, EDGES_SCHEMA)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one neighbour."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    neighbour_bounds = adjacency.groupBy("node").agg(
        F.min("other").alias("least"), F.max("other").alias("greatest")
    )
    return neighbour_bounds.where("least < node AND least != greatest").isEmpty()


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    overlap = []
    for batch_group in batched(batches, _BATCHES_AT_ONCE):
        edges = pa.Table.from_batches([*overlap, *batch_group])
        nodes, endpoints = np.unique(
            [edges["high"].to_numpy(), edges["low"].to_numpy()], return_inverse=True
        )
        labels = np.arange(len(nodes))
        merge_labels(labels, *endpoints.reshape(2, -1))
        yield star_edges(nodes, labels)
        # Repeat the last edge in the next group so a node's edges are merged even if they span a group boundary.
        overlap = [batch_group[-1][-1:]]
