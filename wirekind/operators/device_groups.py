"""Groups of communicating local devices, computed as the connected components of the address graph.

The graph is contracted with alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). The iteration count is logarithmic in graph size rather than tied to
the longest path, and no step collects a high-degree node's neighbours in one task. Edges are ``(high, low)`` pairs.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wirekind.functions.sql import exprs, literal
from wirekind.operators.joins import join_lookup
from wirekind.scratch import stage

LOCAL_IP_PREFIX = "10."


def extract_local_edges(frames: DataFrame, prefix: str = LOCAL_IP_PREFIX) -> DataFrame:
    """Return the distinct edges between addresses that both start with ``prefix``, excluding self-loops."""
    both_local = f"startswith(ip_src, {literal(prefix)}) AND startswith(ip_dst, {literal(prefix)})"
    return (
        frames.where(f"{both_local} AND ip_src != ip_dst")
        .selectExpr("greatest(ip_src, ip_dst) AS high", "least(ip_src, ip_dst) AS low")
        .distinct()
    )


def find_device_groups(edges: DataFrame) -> DataFrame:
    """Return each address with its group ID (the group's lowest address), group size and neighbour count."""
    # Addresses from one site sort together, so most components are resolved within a batch before the first join.
    edges = stage(edges.repartitionByRange("low", "high").sortWithinPartitions("low"))
    stars = contract_to_stars(
        stage(edges.mapInArrow(_contract_batches, edges.schema).distinct())
    )
    members = (
        edges.selectExpr("explode(array(high, low)) AS address")
        .groupBy("address")
        .count()
        .join(stars.withColumnRenamed("high", "address"), "address", "left")
        .selectExpr(
            "address", "coalesce(low, address) AS group_id", "count AS neighbors"
        )
    )
    group_sizes = (
        stars.selectExpr("low AS group_id")
        .groupBy("group_id")
        .agg(*exprs("count(*) + 1 AS group_size"))
    )
    return join_lookup(members, group_sizes, ["group_id"]).select(
        "address", "group_id", "group_size", "neighbors"
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract distinct edges until each component is a star centred on its lowest address."""
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*exprs("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each address's higher neighbours to its lowest neighbour, or to itself if it has no lower one."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("high", "low")
    return (
        join_lookup(edges, min_neighbors, ["low"], "left")
        .selectExpr("high", "coalesce(lowest, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each address and its lower neighbours to the lowest of them."""
    joined = join_lookup(edges, _min_neighbors(edges), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every address with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (address, is_high)"
    )
    return (
        endpoints.groupBy("address")
        .agg(*exprs("any(is_high) AND count(*) > 1 AS inner"))
        .where("`inner`")
        .isEmpty()
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each Arrow batch, replacing its edges with stars that preserve connectivity."""
    for batch in batches:
        parents: dict[str, str] = {}
        for edge in zip(
            batch["high"].to_pylist(), batch["low"].to_pylist(), strict=True
        ):
            low, high = sorted(_root(parents, address) for address in edge)
            if low != high:
                parents[high] = low
        members = list(parents)
        yield pa.record_batch(
            [members, [_root(parents, address) for address in members]],
            schema=batch.schema,
        )


def _root(parents: dict[str, str], address: str) -> str:
    while address in parents:
        parent = parents[address]
        parents[address] = parents.get(parent, parent)
        address = parents[address]
    return address
