"""Near-duplicate vector detection using the epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of each other, as do their
projections onto the leading principal axes. Vectors are sorted by their cell in a grid of that width. A pair of
intervals in this order is pruned if their bounding boxes are more than epsilon apart, and is otherwise split and
joined recursively. Spark runs the recursion down to block pairs, and each task continues it locally. The result is
exact; how much is pruned depends on the variance explained by the leading axes.

Each block is written once to shared storage. Only candidate block ids are shuffled, and tasks read the blocks they
join. Identical vectors are deduplicated first, and tasks emit link counts and a spanning forest instead of all pairs.
"""

import math
from collections.abc import Iterator
from functools import cache, lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirekind.llm.components import merge_labels, with_connected_components
from wirekind.llm.vectors import (
    split_by_dimension,
    validate_vectors,
    normalize_rows,
    to_matrix,
    rescale_rows,
    sample_matrix,
    to_list_array,
)
from wirekind.operators.joins import salted_join
from wirekind.operators.ordering import with_range_partitioned_total
from wirekind.scratch import draft_folder, get_scratch_root, stage, stage_result
from wirekind.sources.files import resolve_filesystem

MIN_COSINE = 0.95
GRID_DIMENSIONS = 12

# Number of vector components per block. A task joins two blocks at a time.
BLOCK_VALUES = 1 << 19

# Block intervals are split ``_FAN_OUT`` ways. Within a task, intervals are bisected down to ``_LEAF_ROWS`` vectors.
_FAN_OUT = 16
_LEAF_ROWS = 256

# Floating-point tolerance for the pruning checks. The final similarity check uses no tolerance.
_DISTANCE_TOLERANCE = 1e-3


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if their vectors have the same dimension and cosine similarity of at least ``min_cosine``.
    ``component_id`` is the smallest id in the row's connected component.

    Rows with invalid vectors (see ``validate_vectors``) have no links. Duplicate rows count as separate vectors and
    link to each other. A row with a null id is linked as usual, but is kept only if every id in its component is null.
    The principal axes are estimated from a sample of at most ``vectors.MAX_SAMPLE_VALUES`` vector components and do
    not affect the result. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1.")

    def cluster_vectors(dimension: int, valid_df: DataFrame) -> DataFrame:
        distinct_df = stage(
            valid_df.groupBy("vector").agg(
                F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
            )
        )
        epsilon = math.sqrt(2 - 2 * min_cosine) + _DISTANCE_TOLERANCE
        ordered_df = with_grid_order(distinct_df, dimension, epsilon)
        joined_df = _join_blocks(
            ordered_df,
            max(1, block_values // dimension),
            dimension,
            min_cosine,
            epsilon,
        )

        edges = joined_df.where("node != lowest").selectExpr(
            "node AS high", "lowest AS low"
        )
        degrees = joined_df.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = with_connected_components(
            ordered_df.select("node", "first_id"), edges
        ).join(degrees, "node", "left")
        vector_clusters = ordered_df.join(nodes, "node").selectExpr(
            "vector", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
        )
        return salted_join(valid_df, vector_clusters, ["vector"]).drop("vector")

    def build_components() -> DataFrame:
        rows = validate_vectors(embeddings)
        invalid_df = rows.where("vector IS NULL").selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        return reduce(
            DataFrame.unionByName,
            (cluster_vectors(*group) for group in split_by_dimension(rows).items()),
            invalid_df,
        )

    return stage_result(build_components).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def with_grid_order(vectors: DataFrame, dimension: int, epsilon: float) -> DataFrame:
    """Add ``point``, the normalized ``vector`` projected onto the principal axes, and ``node``, its grid-order rank."""
    axes = _principal_axes(normalize_rows(sample_matrix(vectors, dimension))[0])

    @F.arrow_udf("array<double>")
    def project(vector_array: pa.Array) -> pa.Array:
        return to_list_array(
            normalize_rows(to_matrix(vector_array, dimension))[0] @ axes
        )

    projected_df = vectors.withColumn("point", project("vector"))
    projected_df = projected_df.withColumn(
        "cell", F.transform("point", lambda coordinate: F.floor(coordinate / epsilon))
    )
    return stage(
        with_range_partitioned_total(
            projected_df, [], ["cell", "point"], "1", "node"
        ).drop("cell")
    )


def find_candidate_block_pairs(
    blocked_df: DataFrame, num_blocks: int, epsilon: float
) -> DataFrame:
    """Search top-down for block pairs (``first <= second``) whose bounding boxes are within ``epsilon``."""
    bounding_box_aggs = [
        F.array(
            *[agg_fn(F.col("point")[axis]) for axis in range(GRID_DIMENSIONS)]
        ).alias(name)
        for name, agg_fn in (("low", F.min), ("high", F.max))
    ]
    box_corners = stage(blocked_df.groupBy("block").agg(*bounding_box_aggs)).selectExpr(
        "block", "explode(array(low, high)) AS point"
    )
    squared_distance_sql = " + ".join(
        f"pow(greatest(0, first_low[{axis}] - second_high[{axis}], second_low[{axis}] - first_high[{axis}]), 2)"
        for axis in range(GRID_DIMENSIONS)
    )

    pairs = blocked_df.sparkSession.range(1).selectExpr("id AS first", "id AS second")
    width = 1
    while width < num_blocks:
        width *= _FAN_OUT
    while width := width // _FAN_OUT:
        intervals = box_corners.groupBy(F.expr(f"block div {width}")).agg(
            *bounding_box_aggs
        )
        for side in ("first", "second"):
            children = F.sequence(
                F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1
            )
            pairs = pairs.withColumn(side, F.explode(children))
            pairs = pairs.join(
                intervals.toDF(side, f"{side}_low", f"{side}_high"), side
            )
        pairs = pairs.where(
            f"first <= second AND {squared_distance_sql} <= {epsilon**2}"
        ).select("first", "second")
    return pairs


def find_candidate_interval_pairs(
    points: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Yield pairs of leaf-sized subintervals that cover each point pair within ``epsilon`` exactly once.

    ``left`` and ``right`` must be equal or disjoint.
    """

    @cache
    def bounding_box(rows: range) -> tuple[np.ndarray, np.ndarray]:
        return points[rows.start : rows.stop].min(axis=0), points[
            rows.start : rows.stop
        ].max(axis=0)

    stack = [(left, right)]
    while stack:
        short, long = sorted(stack.pop(), key=len)
        (short_low, short_high), (long_low, long_high) = bounding_box(
            short
        ), bounding_box(long)
        if (
            np.linalg.norm(
                np.maximum(0, np.maximum(short_low - long_high, long_low - short_high))
            )
            > epsilon
        ):
            continue
        first_half = long[: len(long) // 2]
        second_half = long[len(long) // 2 :]
        if len(long) <= _LEAF_ROWS:
            yield short, long
        elif short == long:
            stack += [
                (first_half, first_half),
                (first_half, second_half),
                (second_half, second_half),
            ]
        else:
            stack += [(short, first_half), (short, second_half)]


def _principal_axes(sample: np.ndarray) -> np.ndarray:
    """Return orthonormal columns in order of decreasing variance, zero-padded if the sample yields too few."""
    leading_axes = (
        np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)[2]
        if len(sample)
        else sample
    )
    leading_axes = leading_axes[:GRID_DIMENSIONS]
    return np.pad(leading_axes, [(0, GRID_DIMENSIONS - len(leading_axes)), (0, 0)]).T


def _join_blocks(
    sequence: DataFrame,
    block_rows: int,
    dimension: int,
    min_cosine: float,
    epsilon: float,
) -> DataFrame:
    """Join candidate block pairs and return one row per pair and linked ``node``.

    ``links`` is the node's link count within the block pair, and ``lowest`` is the lowest node reachable there.
    """

    def join_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(root_uri)

        @lru_cache(2)
        def read_block(block_id: int) -> pa.Table:
            entries = filesystem.get_file_info(
                fs.FileSelector(f"{root}/block={block_id}")
            )
            part_files = [
                pq.ParquetFile(part.path, filesystem=filesystem)
                for part in entries
                if part.extension == "parquet"
            ]
            rows = pa.concat_tables(
                part.read(use_threads=False) for part in part_files
            ).sort_by("node")
            return rows.append_column("block", pa.repeat(block_id, len(rows)))

        for pair in (pair for batch in batches for pair in batch.to_pylist()):
            rows = pa.concat_tables(map(read_block, sorted(set(pair.values()))))
            yield from _join_block_pair(
                rows, dimension, min_cosine, epsilon
            ).to_batches()

    spark = sequence.sparkSession
    blocked_df = sequence.selectExpr(
        "node", "copies", "vector", "point", f"node div {block_rows} AS block"
    )
    num_blocks = math.ceil(sequence.count() / block_rows)
    num_partitions = min(
        max(1, num_blocks * (num_blocks + 1) // 2),
        16 * spark.sparkContext.defaultParallelism,
    )
    pairs = (
        find_candidate_block_pairs(blocked_df, num_blocks, epsilon)
        .repartition(num_partitions, "first", "second")
        .sortWithinPartitions("first")
    )
    with draft_folder(spark, get_scratch_root(spark)) as temp_dir:
        blocked_df.write.parquet(str(temp_dir), partitionBy="block")
        root_uri = temp_dir.uri()
        return stage(pairs.mapInArrow(join_pairs, "node long, links long, lowest long"))


def _join_block_pair(
    rows: pa.Table, dimension: int, min_cosine: float, epsilon: float
) -> pa.Table:
    nodes, copies, block_ids = (
        rows[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors, _ = rescale_rows(to_matrix(rows["vector"], dimension))
    squared_norms = (vectors * vectors).sum(axis=1)
    unit_vectors = (vectors / np.sqrt(squared_norms)[:, None]).astype(np.float32)
    first_block = range(np.count_nonzero(block_ids == block_ids[0]))
    second_block = range(len(first_block), len(rows)) or first_block

    link_counts = np.zeros(len(rows), np.int64)
    labels = np.arange(len(rows))
    for left_range, right_range in find_candidate_interval_pairs(
        to_matrix(rows["point"], GRID_DIMENSIONS), first_block, second_block, epsilon
    ):
        is_candidate = (
            unit_vectors[left_range.start : left_range.stop]
            @ unit_vectors[right_range.start : right_range.stop].T
            >= min_cosine - _DISTANCE_TOLERANCE
        )
        if left_range == right_range:
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            continue
        left = left_range.start + np.flatnonzero(is_candidate.any(axis=1))
        right = right_range.start + np.flatnonzero(is_candidate.any(axis=0))
        is_linked = (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
            >= min_cosine
        )
        if left_range == right_range:
            is_linked &= left[:, None] < right
        link_counts[left] += is_linked @ copies[right]
        link_counts[right] += copies[left] @ is_linked
        left_matches, right_matches = np.nonzero(is_linked)
        merge_labels(labels, left[left_matches], right[right_matches])
    return pa.table(
        {"node": nodes, "links": link_counts, "lowest": nodes[labels]}
    ).filter(link_counts > 0)
