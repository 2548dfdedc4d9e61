"""Random forest training on blocks of binned rows, for datasets on which MLlib is too slow.

MLlib stores every row's bootstrap count for every tree and scans all rows once per few thousand nodes. This module
regenerates bootstrap samples from the seed, processes a whole level of large nodes in one pass, and shuffles the rows
of each small node to a single task that builds its subtree. Sampling, split rules and the resulting model are of the
same kind as MLlib's.
"""

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from wirekind.errors import InputError
from wirekind.models.base import as_matrix
from wirekind.models.tree_nodes import (
    ROOT_NODE_ID,
    Nodes,
    Runs,
    Sample,
    SplitRules,
    Tree,
    find_long_runs,
    get_ancestor_splits,
)
from wirekind.models.whole_trees import SortedBlock

# Each task holds one block in memory. With 28 features, this many rows take 56 MB.
BLOCK_ROWS = 1 << 20

# For a node with less than this fraction of the rows, shuffling its rows is cheaper than aggregating its histograms.
_SMALL_NODE_FRACTION = 1 / 512

# Maximum number of trees trained together across multiple blocks. This bounds the nodes and histograms per pass.
_TREES_PER_PASS = 128


@dataclass(frozen=True)
class Binning:
    """Per-feature bin ``thresholds`` and per-class ``weights``."""

    thresholds: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        num_rows: int,
        weights: Sequence[float],
        max_bins: int,
        seed: int,
    ) -> "Binning":
        """Compute bin thresholds from a DataFrame of ``num_rows`` rows with ``features`` and ``label_index`` columns.

        As in MLlib, the thresholds are weighted quantiles of a sample of ``max(max_bins**2, 10_000)`` rows. The trees
        are still trained on all rows.
        """
        if max_bins < 2:
            raise ValueError("A forest needs at least two bins for a feature.")
        sample = df.sample(
            min(1.0, max(max_bins**2, 10_000) / num_rows), seed
        ).toArrow()
        values, labels = _extract_features_and_labels(
            sample.combine_chunks().to_batches()[0]
        )
        weights = np.array(weights, float)
        return cls(
            [
                _compute_bin_thresholds(column, weights[labels], max_bins)
                for column in values.T
            ],
            weights,
        )

    @property
    def bins(self) -> list[int]:
        return [len(thresholds) + 1 for thresholds in self.thresholds]

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(max(self.bins) * len(self.weights))

    def rules(self, params: Mapping[str, Any], seed: int) -> SplitRules:
        """Validate MLlib ``RandomForestClassifier`` parameters and convert them to split rules."""
        max_depth = params["maxDepth"]
        sample_rate = params["subsamplingRate"]
        criterion = params["impurity"].lower()
        num_trees = params["numTrees"]
        min_leaf = params["minInstancesPerNode"]
        bins = self.bins
        subset_size = _features_per_node(
            params["featureSubsetStrategy"].lower(), len(bins), num_trees
        )
        in_range = (
            min(num_trees, min_leaf, subset_size) >= 1
            and subset_size <= len(bins)
            and 0 <= max_depth <= 30
            and 0 < sample_rate <= 1
        )
        if not in_range or criterion not in ("gini", "entropy"):
            raise ValueError(f"No forest can be grown with {dict(params)}.")
        return SplitRules(
            bins,
            self.weights,
            max_depth,
            subset_size,
            min_leaf,
            sample_rate,
            criterion,
            seed,
        )

    def bins_of(self, values: np.ndarray) -> np.ndarray:
        """Convert a (rows, features) matrix of values to a (features, rows) matrix of bin indices."""
        bins = np.empty(values.T.shape, self.code_type)
        for feature_bins, thresholds, column in zip(
            bins, self.thresholds, values.T, strict=True
        ):
            feature_bins[:] = thresholds.searchsorted(column)
        return bins

    def encode(self, batch: pa.RecordBatch) -> np.ndarray:
        values, labels = _extract_features_and_labels(batch)
        return self.bins_of(values) * len(self.weights) + labels.astype(self.code_type)


class _Packed(NamedTuple):
    """A zstd-compressed matrix of codes."""

    content: bytes
    shape: tuple[int, int]
    code_type: str

    @classmethod
    def of(cls, codes: np.ndarray) -> "_Packed":
        return cls(
            pa.compress(codes.tobytes(), "zstd", asbytes=True),
            codes.shape,
            codes.dtype.str,
        )

    def codes(self) -> np.ndarray:
        num_bytes = math.prod(self.shape) * np.dtype(self.code_type).itemsize
        return np.frombuffer(
            pa.decompress(self.content, num_bytes, "zstd"), self.code_type
        ).reshape(self.shape)


@dataclass(frozen=True)
class Blocks:
    """Binned rows partitioned into ``count`` equal-sized blocks, reusable across fits.

    When there are too few blocks to use all cores, each block is replicated ``lanes`` times and the trees are assigned
    round-robin to the replicas. This does not affect the resulting trees. ``copies`` is a shuffle output, so Spark
    computes it once without caching it in memory.
    """

    binning: Binning
    copies: RDD
    count: int
    lanes: int
    small_node: float

    @classmethod
    def of(
        cls,
        df: DataFrame,
        num_rows: int,
        binning: Binning,
        block_rows: int = BLOCK_ROWS,
    ) -> "Blocks":
        num_blocks = math.ceil(num_rows / block_rows)
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_replicas = min(num_cores, math.ceil(2 * num_cores / num_blocks))
        num_features = len(binning.bins)
        row_type = pa.binary(num_features * binning.code_type.itemsize)

        def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                content = pa.py_buffer(binning.encode(batch).T.tobytes())
                encoded_rows = pa.Array.from_buffers(
                    row_type, len(batch), [None, content]
                )
                yield pa.record_batch({"codes": encoded_rows.cast(pa.binary())})

        def assemble_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if content := b"".join(
                b"".join(batch["codes"].to_numpy(zero_copy_only=False))
                for batch in batches
            ):
                codes = (
                    np.frombuffer(content, binning.code_type)
                    .reshape(-1, num_features)
                    .T.copy()
                )
                # Sorting makes sampling independent of input order, and adjacent rows follow the same tree paths.
                order = np.lexsort(
                    [codes[i] for i in np.argsort(binning.bins, stable=True)[::-1]]
                )
                for feature_codes in codes:
                    feature_codes[:] = feature_codes.take(order)
                yield pa.record_batch(
                    {"content": [_Packed.of(codes).content], "size": [len(order)]}
                )

        def replicate_block(
            block_id: int, records: Iterable
        ) -> Iterator[tuple[int, _Packed]]:
            for content, block_size in records:
                packed = _Packed(
                    bytes(content), (num_features, block_size), binning.code_type.str
                )
                yield from (
                    (block_id * num_replicas + replica_id, packed)
                    for replica_id in range(num_replicas)
                )

        encoded_df = df.mapInArrow(encode_rows, "codes binary").repartition(num_blocks)
        replicas_rdd = encoded_df.mapInArrow(
            assemble_block, "content binary, size bigint"
        ).rdd.mapPartitionsWithIndex(replicate_block)
        small_node_threshold = min(block_rows, num_rows * _SMALL_NODE_FRACTION)
        return cls(
            binning,
            replicas_rdd.partitionBy(num_blocks * num_replicas, int),
            num_blocks,
            num_replicas,
            small_node_threshold,
        )

    def grow(self, rules: SplitRules, num_trees: int) -> list[Tree]:
        return self.grow_together([(rules, num_trees)])[0]

    def grow_together(
        self, forest_specs: Sequence[tuple[SplitRules, int]]
    ) -> list[list[Tree]]:
        """Train one forest per ``(rules, num_trees)`` pair. With a single block, shared nodes are computed once."""
        if (
            len(
                {
                    (rules.seed, rules.sample_rate, rules.criterion)
                    for rules, _ in forest_specs
                }
            )
            != 1
        ):
            raise ValueError(
                "Forests that grow together need the same seed, sample rate and criterion."
            )
        if self.count > 1:
            return [
                [
                    tree
                    for tree_ids in batched(range(num_trees), _TREES_PER_PASS)
                    for tree in self._by_levels(rules, tree_ids)
                ]
                for rules, num_trees in forest_specs
            ]
        num_replicas = self.lanes
        binning = self.binning
        max_trees = max(num_trees for _, num_trees in forest_specs)

        # Each node's rows are already in one partition, so no aggregation or shuffle is needed.
        def grow_assigned_trees(
            replica: tuple[int, _Packed],
        ) -> Iterator[tuple[tuple[int, int], Tree]]:
            if tree_ids := range(replica[0], max_trees, num_replicas):
                block = SortedBlock(
                    replica[1].codes(), binning.bins, len(binning.weights)
                )
                yield from (
                    ((forest_id, tree_id), tree)
                    for forest_id, tree_id, tree in block.grow(forest_specs, tree_ids)
                )

        trees = self.copies.flatMap(grow_assigned_trees).collectAsMap()
        return [
            [trees[forest_id, tree_id] for tree_id in range(num_trees)]
            for forest_id, (_, num_trees) in enumerate(forest_specs)
        ]

    def _by_levels(self, rules: SplitRules, tree_ids: Sequence[int]) -> list[Tree]:
        sc = self.copies.context
        partial_trees: dict[int, Nodes] = {tree_id: {} for tree_id in tree_ids}
        large_nodes = {tree_id: {ROOT_NODE_ID} for tree_id in tree_ids}
        small_nodes = {}
        while large_nodes:
            histograms_rdd = self._at_nodes(
                rules,
                partial_trees,
                large_nodes,
                partial(_encode_sparse_histogram, rules),
            )
            splits = (
                histograms_rdd.groupByKey(sc.defaultParallelism)
                .map(partial(_split_node, rules))
                .collect()
            )
            large_nodes = {}
            for tree_id, parent_id, new_nodes in splits:
                for node_id, node in new_nodes.items():
                    if node_id == parent_id or not rules.may_split(node_id, node):
                        partial_trees[tree_id][node_id] = node
                    else:
                        (
                            large_nodes
                            if node.counts.sum() > self.small_node
                            else small_nodes
                        ).setdefault(tree_id, set()).add(node_id)
        nodes_rdd = sc.parallelize(partial_trees.items())
        if small_nodes:
            samples_rdd = self._at_nodes(
                rules, partial_trees, small_nodes, _pack_sampled_rows
            )
            nodes_rdd += samples_rdd.groupByKey(4 * self.count * self.lanes).map(
                partial(_grow_subtree, rules)
            )
        trees = (
            nodes_rdd.foldByKey({}, operator.ior, len(tree_ids))
            .mapValues(rules.finish)
            .collectAsMap()
        )
        return [trees[tree_id] for tree_id in tree_ids]

    def _at_nodes(
        self,
        rules: SplitRules,
        partial_trees: Mapping[int, Nodes],
        target_nodes: Mapping[int, set[int]],
        func: Callable,
    ) -> RDD:
        """Apply ``func`` to each block's sampled rows that reach each target node, keyed by ``(tree_id, node_id)``."""
        num_replicas = self.lanes
        splits = {
            tree_id: get_ancestor_splits(partial_trees.get(tree_id, {}), node_ids)
            for tree_id, node_ids in target_nodes.items()
        }

        def process_replica(replica: tuple[int, _Packed]) -> Iterator:
            block_id, replica_id = divmod(replica[0], num_replicas)
            if tree_ids := sorted(target_nodes)[replica_id::num_replicas]:
                codes = replica[1].codes()
                runs = find_long_runs(codes)
                for tree_id in tree_ids:
                    bootstrap_sample = rules.sample(tree_id, block_id, codes.shape[1])
                    for node_id, sample in rules.route(
                        codes, bootstrap_sample, splits[tree_id], target_nodes[tree_id]
                    ):
                        yield (tree_id, node_id), func(
                            codes, sample, tree_id, node_id, runs
                        )

        return self.copies.flatMap(process_replica)


def _encode_sparse_histogram(
    rules: SplitRules,
    codes: np.ndarray,
    sample: Sample,
    tree: int,
    number: int,
    runs: Runs,
) -> bytes:
    """Serialize the non-zero entries of a node's histogram as (index, count) pairs."""
    histogram = rules.histogram(codes, sample, rules.features(tree, number), runs)
    (indices,) = (histogram > 0).nonzero()
    return np.array([indices, histogram.take(indices)], np.uint32).T.tobytes()


def _split_node(
    rules: SplitRules, group: tuple[tuple[int, int], Iterable[bytes]]
) -> tuple[int, int, Nodes]:
    (tree_id, node_id), partial_histograms = group
    features = rules.features(tree_id, node_id)
    histogram = np.zeros(sum(rules.bins[i] for i in features) * len(rules.weights))
    for partial_histogram in partial_histograms:
        indices, counts = np.frombuffer(partial_histogram, np.uint32).reshape(-1, 2).T
        histogram[indices] += counts
    return (
        tree_id,
        node_id,
        (
            rules.split([node_id], [features], [histogram])
            if histogram.any()
            else rules.empty(node_id)
        ),
    )


def _pack_sampled_rows(codes: np.ndarray, sample: Sample, *_: Any) -> _Packed:
    """Compress the codes of the sampled rows, appending their bootstrap counts as the last matrix row."""
    return _Packed.of(
        np.vstack([codes.take(sample.rows, axis=1), sample.draws.astype(codes.dtype)])
    )


def _grow_subtree(
    rules: SplitRules, group: tuple[tuple[int, int], Iterable[_Packed]]
) -> tuple[int, Nodes]:
    (tree_id, node_id), chunks = group
    matrix = np.hstack([chunk.codes() for chunk in chunks])
    return tree_id, rules.subtree(
        matrix[:-1],
        Sample(np.arange(matrix.shape[1]), matrix[-1].astype(float)),
        tree_id,
        node_id,
    )


def _drop_nodes(
    node_ids: Mapping[int, set[int]], partial_tree: tuple[int, Nodes]
) -> tuple[int, Nodes]:
    tree_id, nodes = partial_tree
    return tree_id, {
        node_id: node
        for node_id, node in nodes.items()
        if node_id not in node_ids.get(tree_id, ())
    }


def _extract_features_and_labels(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    values = as_matrix(batch["features"], len(batch["features"][0]))
    if not np.isfinite(values).all():
        raise InputError(
            "A forest needs finite features, but some are missing, NaN or infinite."
        )
    return values, batch["label_index"].to_numpy()


def _compute_bin_thresholds(
    column: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return the midpoints between adjacent distinct values.

    With more than ``max_bins`` distinct values, keep only the midpoints that give bins of roughly equal weight.
    """
    values, inverse = np.unique(column, return_inverse=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum()
    steps = np.arange(1, max_bins)
    nearest_indices = ((cum_weights[:-1] + cum_weights[1:]) / 2).searchsorted(
        cum_weights[-1] * steps / max_bins, "right"
    )
    # A frequent value can span several quantiles. Shift duplicate thresholds to later values instead of dropping them.
    distinct_indices = np.maximum.accumulate(nearest_indices - steps) + steps
    return midpoints[distinct_indices[distinct_indices < len(midpoints)]]


def _features_per_node(strategy: str, num_features: int, num_trees: int) -> int:
    subset_sizes = {
        "all": num_features,
        "sqrt": num_features**0.5,
        "log2": max(1, math.log2(num_features)),
        "onethird": num_features / 3,
    }
    subset_sizes["auto"] = subset_sizes["all" if num_trees == 1 else "sqrt"]
    if strategy in subset_sizes:
        return math.ceil(subset_sizes[strategy])
    return (
        min(int(strategy), num_features)
        if strategy.isdigit()
        else math.ceil(float(strategy) * num_features)
    )
