"""Task-local training of complete trees for several forests at once, used when one block holds all training rows.

Forests with the same seed, sample rate and criterion use the same bootstrap sample for their n-th trees, and the same
feature subset for each node. These trees are identical from the root down until a limit makes one diverge, so histograms
for shared nodes are computed once. Each tree matches the one that ``SplitRules.subtree`` would grow independently.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wirekind.models.tree_nodes import (
    ROOT_NODE_ID,
    SplitCandidates,
    Nodes,
    SplitRules,
    Tree,
    find_long_runs,
)

# Tracking one segment costs about as much as counting this many rows for one feature.
_ROWS_PER_SEGMENT = 64

# Below this many samples, tracking a node's segments costs more than it saves.
_MIN_SAMPLES_FOR_SEGMENTS = 600

# The equivalent threshold for run-length encoding a feature that has long runs of equal codes.
_MIN_SAMPLES_FOR_RUNS = 6000

# Number of nodes per batched split search. New trees start when fewer than half this many nodes are pending.
_NODE_BATCH_SIZE = 20


class NodeSamples(NamedTuple):
    """Row indices at a node, repeated by bootstrap count. Large nodes also track segment indices and ``sizes``."""

    rows: np.ndarray
    stretches: np.ndarray | None = None
    sizes: np.ndarray | None = None


class _PartialTree(NamedTuple):
    """One forest's tree under construction, with the nodes built so far."""

    rules: SplitRules
    nodes: Nodes


class _PendingNode(NamedTuple):
    """A node waiting to be split, and the trees that share it."""

    tree: int
    number: int
    draws: NodeSamples
    owners: list[_PartialTree]


class SortedBlock:
    """A block divided into segments of consecutive rows with the same class and low-cardinality feature values.

    Blocks are sorted by these features, so segments are long and their histograms are built per segment, not per row.
    """

    def __init__(self, codes: np.ndarray, bins: Sequence[int], classes: int):
        boundaries = np.zeros(codes.shape[1] - 1, bool)
        segment_features = []
        for feature in np.argsort(bins, stable=True).tolist():
            merged = boundaries | (codes[feature, 1:] != codes[feature, :-1])
            if (
                np.count_nonzero(merged) - np.count_nonzero(boundaries)
            ) * _ROWS_PER_SEGMENT <= len(merged):
                boundaries = merged
                segment_features.append(feature)
        self._edges = np.concatenate(
            [[0], boundaries.nonzero()[0] + 1, [codes.shape[1]]]
        )
        self._narrow = {
            feature: codes[feature].take(self._edges[:-1]).astype(np.intp)
            for feature in segment_features
        }
        self._in_runs = set(find_long_runs(codes))
        self._lines = list(codes)
        self._classes = classes
        self._cells = [num_bins * classes for num_bins in bins]

    def grow(
        self, forests: Sequence[tuple[SplitRules, int]], tree_ids: Sequence[int]
    ) -> Iterator[tuple[int, int, Tree]]:
        """Yield ``(forest index, tree ID, tree)`` for each of ``tree_ids`` in every forest large enough to have it."""
        pending, in_progress, not_started = [], {}, list(tree_ids)
        while pending or not_started:
            if not_started and 2 * len(pending) < _NODE_BATCH_SIZE:
                tree_id = not_started.pop()
                in_progress[tree_id] = {
                    i: _PartialTree(rules, {})
                    for i, (rules, size) in enumerate(forests)
                    if tree_id < size
                }
                pending += self._root(tree_id, list(in_progress[tree_id].values()))
            if batch := pending[-_NODE_BATCH_SIZE:]:
                del pending[-_NODE_BATCH_SIZE:]
                pending += self._split(batch)
            for tree_id in in_progress.keys() - {node.tree for node in pending}:
                for i, (rules, nodes) in in_progress.pop(tree_id).items():
                    yield i, tree_id, rules.finish(nodes or rules.empty(ROOT_NODE_ID))

    def _root(self, tree_id: int, owners: list[_PartialTree]) -> list[_PendingNode]:
        sample = owners[0].rules.sample(tree_id, 0, len(self._lines[0]))
        rows = sample.rows.repeat(sample.draws.astype(np.intp))
        sizes = np.diff(rows.searchsorted(self._edges))
        (nonempty,) = sizes.nonzero()
        return (
            [
                _PendingNode(
                    tree_id,
                    ROOT_NODE_ID,
                    NodeSamples(rows, nonempty, sizes.take(nonempty)),
                    owners,
                )
            ]
            if len(rows)
            else []
        )

    def _split(self, batch: list[_PendingNode]) -> Iterator[_PendingNode]:
        """Add a batch of nodes to their trees and yield the children that can be split further."""
        features, histograms, min_leaf_sizes = [], [], []
        for tree_id, node_id, samples, owners in batch:
            widest_rules = max(
                owners, key=lambda owner: owner.rules.features_per_node
            ).rules
            features.append(widest_rules.features(tree_id, node_id))
            histograms += self._histograms(samples, features[-1])
            min_leaf_sizes.append(min([owner.rules.min_leaf for owner in owners]))
        candidates = SplitCandidates(widest_rules, features, histograms, min_leaf_sizes)
        for i, (tree_id, node_id, samples, owners) in enumerate(batch):
            owners_by_split: dict[int | None, list[_PartialTree]] = {}
            for owner in owners:
                owners_by_split.setdefault(candidates.best(i, owner.rules), []).append(
                    owner
                )
            for split, split_owners in owners_by_split.items():
                new_nodes, owners_by_child = candidates.nodes(i, node_id, split), {}
                for owner in split_owners:
                    owner.nodes.update(new_nodes)
                    for child in (
                        () if split is None else (2 * node_id, 2 * node_id + 1)
                    ):
                        if owner.rules.may_split(child, new_nodes[child]):
                            owners_by_child.setdefault(child, []).append(owner)
                if owners_by_child:
                    sides = self._sides(
                        samples,
                        *new_nodes[node_id][1:],
                        [child % 2 == 0 for child in owners_by_child],
                    )
                    for (child, child_owners), child_samples in zip(
                        owners_by_child.items(), sides, strict=True
                    ):
                        yield _PendingNode(tree_id, child, child_samples, child_owners)

    def _histograms(
        self, samples: NodeSamples, features: list[int]
    ) -> Iterator[np.ndarray]:
        rows, segments, sizes = samples
        segment_codes, segment_weights = (
            ((), None) if segments is None else (self._narrow, sizes.astype(float))
        )
        for feature in features:
            if feature in segment_codes:
                codes = segment_codes[feature].take(segments, mode="clip")
                weights = segment_weights
            else:
                codes = self._lines[feature].take(rows, mode="clip")
                weights = None
                if feature in self._in_runs and len(rows) >= _MIN_SAMPLES_FOR_RUNS:
                    run_ends = np.concatenate(
                        [[-1], (codes[1:] != codes[:-1]).nonzero()[0], [len(codes) - 1]]
                    )
                    codes = codes.take(run_ends[1:], mode="clip")
                    weights = run_ends[1:] - run_ends[:-1]
            yield np.bincount(codes, weights, self._cells[feature])

    def _sides(
        self, samples: NodeSamples, feature: int, split_bin: int, left_flags: list[bool]
    ) -> Iterator[NodeSamples]:
        """Yield the left child's samples for each true entry of ``left_flags`` and the right child's for each false one."""
        (rows, segments, sizes), threshold = samples, (split_bin + 1) * self._classes
        if segments is not None and feature in self._narrow:
            goes_left = self._narrow[feature].take(segments, mode="clip") < threshold
            for mask in (
                goes_left if is_left else ~goes_left for is_left in left_flags
            ):
                child_rows = rows[mask.repeat(sizes)]
                yield (
                    NodeSamples(child_rows)
                    if len(child_rows) < _MIN_SAMPLES_FOR_SEGMENTS
                    else NodeSamples(child_rows, segments[mask], sizes[mask])
                )
            return
        goes_left, child_sizes = (
            self._lines[feature].take(rows, mode="clip") < threshold,
            None,
        )
        for is_left in left_flags:
            (indices,) = (goes_left if is_left else ~goes_left).nonzero()
            child_rows = rows.take(indices, mode="clip")
            if segments is None or len(child_rows) < _MIN_SAMPLES_FOR_SEGMENTS:
                yield NodeSamples(child_rows)
                continue
            if child_sizes is None:
                child_sizes = indices.searchsorted(sizes.cumsum())
                child_sizes[1:] -= child_sizes[:-1].copy()
            else:
                child_sizes = sizes - child_sizes
            (nonempty,) = (child_sizes > 0).nonzero()
            yield NodeSamples(
                child_rows, segments.take(nonempty), child_sizes.take(nonempty)
            )
