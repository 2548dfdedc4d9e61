"""Task-level tree operations on one block of binned rows: bootstrap sampling, histograms and node splitting.

A block is a ``codes`` matrix of shape (features, rows), where each code is ``bin * num_classes + class``.
Node IDs use binary heap numbering: the root is node 1, and the children of node n are 2n and 2n + 1.
"""

import hashlib
import math
import operator
import struct
from bisect import bisect_right
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

ROOT_NODE_ID = 1

# Relative impurity decreases below this threshold are treated as floating-point noise.
_MIN_GAIN = 1e-12

# Looking up the start of a run of equal codes costs about as much as counting this many rows individually.
_ROWS_PER_RUN = 12

# Number of nodes per split search, small enough that their histograms fit in the CPU cache.
_NODE_BATCH_SIZE = 24


class Node(NamedTuple):
    """A tree node with its per-class sample counts. At an internal node, bins of ``feature`` up to ``cut`` go left."""

    counts: np.ndarray
    feature: int = -1
    cut: int = -1


type Nodes = dict[int, Node]

# Maps a node ID to its split feature and threshold bin.
type Splits = dict[int, tuple[int, int]]

# Run-length encoding by feature: the start offset of each run followed by the block length, and the code of each run.
type Runs = dict[int, tuple[np.ndarray, np.ndarray]]


def find_long_runs(codes: np.ndarray) -> Runs:
    """Run-length encode the features that have long runs of equal codes.

    Blocks are sorted by the features with the fewest bins first, so those can be counted per run instead of per row.
    """
    runs = {}
    for feature, feature_codes in enumerate(codes):
        changes = feature_codes[1:] != feature_codes[:-1]
        if np.count_nonzero(changes) * _ROWS_PER_RUN < len(feature_codes):
            offsets = np.concatenate(
                [[0], changes.nonzero()[0] + 1, [len(feature_codes)]]
            )
            runs[feature] = offsets, feature_codes.take(offsets[:-1]).astype(np.intp)
    return runs


def get_ancestor_splits(nodes: Nodes, node_ids: Collection[int]) -> Splits:
    """Return the splits of all ancestors of the given nodes."""
    ancestor_ids = {
        node_id >> shift
        for node_id in node_ids
        for shift in range(1, node_id.bit_length())
    }
    return {
        node_id: (nodes[node_id].feature, nodes[node_id].cut)
        for node_id in ancestor_ids
    }


def build_bin_bitmasks(bins: np.ndarray, bin_counts: Sequence[int]) -> np.ndarray:
    """Build one packed bitmask per (feature, bin), in that order, marking the rows that fall in a higher bin."""
    padded = np.pad(bins, [(0, 0), (0, -bins.shape[1] % 64)])
    masks = (
        values > np.arange(num_bins, dtype=values.dtype)[:, None]
        for values, num_bins in zip(padded, bin_counts, strict=True)
    )
    return np.vstack([np.packbits(mask, axis=1) for mask in masks]).view(np.uint64)


class Sample(NamedTuple):
    """The indices of the rows sampled from a block, and the number of times each was drawn."""

    rows: np.ndarray
    draws: np.ndarray

    def where(self, mask: np.ndarray) -> "Sample":
        (indices,) = mask.nonzero()
        return Sample(
            self.rows.take(indices, mode="clip"), self.draws.take(indices, mode="clip")
        )


class Tree(NamedTuple):
    """A fitted tree stored as arrays in breadth-first order. A node's right child is at index ``left + 1``."""

    counts: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, nodes: Nodes) -> "Tree":
        node_ids = np.array(sorted(nodes))
        counts, feature, cut = zip(
            *(nodes[node_id] for node_id in node_ids.tolist()), strict=True
        )
        return cls(
            np.array(counts),
            np.int32(feature),
            np.int32(cut),
            np.int32(node_ids.searchsorted(2 * node_ids)),
        )

    def leaves_by_bits(
        self, bitmasks: np.ndarray, bin_offsets: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Return the same result as ``leaves``, using the bitmasks from ``build_bin_bitmasks``.

        Each bitwise operation routes 64 rows at once, but every node processes all rows.
        """
        (internal,), (leaves,) = (self.feature >= 0).nonzero(), (
            self.feature < 0
        ).nonzero()
        right_masks = bitmasks[bin_offsets[self.feature[internal]] + self.cut[internal]]
        node_masks = np.empty((len(self.feature), bitmasks.shape[1]), np.uint64)
        start = 0
        node_masks[0] = np.iinfo(np.uint64).max
        # The children of the n-th internal node are at 2n + 1 and 2n + 2, so each level is contiguous.
        while start < len(internal):
            end = int(internal.searchsorted(2 * start + 1))
            parents = node_masks[internal[start:end]]
            children = node_masks[2 * start + 1 : 2 * end + 1]
            np.bitwise_and(parents, right_masks[start:end], out=children[1::2])
            np.bitwise_xor(parents, children[1::2], out=children[::2])
            start = end
        # Decode each row's leaf rank bit by bit: odd leaves set the lowest bit, and merging leaf pairs gives the next.
        node_masks = node_masks[leaves]
        ranks = np.zeros(num_rows, np.min_scalar_type(len(leaves)))
        bit = 1
        while len(odd_masks := node_masks[1::2]):
            ranks += np.unpackbits(
                np.bitwise_or.reduce(odd_masks).view(np.uint8), count=num_rows
            ) * ranks.dtype.type(bit)
            node_masks, bit = node_masks[::2], 2 * bit
            node_masks[: len(odd_masks)] |= odd_masks
        return leaves.take(ranks)

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf index by traversing the tree level by level. ``bins`` has shape (features, rows)."""
        num_rows = bins.shape[1]
        is_internal = self.feature >= 0
        # Leaves point to themselves, so finished rows only need to be filtered out every few levels.
        feature_offsets = np.where(
            is_internal, self.feature.astype(np.intp) * num_rows, 0
        )
        cut = np.where(is_internal, self.cut, np.iinfo(bins.dtype).max).astype(
            bins.dtype
        )
        left = np.where(is_internal, self.left, np.arange(len(is_internal)))
        leaf_indices = np.empty(num_rows, np.intp)
        rows = np.arange(num_rows)
        node_idx = np.zeros(num_rows, np.intp)
        while len(rows):
            for _ in range(5):
                node_idx = left.take(node_idx) + (
                    bins.take(feature_offsets.take(node_idx) + rows)
                    > cut.take(node_idx)
                )
            leaf_indices[rows] = node_idx
            (active,) = is_internal.take(node_idx).nonzero()
            rows = rows.take(active)
            node_idx = node_idx.take(active)
        return leaf_indices


@dataclass(frozen=True)
class SplitRules:
    """Tree-growing rules for one forest. ``bins`` holds the bin count per feature and ``weights`` the class weights.

    Random choices are deterministic given the seed, tree and block or node ID, so they are identical on every task.
    """

    bins: list[int]
    weights: np.ndarray
    max_depth: int
    features_per_node: int
    min_leaf: int
    sample_rate: float
    criterion: str
    seed: int

    def sample(self, tree_id: int, block_id: int, num_rows: int) -> Sample:
        """Draw one block's part of a tree's Poisson bootstrap sample."""
        uniforms = np.random.default_rng(
            (self.seed % 2**64, tree_id, block_id)
        ).random(num_rows, np.float32)
        pmf = [
            math.exp(-self.sample_rate) * self.sample_rate**k / math.factorial(k)
            for k in range(16)
        ]
        cdf = np.cumsum(pmf).astype(np.float32)
        (rows,) = (uniforms >= cdf[0]).nonzero()
        uniforms = uniforms.take(rows)
        draws = np.zeros(len(rows), np.uint8)
        for threshold in cdf[cdf < 1]:
            draws += (uniforms >= threshold).view(np.uint8)
        return Sample(rows, draws.astype(float))

    def features(self, tree_id: int, node_id: int) -> list[int]:
        """Sample a node's candidate split features without replacement."""
        digest = hashlib.shake_128(f"{self.seed}/{tree_id}/{node_id}".encode()).digest(
            4 * self.features_per_node
        )
        remaining = list(range(len(self.bins)))
        return [
            remaining.pop(value % len(remaining))
            for (value,) in struct.iter_unpack("<I", digest)
        ]

    def histogram(
        self,
        codes: np.ndarray,
        sample: Sample,
        features: list[int],
        runs: Runs | None = None,
    ) -> np.ndarray:
        """Return sample counts by feature, bin and class as a flat array. They are whole numbers, so sums are exact."""
        (rows, draws), histograms = sample, []
        for feature in features:
            if (
                runs
                and feature in runs
                and (len(runs[feature][0]) + 100) * _ROWS_PER_RUN < len(rows)
            ):
                offsets = rows.searchsorted(runs[feature][0])
                (sampled_runs,) = (offsets[:-1] < offsets[1:]).nonzero()
                sampled_codes = runs[feature][1].take(sampled_runs)
                counts = np.add.reduceat(draws, offsets.take(sampled_runs))
            else:
                sampled_codes = codes[feature].take(rows, mode="clip")
                counts = draws
            histograms.append(
                np.bincount(
                    sampled_codes, counts, self.bins[feature] * len(self.weights)
                )
            )
        return np.concatenate(histograms)

    def loss(self, counts: np.ndarray) -> np.ndarray:
        """Return the impurity multiplied by the total weight for each column of class counts."""
        weighted = counts * self.weights[:, None]
        totals = reduce(operator.iadd, weighted, 1e-100)
        if self.criterion == "gini":
            return (
                totals
                - reduce(operator.iadd, np.square(weighted, out=weighted)) / totals
            )
        return -sum(weighted * np.log2(np.where(weighted > 0, weighted / totals, 1)))

    def may_split(self, node_id: int, node: Node) -> bool:
        """Return whether a non-root node can be split within the limits, and the split could survive pruning.

        If the class with the second-highest weighted count cannot be the majority in any leaf, no lower-ranked class
        can. All descendant leaves would then predict the node's own class, and ``finish`` would prune them.
        """
        counts = node.counts.tolist()
        weights = self.weights.tolist()
        num_samples = sum(counts)
        if (
            node_id.bit_length() > self.max_depth
            or num_samples < 2 * self.min_leaf
            or num_samples == max(counts)
        ):
            return False
        runner_up = sorted(map(operator.mul, counts, weights))[-2] * (1 + _MIN_GAIN)
        max_leaf_size = sum(
            [
                n if n * weight <= runner_up else runner_up / weight
                for n, weight in zip(counts, weights)
            ]
        )
        return max_leaf_size >= self.min_leaf

    def split(
        self,
        node_ids: Sequence[int],
        features: Sequence[list[int]],
        histograms: Sequence,
    ) -> Nodes:
        """Return the given nodes, plus the two children from each node's best valid split if it reduces impurity.

        All nodes must be non-empty.
        """
        candidates = SplitCandidates(
            self, features, histograms, [self.min_leaf] * len(node_ids)
        )
        nodes = {}
        for node_idx, node_id in enumerate(node_ids):
            nodes |= candidates.nodes(
                node_idx, node_id, candidates.best(node_idx, self)
            )
        return nodes

    def empty(self, node_id: int) -> Nodes:
        """Return a single leaf with zero counts, so that a tree with an empty sample does not vote."""
        return {node_id: Node(np.zeros(len(self.weights)))}

    def route(
        self,
        codes: np.ndarray,
        sample: Sample,
        splits: Splits,
        target_ids: Collection[int],
    ) -> Iterator[tuple[int, Sample]]:
        """Yield each target node's ID and the subsample that reaches it, skipping branches with no target."""
        path_ids = {*splits, *target_ids}
        stack = [(ROOT_NODE_ID, sample)]
        while stack:
            node_id, sample = stack.pop()
            if node_id in target_ids:
                yield node_id, sample
            else:
                stack += self._children(
                    codes, sample, node_id, *splits[node_id], path_ids
                )

    def subtree(
        self,
        codes: np.ndarray,
        sample: Sample,
        tree_id: int,
        root_id: int,
        runs: Runs | None = None,
    ) -> Nodes:
        """Grow the subtree rooted at ``root_id``. ``sample`` must contain every sampled row that reaches that node."""
        if not len(sample.rows):
            return self.empty(root_id)
        nodes, stack = {}, [(root_id, sample)]
        while stack:
            node_ids, samples = zip(*stack[-_NODE_BATCH_SIZE:], strict=True)
            del stack[-_NODE_BATCH_SIZE:]
            features = [self.features(tree_id, node_id) for node_id in node_ids]
            histograms = [
                self.histogram(codes, *node_args, runs)
                for node_args in zip(samples, features, strict=True)
            ]
            nodes |= self.split(node_ids, features, histograms)
            for node_id, sample in zip(node_ids, samples, strict=True):
                _, feature, cut = nodes[node_id]
                child_ids = (2 * node_id, 2 * node_id + 1) if feature >= 0 else ()
                if splittable_ids := [
                    child_id
                    for child_id in child_ids
                    if self.may_split(child_id, nodes[child_id])
                ]:
                    stack += self._children(
                        codes, sample, node_id, feature, cut, splittable_ids
                    )
        return nodes

    def finish(self, nodes: Nodes) -> Tree:
        """Build the final tree, pruning sibling leaves that predict the same class, as MLlib does."""
        nodes = dict(nodes)
        for node_id in sorted(
            (node_id for node_id, node in nodes.items() if node.feature >= 0),
            reverse=True,
        ):
            left = nodes[2 * node_id]
            right = nodes[2 * node_id + 1]
            if (
                left.feature < 0
                and right.feature < 0
                and self._winner(left) == self._winner(right)
            ):
                nodes[node_id] = Node(nodes[node_id].counts)
                del nodes[2 * node_id], nodes[2 * node_id + 1]
        return Tree.of(nodes)

    def _winner(self, node: Node) -> int:
        return (node.counts * self.weights).argmax()

    def _children(
        self,
        codes: np.ndarray,
        sample: Sample,
        node_id: int,
        feature: int,
        cut: int,
        target_ids: Collection[int],
    ) -> list[tuple[int, Sample]]:
        left_mask = codes[feature].take(sample.rows, mode="clip") < (cut + 1) * len(
            self.weights
        )
        child_masks = {2 * node_id: left_mask, 2 * node_id + 1: ~left_mask}
        return [
            (child_id, sample.where(mask))
            for child_id, mask in child_masks.items()
            if child_id in target_ids
        ]


class SplitCandidates:
    """Candidate splits and their losses for a batch of non-empty nodes.

    A candidate must leave each child at least as many samples as its node's entry in ``min_leaf_sizes``.
    ``histograms`` must follow the order of the nodes' ``features``, and may be divided into any number of chunks.
    """

    def __init__(
        self,
        rules: SplitRules,
        features: Sequence[list[int]],
        histograms: Sequence,
        min_leaf_sizes: list[int],
    ):
        counts = np.concatenate(histograms, dtype=float).reshape(-1, len(rules.weights))
        (nonempty_bins,) = (counts.dot(np.ones(len(rules.weights))) > 0).nonzero()
        # A segment holds the non-empty bins of one (node, feature) pair. Cumulative sums reset at each segment.
        self._features = [
            feature for node_features in features for feature in node_features
        ]
        feature_offsets = np.cumsum([0, *map(len, features)])
        bin_offsets = np.cumsum([0, *map(rules.bins.__getitem__, self._features)])
        segment_offsets = nonempty_bins.searchsorted(bin_offsets)
        left = counts.take(nonempty_bins, axis=0, mode="clip").T.copy()
        node_offsets = segment_offsets[feature_offsets]
        totals = np.add.reduceat(left, segment_offsets[:-1], axis=1)
        left[:, segment_offsets[1:-1]] -= totals[:, :-1]
        left = left.cumsum(axis=1)
        totals = totals[:, feature_offsets[:-1]]
        lengths = node_offsets[1:] - node_offsets[:-1]

        left_size = left.sum(axis=0)
        min_child_size = np.minimum(
            left_size, totals.sum(axis=0).repeat(lengths) - left_size
        )
        (valid_splits,) = (
            min_child_size >= np.repeat(min_leaf_sizes, lengths)
        ).nonzero()
        left = left.take(valid_splits, axis=1, mode="clip")
        node_offsets = valid_splits.searchsorted(node_offsets)
        right = totals.repeat(node_offsets[1:] - node_offsets[:-1], axis=1)
        right -= left
        self._after = rules.loss(left) + rules.loss(right)
        self._before = rules.loss(totals).tolist()
        self._left = left
        self._right = right
        self._totals = totals.T.copy()
        self._smaller = min_child_size.take(valid_splits)
        self._places = nonempty_bins.take(valid_splits)
        self._firsts = feature_offsets.tolist()
        self._first_bins = bin_offsets.tolist()
        self._stretches = valid_splits.searchsorted(segment_offsets).tolist()

    def best(self, node_idx: int, rules: SplitRules) -> int | None:
        """Return the index of a node's best split, or None if no split reduces impurity.

        ``rules`` may be stricter than those used to build the candidates: fewer features or a larger minimum leaf size.
        """
        start = self._stretches[self._firsts[node_idx]]
        end = self._stretches[self._firsts[node_idx] + rules.features_per_node]
        if start == end:
            return None
        losses = self._after[start:end]
        best_idx = int(losses.argmin())
        if self._smaller[start + best_idx] < rules.min_leaf:
            losses = np.where(
                self._smaller[start:end] >= rules.min_leaf, losses, np.inf
            )
            best_idx = int(losses.argmin())
        return (
            start + best_idx
            if losses[best_idx] < self._before[node_idx] * (1 - _MIN_GAIN)
            else None
        )

    def nodes(self, node_idx: int, node_id: int, split_idx: int | None) -> Nodes:
        """Return the split node and its two children, or a single leaf if ``split_idx`` is None."""
        if split_idx is None:
            return {node_id: Node(self._totals[node_idx])}
        segment = bisect_right(self._stretches, split_idx) - 1
        node = Node(
            self._totals[node_idx],
            self._features[segment],
            int(self._places[split_idx]) - self._first_bins[segment],
        )
        left = Node(self._left[:, split_idx].copy())
        right = Node(self._right[:, split_idx].copy())
        return {node_id: node, 2 * node_id: left, 2 * node_id + 1: right}
