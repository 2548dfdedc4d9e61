"""Tests for vectorized leaf lookup in forest scoring, using synthetic data."""

from types import SimpleNamespace

import numpy as np
import pytest

from wirekind.models.binned_forest import BinnedForest
from wirekind.models.block_forest import Binning
from wirekind.models.tree_nodes import (
    ROOT_NODE_ID,
    SplitRules,
    Tree,
    build_bin_bitmasks,
)

BINNING = Binning(
    [np.arange(size - 1) + 0.5 for size in (1, 2, 40, 256)], np.array([0.7, 1.9])
)


def random_values(num_rows: int, seed: int) -> np.ndarray:
    return (
        np.random.default_rng(seed)
        .integers(0, BINNING.bins, (num_rows, 4))
        .astype(float)
    )


def build_tree(depth: int, tree_id: int = 0) -> tuple[SplitRules, Tree]:
    codes = 2 * BINNING.bins_of(random_values(9000, 0)) + np.random.default_rng(
        1
    ).integers(0, 2, 9000)
    rules = SplitRules(BINNING.bins, BINNING.weights, depth, 3, 1, 1.0, "gini", 0)
    return rules, rules.finish(
        rules.subtree(codes, rules.sample(tree_id, 0, 9000), tree_id, ROOT_NODE_ID)
    )


@pytest.mark.parametrize("depth", [0, 4, 9, 30])
def test_bitmask_leaf_lookup_matches_tree_traversal(depth):
    _, tree = build_tree(depth)
    for num_rows in (1, 64, 1001):
        bins = BINNING.bins_of(random_values(num_rows, 2))
        actual = tree.leaves_by_bits(
            build_bin_bitmasks(bins, BINNING.bins),
            np.cumsum([0, *BINNING.bins]),
            num_rows,
        )
        np.testing.assert_equal(actual, tree.leaves(bins))


def test_forest_uses_traversal_only_for_large_trees(monkeypatch):
    (rules, large_tree), small_trees = build_tree(30), [
        build_tree(8, tree_id)[1] for tree_id in range(4)
    ]
    trees = [large_tree, *small_trees]
    values = random_values(500, 2)
    traversed_tree_sizes = []
    original_leaves = Tree.leaves
    weighted_counts = [
        tree.counts[tree.leaves(BINNING.bins_of(values))] * BINNING.weights
        for tree in trees
    ]
    monkeypatch.setattr(
        Tree,
        "leaves",
        lambda tree, bins: traversed_tree_sizes.append(len(tree.left))
        or original_leaves(tree, bins),
    )
    actual = BinnedForest(
        SimpleNamespace(value=trees), rules, BINNING, {}
    ).probabilities(values)
    np.testing.assert_allclose(
        actual,
        np.mean(
            [counts / counts.sum(axis=1, keepdims=True) for counts in weighted_counts],
            axis=0,
        ),
    )
    assert traversed_tree_sizes == [len(large_tree.left)]
