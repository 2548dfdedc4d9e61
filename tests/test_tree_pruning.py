"""Test that pre-pruning skips subtrees that would collapse into a single leaf. Uses synthetic data."""

import numpy as np
import pytest

from wirekind.models.tree_nodes import ROOT_NODE_ID, Node, SplitRules


class _UnprunedSplitRules(SplitRules):
    def may_split(self, node_id: int, node: Node) -> bool:
        return (
            node_id.bit_length() <= self.max_depth and np.count_nonzero(node.counts) > 1
        )


@pytest.mark.parametrize(
    "counts, weights, expected",
    [
        ([9000, 49, 0], [1, 1, 1], False),
        ([9000, 50, 0], [1, 1, 1], True),
        ([9000, 34, 33], [1, 1, 1], True),
        ([9000, 10, 0], [1, 9, 1], True),
        ([9000, 90, 0], [10, 1, 1], False),
    ],
)
def test_node_splits_only_if_a_leaf_could_predict_another_class(
    counts, weights, expected
):
    rules = SplitRules([2], np.array(weights, float), 30, 1, 100, 1.0, "gini", 0)
    assert rules.may_split(2, Node(np.array(counts, float))) is expected


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_pre_pruning_does_not_change_final_trees(criterion):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 32, (4, 20_000))
    labels = np.where(rng.random(20_000) < 0.01, 2, bins[0] + bins[1] > 40)
    codes = 3 * bins + labels
    rule_args = ([32] * 4, np.array([0.6, 1.7, 2.1]), 30, 2, 40, 0.8, criterion, 5)
    pruned_rules = SplitRules(*rule_args)
    unpruned_rules = _UnprunedSplitRules(*rule_args)
    for tree_id in range(4):
        actual, expected = (
            rules.subtree(
                codes, rules.sample(tree_id, 0, 20_000), tree_id, ROOT_NODE_ID
            )
            for rules in (pruned_rules, unpruned_rules)
        )
        np.testing.assert_equal(
            pruned_rules.finish(actual)._asdict(),
            unpruned_rules.finish(expected)._asdict(),
        )
        assert len(actual) < 0.7 * len(expected)
