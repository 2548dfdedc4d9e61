"""Test training multiple forests jointly on a single block. Uses synthetic data."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.support.compare import collect_sorted_rows
from wirekind.models.base import FoldTask
from wirekind.models.forest import ForestHyperparameters, ForestTrainer
from wirekind.models.tree_nodes import ROOT_NODE_ID, SplitRules
from wirekind.models.whole_trees import SortedBlock
from wirekind.scratch import stage

BINS = [2, 3, 5, 64, 64, 200]
RULES = SplitRules(BINS, np.array([0.6, 1.7, 2.1]), 30, 3, 20, 0.7, "gini", 5)


def sorted_codes(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    bins = np.array([rng.integers(0, num_bins, num_rows) for num_bins in BINS])
    labels = np.digitize(
        20 * bins[0] + 9 * bins[2] + bins[3] + rng.normal(0, 4, num_rows), [45, 80]
    )
    codes = np.uint16(3 * bins + labels)
    return codes.take(np.lexsort(codes[::-1]), axis=1)


@pytest.mark.parametrize("size", [1, 40, 20_000])
@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_jointly_grown_trees_match_individually_grown_trees(size, criterion):
    codes = sorted_codes(size)
    rules = replace(RULES, criterion=criterion)
    overrides = [
        {},
        {"features_per_node": 2},
        {"min_leaf": 900},
        {"max_depth": 3, "min_leaf": 1},
        {"max_depth": 0},
    ]
    forests = [
        (replace(rules, **override), num_trees)
        for override, num_trees in zip(overrides, [3, 5, 4, 2, 1])
    ]
    trees = {
        (forest_id, tree_id): tree
        for forest_id, tree_id, tree in SortedBlock(codes, BINS, 3).grow(
            forests, range(5)
        )
    }
    assert sorted(trees) == [
        (forest_id, tree_id)
        for forest_id, (_, num_trees) in enumerate(forests)
        for tree_id in range(num_trees)
    ]
    for (forest_id, tree_id), tree in trees.items():
        forest_rules = forests[forest_id][0]
        expected = forest_rules.finish(
            forest_rules.subtree(
                codes, forest_rules.sample(tree_id, 0, size), tree_id, ROOT_NODE_ID
            )
        )
        np.testing.assert_equal(tree._asdict(), expected._asdict())


def test_shallower_forest_computes_no_extra_histograms(monkeypatch):
    block = SortedBlock(sorted_codes(20_000), BINS, 3)
    calls = []
    original_histograms = SortedBlock._histograms
    monkeypatch.setattr(
        SortedBlock,
        "_histograms",
        lambda *args: calls.append(1) or original_histograms(*args),
    )
    list(block.grow([(RULES, 2)], range(2)))
    baseline_calls = len(calls)
    list(block.grow([(RULES, 2), (replace(RULES, max_depth=5), 2)], range(2)))
    assert len(calls) == 2 * baseline_calls > 0


def test_search_batches_results_by_sample_rate_and_matches_individual_fits(spark):
    features_df = spark.range(3000).selectExpr(
        "int(id % 2) fold", "randn(1) x", "randn(99) y", "randn(7) blur"
    )
    labelled_df = stage(
        features_df.selectExpr("*", "if(x + y + blur / 3 > 0, 'hub', 'plug') AS label")
    )
    trainer = ForestTrainer(features=("x", "y"), max_mllib_rows=0)
    batches = []
    candidates = [
        ForestHyperparameters(4, 8),
        ForestHyperparameters(2, 3, "log2", 30),
        ForestHyperparameters(3, 8, max_samples=0.5),
    ]
    trainer.fit_folds(
        labelled_df, [FoldTask(params, 1) for params in candidates], 1, batches.append
    )
    assert sorted(map(len, batches)) == [1, 2]
    for task, confusion, _ in (result for batch in batches for result in batch):
        expected_df = trainer.fit(
            labelled_df.where("fold != 1"), task.setting, 1
        ).score(labelled_df.where("fold = 1"))
        assert confusion == Counter(
            collect_sorted_rows(expected_df, "label", "predicted")
        )
