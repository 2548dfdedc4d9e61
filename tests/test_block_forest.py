"""Tests for random forest training on blocks of binned rows, using synthetic data."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from tests.support.compare import collect_sorted_rows
from wirekind.errors import InputError
from wirekind.models import block_forest
from wirekind.models.base import FoldTask, FoldResult
from wirekind.models.block_forest import Binning
from wirekind.models.forest import ForestHyperparameters, ForestTrainer
from wirekind.models.tree_nodes import ROOT_NODE_ID, Sample, SplitRules, find_long_runs
from wirekind.scratch import stage
from wirekind.sources.tables import create_small_df

PLANE, SIZE = ("x", "y", "flat"), 24_000
FOREST = ForestTrainer(features=PLANE)
FEW_TREES = ForestHyperparameters(n_estimators=5)


@pytest.fixture(scope="module")
def points(spark):
    """Generate three imbalanced classes with noisy decision boundaries."""
    x, y, noise = np.random.default_rng(0).normal(size=(3, SIZE))
    labels = np.where(
        np.hypot(x, y) + noise / 20 < 0.5,
        "camera",
        np.where(x + y + noise / 10 > 0.5, "hub", "plug"),
    )
    rows = zip(
        ["a.pcap"] * SIZE,
        range(SIZE),
        x.tolist(),
        y.tolist(),
        [7] * SIZE,
        labels.tolist(),
        strict=True,
    )
    schema = "source_file string, frame_number bigint, x double, y double, flat int, label string"
    return stage(create_small_df(spark, rows, schema))


@pytest.fixture
def no_mllib_fits(monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier,
        "_fit",
        lambda *_: pytest.fail("MLlib was given a large fit."),
    )


def assert_same_trees(actual, expected):
    for actual_tree, expected_tree in zip(actual, expected, strict=True):
        np.testing.assert_equal(actual_tree._asdict(), expected_tree._asdict())


def test_large_deep_forest_trains_without_mllib_fit(points, no_mllib_fits):
    model = FOREST.fit(
        points.where("frame_number >= 4000"), replace(FEW_TREES, max_depth=None)
    )
    holdout_pdf = model.score(points.where("frame_number < 4000")).toPandas()
    assert (holdout_pdf.predicted == holdout_pdf.label).mean() > 0.94
    assert [tree.counts[0].sum() for tree in model.binned.trees.value] == pytest.approx(
        [20_000] * 5, rel=0.03
    )
    assert max(tree.depth for tree in model.forest.trees) > 15
    assert model.forest.featureImportances.toArray() == pytest.approx(
        [0.5, 0.5, 0], abs=0.15
    )


@pytest.mark.parametrize(
    "setting",
    [
        ForestHyperparameters(3, None),
        ForestHyperparameters(2, 3, "log2", 900, max_samples=0.4),
    ],
)
def test_distributed_trees_match_local_trees_for_same_bootstrap_samples(
    points, setting
):
    class_counts = dict(collect_sorted_rows(points.groupBy("label").count()))
    blocks = replace(FOREST, block_rows=9000)._blocks(points, class_counts, 1)
    rules = blocks.binning.rules(FOREST.mllib_params(setting), 1)
    replicas = blocks.copies.collectAsMap()
    block_codes = [replicas[block_id * blocks.lanes].codes() for block_id in range(3)]
    codes = np.hstack(block_codes)
    offsets = np.cumsum([0, *(block.shape[1] for block in block_codes)])
    expected = []
    assert np.bincount(codes[0] % 3).tolist() == list(class_counts.values())
    for tree_id in range(setting.n_estimators):
        samples = [
            rules.sample(tree_id, block_id, block.shape[1])
            for block_id, block in enumerate(block_codes)
        ]
        row_indices = np.concatenate(
            [sample.rows + offset for sample, offset in zip(samples, offsets)]
        )
        combined_sample = Sample(
            row_indices, np.concatenate([sample.draws for sample in samples])
        )
        expected.append(
            rules.finish(rules.subtree(codes, combined_sample, tree_id, ROOT_NODE_ID))
        )
    assert_same_trees(
        replace(blocks, small_node=5000).grow(rules, setting.n_estimators), expected
    )


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_tree_matches_mllib_without_random_sampling(spark, criterion):
    rng = np.random.default_rng(1)
    weights = np.array([0.7, 1.3, 2.9])
    values = rng.integers(0, 12, (3000, 3)).astype(float)
    labels = np.digitize(values @ [1, -0.7, 0.4] + rng.normal(0, 2, 3000), [4, 8])
    rows = np.column_stack([values, labels, weights[labels]]).tolist()
    df = create_small_df(
        spark, rows, "a double, b double, c double, label double, weight double"
    )
    features_df = VectorAssembler(
        inputCols=["a", "b", "c"], outputCol="features"
    ).transform(df)
    params = {"maxDepth": 6, "minInstancesPerNode": 25, "impurity": criterion}
    mllib_model = RandomForestClassifier(
        numTrees=1, bootstrap=False, weightCol="weight", **params
    ).fit(features_df)

    binning = Binning(
        [
            block_forest._compute_bin_thresholds(column, weights[labels], 32)
            for column in values.T
        ],
        weights,
    )
    rules = SplitRules(binning.bins, weights, 6, 3, 25, 1.0, criterion, 0)
    bins = binning.bins_of(values)
    tree = rules.finish(
        rules.subtree(
            3 * bins + labels, Sample(np.arange(3000), np.ones(3000)), 0, ROOT_NODE_ID
        )
    )
    weighted_counts = tree.counts[tree.leaves(bins)] * weights
    expected = [
        row.probability.toArray()
        for row in mllib_model.transform(features_df).collect()
    ]
    assert len(tree.left) == mllib_model.totalNumNodes > 20
    np.testing.assert_allclose(
        weighted_counts / weighted_counts.sum(axis=1, keepdims=True),
        expected,
        atol=1e-12,
    )


@pytest.mark.parametrize("rate", [0.1, 1.0])
def test_bootstrap_counts_are_poisson_and_uncorrelated_across_trees_and_blocks(rate):
    rules = SplitRules([2], np.ones(2), 5, 1, 1, rate, "gini", -3)
    samples = [
        rules.sample(tree_id, block_id, 400_000)
        for tree_id, block_id in [(0, 0), (1, 0), (0, 1)]
    ]
    bootstrap_counts = np.array([np.bincount(*sample, 400_000) for sample in samples])
    np.testing.assert_allclose(bootstrap_counts.mean(axis=1), rate, rtol=0.02)
    np.testing.assert_allclose(
        np.cov(bootstrap_counts), rate * np.eye(3), atol=0.02 * rate
    )


def test_skewed_column_uses_all_bins():
    column = np.concatenate([np.full(9000, -1.0), np.arange(1000.0)])
    thresholds = block_forest._compute_bin_thresholds(column, np.ones(10_000), 256)
    assert (
        len(np.unique(thresholds)) == 255
        and thresholds[0] == -0.5
        and thresholds[-1] > 950
    )


def test_trees_are_invariant_to_row_order_and_partitioning_given_same_bins(points):
    trainer = replace(FOREST, class_weighted=False)
    input_dfs = (points, stage(points.repartition(5)))
    assert_same_trees(
        *(trainer.fit(df, FEW_TREES).binned.trees.value for df in input_dfs)
    )


def test_rejects_invalid_features_and_hyperparameters(points):
    with pytest.raises(InputError, match="finite"):
        FOREST.fit(
            points.selectExpr("* EXCEPT (x)", "if(frame_number = 5, NULL, x) AS x"),
            FEW_TREES,
        )
    with pytest.raises(ValueError, match="No forest"):
        FOREST.fit(points, replace(FEW_TREES, max_samples=1.5))


def test_cross_validation_bins_each_fold_once_and_matches_standalone_fit(
    points, monkeypatch, no_mllib_fits
):
    folds_df = points.selectExpr("*", "int(frame_number % 2) AS fold")
    binned_row_counts = []
    results = []
    tasks = [
        FoldTask(ForestHyperparameters(3, depth), fold)
        for depth in (2, 8)
        for fold in range(2)
    ]
    original_blocks_of = block_forest.Blocks.of
    monkeypatch.setattr(
        block_forest.Blocks,
        "of",
        lambda *args: binned_row_counts.append(args[1]) or original_blocks_of(*args),
    )
    FOREST.fit_folds(folds_df, tasks, 1, results.extend)
    assert binned_row_counts == [SIZE // 2] * 2 and len(results) == 4
    standalone_df = FOREST.fit(folds_df.where("fold != 1"), tasks[-1].setting, 1).score(
        folds_df.where("fold = 1")
    )
    assert (
        FoldResult(
            tasks[-1], Counter(collect_sorted_rows(standalone_df, "label", "predicted"))
        )
        in results
    )


def test_run_length_histogram_matches_row_wise_histogram():
    codes = np.random.default_rng(2).integers(0, 8, (2, 30_000))
    codes[0].sort()
    rules = SplitRules([4, 4], np.ones(2), 5, 2, 1, 1.0, "gini", 0)
    runs = find_long_runs(codes)
    bootstrap_sample = rules.sample(0, 0, 30_000)
    assert list(runs) == [0]
    for sample in (
        bootstrap_sample,
        bootstrap_sample.where(np.isin(codes[0, bootstrap_sample.rows], [1, 2, 5])),
    ):
        np.testing.assert_equal(
            rules.histogram(codes, sample, [1, 0], runs),
            rules.histogram(codes, sample, [1, 0]),
        )
