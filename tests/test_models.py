"""Test the classifiers on small synthetic datasets with known expected results."""

import threading
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import table
from wirekind.errors import InputError
from wirekind.models import svm
from wirekind.models.base import FoldTask
from wirekind.models.forest import (
    SEARCH_SPACE,
    SMALL_FOREST_SPACE,
    ForestHyperparameters,
    ForestTrainer,
)
from wirekind.models.search import cross_validate, tune
from wirekind.models.svm import KernelMap, SvmHyperparameters, SvmTrainer
from wirekind.operators.features import Scaler
from wirekind.operators.metrics import fold_summary
from wirekind.scratch import stage
from wirekind.sources.tables import create_small_df

FEATURE_COLUMNS = ("x", "y", "flat")
POINTS_SCHEMA = "source_file string, frame_number bigint, x double, y double, flat int, label string"
FOREST = ForestTrainer(features=FEATURE_COLUMNS)
SVM = SvmTrainer(features=FEATURE_COLUMNS, components=64)
FEW_TREES = ForestHyperparameters(n_estimators=8)
NARROW_KERNEL = SvmHyperparameters(c=10.0, gamma=1.0)
STUMP_NODES = [
    ("x", 0.5, 1, 2, None),
    (None, None, None, None, [0.5, 0.5]),
    (None, None, None, None, [0.0, 1.0]),
]


@pytest.fixture(scope="module")
def rings(spark):
    """Return two concentric, imbalanced classes that are not linearly separable. y has a much larger scale than x."""
    rng = np.random.default_rng(0)
    rows = []
    for frame_number, angle in enumerate(rng.uniform(0, 2 * np.pi, 900)):
        label, radius = (
            ("inner", rng.uniform(0, 1))
            if frame_number % 6 == 0
            else ("outer", rng.uniform(2, 3))
        )
        rows.append(
            (
                "a.pcap",
                frame_number,
                radius * np.cos(angle),
                1e4 * radius * np.sin(angle),
                7,
                label,
            )
        )
    return create_small_df(spark, rows, POINTS_SCHEMA)


@pytest.mark.parametrize(
    ("trainer", "setting"),
    [(FOREST, FEW_TREES), (SVM, NARROW_KERNEL)],
    ids=["forest", "svm"],
)
def test_fit_accepts_single_class_and_rejects_empty_input(rings, trainer, setting):
    model = trainer.fit(rings.where("label = 'inner'"), setting)
    assert collect_sorted_rows(
        model.score(rings).select("predicted", "probabilities").distinct()
    ) == [("inner", [1.0])]
    with pytest.raises(InputError):
        trainer.fit(rings.limit(0), setting)


@pytest.mark.parametrize(
    ("trainer", "setting"),
    [
        (FOREST, FEW_TREES),
        (replace(SVM, probabilities=False), SvmHyperparameters(1.0, None)),
    ],
    ids=["forest", "svm"],
)
def test_class_weights_favour_minority_class_where_classes_overlap(
    spark, trainer, setting
):
    samples = [(1.0, "rare")] * 30 + [(1.0, "common")] * 90 + [(0.0, "common")] * 600
    df = create_small_df(
        spark,
        [("a.pcap", n, x, x, 7, label) for n, (x, label) in enumerate(samples)],
        POINTS_SCHEMA,
    )
    for class_weighted, expected_label in ((True, "rare"), (False, "common")):
        model = replace(trainer, class_weighted=class_weighted).fit(df, setting)
        assert model.score(df).first().predicted == expected_label


def test_saved_forest_loads_as_pipeline_model(spark, rings, tmp_path):
    df = rings.withColumnRenamed("x", "x.max")
    model = replace(FOREST, features=("x.max", "y")).fit(df, FEW_TREES)
    model.save(spark, str(tmp_path / "forest"))
    pipeline_rows = PipelineModel.load(str(tmp_path / "forest")).transform(df).collect()
    actual = [
        (row.frame_number, row.predicted, row.probability.toArray().tolist())
        for row in pipeline_rows
    ]
    assert sorted(actual) == collect_sorted_rows(
        model.score(df), "frame_number", "predicted", "probabilities"
    )


def test_node_id_cache_does_not_change_deep_forest_predictions(rings):
    noise_df = rings.selectExpr(
        "* EXCEPT (label)", "string(pmod(hash(frame_number), 2)) AS label"
    )
    params = ForestHyperparameters(n_estimators=2, max_depth=None)
    cached_model, uncached_model = (
        replace(FOREST, cached_depth=depth).fit(noise_df, params) for depth in (10, 30)
    )
    assert (
        cached_model.forest.getCacheNodeIds(),
        uncached_model.forest.getCacheNodeIds(),
    ) == (True, False)
    assert cached_model.forest.totalNumNodes > 200
    assert_same_rows(cached_model.score(noise_df), uncached_model.score(noise_df))


def test_forest_is_independent_of_row_order_within_partition(rings):
    sorted_dfs = (
        rings.coalesce(1).sortWithinPartitions("frame_number", ascending=ascending)
        for ascending in (True, False)
    )
    ascending_model, descending_model = (
        FOREST.fit(stage(df), FEW_TREES) for df in sorted_dfs
    )
    assert_same_rows(ascending_model.score(rings), descending_model.score(rings))


def test_fit_evaluates_input_once(spark, rings):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda x: call_count.add(1) or x, "double")
    FOREST.fit(rings.withColumn("x", counting_udf("x")), ForestHyperparameters(4, 3))
    assert call_count.value == 900


def test_reducing_bins_does_not_change_root_only_trees(rings, monkeypatch):
    params = ForestHyperparameters(
        n_estimators=30, min_samples_split=800, max_samples=0.5
    )
    optimized = FOREST.fit(rings, params)
    monkeypatch.setattr("wirekind.models.forest._ONLY_ROOTS", {})
    baseline = FOREST.fit(rings, params)
    assert [
        (model.forest.getMaxBins(), model.forest.totalNumNodes)
        for model in (optimized, baseline)
    ] == [(2, 30), (256, 30)]
    assert optimized.score(rings).first().probabilities == pytest.approx(
        baseline.score(rings).first().probabilities, abs=1e-12
    )


def test_search_schedules_longest_fits_first(rings):
    root_only = ForestHyperparameters(20, min_samples_split=5000)
    shallow = ForestHyperparameters(8, 3)
    deep = ForestHyperparameters(4, None)
    tasks = [FoldTask(params, 0) for params in (root_only, deep, shallow)]
    results = []
    folds_df = rings.selectExpr("*", "int(frame_number DIV 6 % 2) AS fold")
    replace(FOREST, parallelism=1).fit_folds(folds_df, tasks, 1, results.extend)
    assert [result.fit.setting for result in results] == [deep, shallow, root_only]


def test_fits_run_sequentially_when_memory_budget_is_exceeded(rings, monkeypatch):
    def fit_folds():
        thread_ids, confusions = set(), {}

        def record_results(results):
            thread_ids.add(threading.get_ident())
            confusions.update({result.fit: result.confusion for result in results})

        folds_df = rings.selectExpr("*", "int(frame_number DIV 6 % 2) AS fold")
        FOREST.fit_folds(
            folds_df,
            [FoldTask(ForestHyperparameters(4, 3), fold) for fold in range(2)],
            1,
            record_results,
        )
        return len(thread_ids), confusions

    thread_count, confusions = fit_folds()
    monkeypatch.setattr("wirekind.models.forest._CACHED_BYTES_PER_CORE", 1)
    assert thread_count == 2 and fit_folds() == (1, confusions)


def test_fourier_features_approximate_rbf_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    mapped = KernelMap.draw(
        Scaler(FEATURE_COLUMNS, [0.0] * 3, [1.0] * 3),
        gamma=0.3,
        components=20_000,
        seed=0,
    )(points)[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        mapped @ mapped.T, np.exp(-0.3 * squared_distances), atol=0.03
    )


def test_kernel_map_peak_memory_is_close_to_output_size():
    points = np.random.default_rng(1).normal(size=(10_001, 3))
    kernel_map = KernelMap.draw(
        Scaler(FEATURE_COLUMNS, [0.0] * 3, [1.0] * 3), gamma=0.3, components=256, seed=0
    )
    tracemalloc.start()
    mapped, (_, peak_bytes) = kernel_map(points), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.2 * mapped.nbytes
    fourier_features = np.cos(
        points @ kernel_map.frequencies + kernel_map.phases
    ) * np.sqrt(2 / 256)
    np.testing.assert_allclose(
        mapped,
        np.column_stack([fourier_features, np.ones(len(points))]),
        rtol=0,
        atol=1e-6,
    )


def test_newton_solver_converges_with_very_large_c(rings):
    model = replace(SVM, probabilities=False).fit(
        rings, SvmHyperparameters(c=10_000.0, gamma=1.0)
    )
    assert model.converged
    assert model.score(rings).where("predicted != label").isEmpty()


def test_held_out_rows_are_mapped_once_per_kernel_across_c_values(spark, rings):
    folds_df = rings.selectExpr("*", "int(frame_number DIV 6 % 3) AS fold")
    training_data = svm._TrainingData(SVM, folds_df, "fold")
    mapped_count = spark.sparkContext.accumulator(0)

    class CountingKernelMap(KernelMap):
        def __call__(self, features):
            mapped_count.add(len(features))
            return super().__call__(features)

    tasks = [FoldTask(SvmHyperparameters(c, 0.01), 0) for c in (0.01, 100.0)]
    models = [
        replace(model, kernel_map=CountingKernelMap(**vars(model.kernel_map)))
        for model in training_data.fit(tasks, 0)
    ]
    results = training_data.held_out_results(dict(zip(tasks, models, strict=True)))
    assert mapped_count.value == 300
    for model, result in zip(models, results, strict=True):
        assert result.confusion == Counter(
            collect_sorted_rows(
                model.score(folds_df.where("fold = 0")), "label", "predicted"
            )
        )


def test_fit_reports_non_convergence_at_iteration_limit(rings):
    search = tune(
        replace(
            SVM,
            c_values=(1e-9, 100.0),
            gamma_values=(1.0,),
            max_scans=3,
            probabilities=False,
        ),
        rings,
    )
    assert ([trial.converged for trial in search.trials], search.model.converged) == (
        [True, False],
        False,
    )
    assert not replace(SVM, max_calibration_steps=2).fit(rings, NARROW_KERNEL).converged


def test_trainers_default_to_full_search_spaces():
    candidates = ForestTrainer().settings(seed=42)
    assert len(set(candidates)) == 40
    assert (
        candidates
        == ForestTrainer().settings(seed=42)
        != ForestTrainer().settings(seed=43)
    )
    assert all(
        getattr(params, name) in values
        for params in candidates
        for name, values in SEARCH_SPACE.items()
    )
    assert min(map(len, SMALL_FOREST_SPACE.values())) >= 2
    assert all(
        set(SMALL_FOREST_SPACE[name]) <= set(values)
        for name, values in SEARCH_SPACE.items()
    )
    assert len(ForestTrainer({"max_depth": (5, 10)}).settings(seed=0)) == 2
    grid = SvmTrainer().settings(seed=42)
    assert (len(grid), grid[0], grid[-1]) == (
        169,
        SvmHyperparameters(0.01, 0.00001),
        SvmHyperparameters(10_000, 10),
    )


def test_search_selects_best_scoring_kernel(spark, rings):
    search = tune(
        replace(
            SVM, c_values=(10.0,), gamma_values=(None, 1.0, 1.0), probabilities=False
        ),
        rings,
    )
    leaderboard = collect_sorted_rows(
        search.leaderboard(spark),
        "setting_no",
        "rank_test_score",
        "is_best",
        "size(fold_scores)",
    )
    assert leaderboard == [(1, 3, False, 3), (2, 1, True, 3), (3, 1, False, 3)]
    assert search.model.score(rings).where("predicted != label").isEmpty()


@pytest.mark.parametrize(
    ("trainer", "setting"),
    [(FOREST, FEW_TREES), (SVM, NARROW_KERNEL)],
    ids=["forest", "svm"],
)
def test_cross_validation_does_not_leak_held_out_fold(rings, trainer, setting):
    noise_df = rings.limit(120).selectExpr(
        "* EXCEPT (label)", "string(pmod(hash(frame_number), 2)) AS label"
    )
    summary = fold_summary(
        cross_validate(trainer, setting, noise_df, folds=3)
    ).collect()
    assert [(row.folds, row.mean_score < 0.65) for row in summary] == [(3, True)] * 3
