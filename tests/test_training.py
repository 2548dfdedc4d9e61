"""Test the training queries and jobs on the supplied traffic, evaluating on held-out rows."""

import inspect
import json
import re

import numpy as np
import pytest

from tests.support.compare import macro_f1, run_sql
from wirekind.jobs.selection import TrainingPlan
from wirekind.plans.catalog import discover_queries
from wirekind.schema import FEATURE_COLUMNS
from wirekind.sources.tables import read_table


def query_param(name: str, scale: str, *values, quick: bool = False):
    return pytest.param(*values, marks=pytest.mark.query(name, scale, quick), id=name)


@pytest.mark.parametrize(
    "least_f1",
    [
        query_param("forest_fit", "sf0.01", 0.8),
        query_param("deep_forest_fit", "sf0.01", 0.9),
        query_param("svm_fit", "sf0.01", 0.8),
        query_param("linear_svm_fit", "sf0.01", 0.7),
    ],
)
def test_fitted_models_meet_min_f1_on_test_split(result, tables, least_f1):
    predictions = result.to_pandas()
    assert len(predictions) == run_sql("label_packets", tables).num_rows
    assert macro_f1(predictions[predictions.split == "test"]) >= least_f1


@pytest.mark.query("svm_probabilities", "sf0.01")
def test_svm_probabilities_are_calibrated(result):
    test_df = result.to_pandas().query("split == 'test'")
    classes = test_df.classes.iloc[0]
    probabilities = np.stack(test_df.probabilities)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert list(classes) == sorted(set(test_df.label))
    assert list(classes[probabilities.argmax(axis=1)]) == list(test_df.prediction)
    assert macro_f1(test_df) >= 0.8
    assert test_df.confidence.mean() == pytest.approx(
        (test_df.label == test_df.prediction).mean(), abs=0.05
    )


@pytest.mark.query("feature_importance", "sf0.001")
def test_feature_importances_sum_to_one(result):
    importances = result.to_pandas()
    assert importances.importance.sum() == pytest.approx(1)
    assert importances.sort_values("importance_rank").importance.is_monotonic_decreasing
    assert tuple(importances.sort_values("feature_position").feature) == FEATURE_COLUMNS


@pytest.mark.parametrize(
    ("settings", "folds"),
    [query_param("svm_grid_search", "sf0.001", 4, 3, quick=True)],
)
def test_grid_search_ranks_candidates_by_mean_fold_score(result, settings, folds):
    cv_results = result.to_pandas()
    scores = np.stack(cv_results.fold_scores)
    assert scores.shape == (settings, folds)
    np.testing.assert_allclose(
        cv_results[["mean_test_score", "std_test_score"]].T,
        [scores.mean(1), scores.std(1)],
    )
    assert cv_results[cv_results.is_best].setting_no.tolist() == [
        cv_results.mean_test_score.argmax() + 1
    ]


@pytest.mark.query("forest_depth_curve", "sf0.001")
def test_deeper_forests_score_better(result):
    curve = result.to_pandas().sort_values("max_depth").mean_f1_macro
    assert curve.is_monotonic_increasing and curve.iloc[-1] > 0.8


@pytest.mark.query("cross_validate_model", "sf0.01")
def test_cross_validated_forests_meet_min_score(result):
    summary = result.to_pandas()
    assert sorted(summary.metric) == ["accuracy", "macro_f1", "weighted_f1"]
    assert np.stack(summary.fold_scores).shape == (3, 5)
    assert summary.mean_score.min() >= 0.8


@pytest.mark.query("model_save_load", "sf0.001")
def test_loaded_model_predictions_match_fitted_model(result, tiny_tables):
    assert (
        result["same_as_fitted"].to_pylist()
        == [True] * run_sql("scoring_features", tiny_tables).num_rows
    )


def test_named_queries_default_to_full_hyperparameter_search():
    for name, query in discover_queries().items():
        if trainer_param := inspect.signature(query).parameters.get("trainer"):
            assert len(trainer_param.default.settings(seed=0)) == (
                169 if "svm" in name else 40
            )
