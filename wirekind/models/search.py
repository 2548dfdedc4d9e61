"""Cross-validation and resumable hyperparameter search for any trainer."""

import json
import statistics
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wirekind.models.base import (
    Classifier,
    FoldTask,
    FoldResult,
    Hyperparameters,
    Trainer,
)
from wirekind.models.evaluator import f1_score
from wirekind.operators.sampling import assign_ordered_folds, assign_stratified_folds
from wirekind.schema import FRAME_KEY
from wirekind.scratch import stage
from wirekind.sources.tables import create_small_df

FOLD_CONFUSION_SCHEMA = "fold int, label string, predicted string, pairs bigint"


class FoldScore(NamedTuple):
    """The F1 score of one hyperparameter setting on one fold. ``params`` is the setting serialized as JSON."""

    params: str
    fold: int
    score: float
    converged: bool


class FoldScoreStore:
    """In-memory store for the fold scores of one search. Use a run journal's store to persist them across processes."""

    def __init__(self, scores: Sequence[FoldScore] = ()):
        self._scores = {(score.params, score.fold): score for score in scores}

    def get(self, setting: Hyperparameters, fold: int) -> FoldScore | None:
        return self._scores.get((params_to_json(setting), fold))

    def add(self, scores: Sequence[FoldScore]) -> None:
        self._scores.update({(score.params, score.fold): score for score in scores})


@dataclass(frozen=True)
class Trial:
    """A hyperparameter setting, its F1 score on each fold, and whether every fold's fit converged."""

    setting: Hyperparameters
    fold_scores: list[float]
    converged: bool

    @property
    def score(self) -> float | None:
        return statistics.fmean(self.fold_scores) if self.fold_scores else None


@dataclass(frozen=True)
class SearchResult:
    trainer: Trainer
    trials: list[Trial]

    @property
    def best(self) -> Trial:
        """The highest-scoring trial. Ties go to the earliest trial."""
        return max(self.trials, key=lambda trial: trial.score)

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        best_trial = self.best
        rows = [
            (
                setting_no,
                *trial.setting.params().values(),
                trial.fold_scores,
                trial.score,
                statistics.pstdev(trial.fold_scores),
                1 + sum(other.score > trial.score for other in self.trials),
                trial is best_trial,
            )
            for setting_no, trial in enumerate(self.trials, 1)
        ]
        schema = f"""
            setting_no int, {self.trainer.setting_schema}, fold_scores array<double>, mean_test_score double,
            std_test_score double, rank_test_score int, is_best boolean"""
        return create_small_df(spark, rows, schema)


@dataclass(frozen=True)
class TunedModel(SearchResult):
    """A search result together with the model refitted using the best hyperparameters."""

    model: Classifier


def params_to_json(setting: Hyperparameters) -> str:
    return json.dumps(setting.params())


def search(
    trainer: Trainer,
    rows: DataFrame,
    seed: int = 42,
    key: Sequence[str] = FRAME_KEY,
    average: str = "macro",
    score_store: FoldScoreStore | None = None,
) -> SearchResult:
    """Evaluate the trainer's hyperparameter settings by F1 score on the same stratified folds.

    Only fold tasks missing from ``score_store`` are run, and each score is stored as its task completes. Settings and
    folds are deterministic given the seed and row keys, so a resumed search matches an uninterrupted one. A trainer
    with a single setting may have zero folds, in which case nothing is fitted.
    """
    score_store, settings, folds = (
        score_store or FoldScoreStore(),
        trainer.settings(seed),
        range(trainer.folds),
    )
    if not settings or (len(settings) > 1 and not folds):
        raise ValueError(
            "A search needs a setting to try, and folds to choose among several."
        )

    def record_scores(results: Sequence[FoldResult]) -> None:
        scored = (
            (task, f1_score(confusion, average), converged)
            for task, confusion, converged in results
        )
        score_store.add(
            [
                FoldScore(params_to_json(task.setting), task.fold, *outcome)
                for task, *outcome in scored
            ]
        )

    tasks = dict.fromkeys(
        FoldTask(setting, fold) for setting in settings for fold in folds
    )
    if pending := [task for task in tasks if score_store.get(*task) is None]:
        trainer.fit_folds(
            stage(assign_stratified_folds(rows, trainer.folds, seed, key)),
            pending,
            seed,
            record_scores,
        )
    trials = []
    for setting in settings:
        fold_scores = [score_store.get(setting, fold) for fold in folds]
        trials.append(
            Trial(
                setting,
                [fold.score for fold in fold_scores],
                all(fold.converged for fold in fold_scores),
            )
        )
    return SearchResult(trainer, trials)


def tune(trainer: Trainer, rows: DataFrame, seed: int = 42, **options) -> TunedModel:
    """Run ``search``, then refit on all rows using the best hyperparameters."""
    result = search(trainer, rows, seed, **options)
    return TunedModel(
        trainer, result.trials, trainer.fit(rows, result.best.setting, seed)
    )


def cross_validate(
    trainer: Trainer,
    setting: Hyperparameters,
    rows: DataFrame,
    folds: int = 5,
    seed: int = 42,
    key: Sequence[str] = FRAME_KEY,
) -> DataFrame:
    """Return confusion counts by ``fold`` for one setting, with folds assigned in file and frame number order."""
    tasks = [FoldTask(setting, fold) for fold in range(folds)]
    results = []
    trainer.fit_folds(
        stage(assign_ordered_folds(rows, folds, key)), tasks, seed, results.extend
    )
    records = [
        (task.fold, *labels, count)
        for task, confusion, _ in results
        for labels, count in confusion.items()
    ]
    return create_small_df(rows.sparkSession, records, FOLD_CONFUSION_SCHEMA).coalesce(
        1
    )
