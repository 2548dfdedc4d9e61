"""Base interfaces and shared utilities for classifiers and trainers."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, ClassVar, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirekind.functions.probabilities import argmax_class
from wirekind.functions.sql import literal
from wirekind.models.evaluator import Confusion
from wirekind.operators.features import feature_array


class Classifier(ABC):
    """A fitted model with the ordered names of its ``classes`` and ``features``."""

    kind: ClassVar[str]
    classes: Sequence[str]
    features: Sequence[str]

    # False if training reached its iteration limit before converging.
    converged = True

    @property
    def has_probabilities(self) -> bool:
        return True

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``, ``classes`` and ``probabilities`` (null if the model does not provide probabilities)."""
        class_names = F.expr(f"array({', '.join(map(literal, self.classes))})")
        probabilities_sql = (
            "class_scores" if self.has_probabilities else "CAST(NULL AS array<double>)"
        )
        return (
            self.with_class_scores(df)
            .withColumn("classes", class_names)
            .withColumns(
                {
                    "predicted": argmax_class(scores="class_scores"),
                    "probabilities": F.expr(probabilities_sql),
                }
            )
            .drop("class_scores")
        )

    @abstractmethod
    def with_class_scores(self, df: DataFrame) -> DataFrame:
        """Add ``class_scores`` with one score per class. The highest-scoring class is the prediction."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted parameters to a new ``path``."""

    @classmethod
    @abstractmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        classes: Sequence[str],
        features: Sequence[str],
    ) -> "Classifier":
        """Load a model written by ``save``."""


class Hyperparameters(Protocol):
    def params(self) -> dict[str, Any]:
        """Return the hyperparameters keyed by their logged names."""


class FoldTask(NamedTuple):
    """A hyperparameter setting to fit with one cross-validation fold held out."""

    setting: Hyperparameters
    fold: int


class FoldResult(NamedTuple):
    """The evaluation result of a fit on its held-out fold."""

    fit: FoldTask
    confusion: Confusion
    converged: bool = True


type FoldReport = Callable[[Sequence[FoldResult]], None]


class Trainer(Protocol):
    """A model type and its hyperparameter search space. Input DataFrames have the feature columns and a ``label``."""

    model_type: ClassVar[str]
    setting_schema: ClassVar[str]
    features: Sequence[str]
    folds: int

    def describe(self) -> dict[str, Any]:
        """Return the search space and budget for logging."""

    def settings(self, seed: int) -> list[Hyperparameters]:
        """Return the candidate hyperparameter settings to evaluate."""

    def fit(self, df: DataFrame, setting: Hyperparameters, seed: int) -> Classifier:
        """Fit one hyperparameter setting on all rows of ``df``."""

    def fit_folds(
        self, df: DataFrame, tasks: Sequence[FoldTask], seed: int, report: FoldReport
    ) -> None:
        """Run ``tasks`` on data with a ``fold`` column, calling ``report`` from any thread as they complete."""


def as_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def as_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def map_feature_matrix(
    func: Callable[[np.ndarray], np.ndarray], features: Sequence[str]
) -> Column:
    """Apply a matrix-to-matrix function to the features of each Arrow batch. Other columns stay in the JVM."""

    @F.arrow_udf("array<double>")
    def apply(feature_vectors: pa.Array) -> pa.Array:
        return as_list_array(func(as_matrix(feature_vectors, len(features))))

    return apply(feature_array(features))


def run_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, max_workers: int
) -> list:
    """Map ``action`` over ``items`` in threads that submit Spark jobs concurrently. No item starts after a failure."""
    failed = threading.Event()

    def run_item(item: Any) -> Any:
        try:
            return None if failed.is_set() else action(item)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap once per item so that threads do not share job properties. The copied context carries the staging scope.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_item), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            failed.set()
