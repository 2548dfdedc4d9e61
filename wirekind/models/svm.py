"""Class-weighted support vector classifiers on scaled features.

An exact kernel SVM evaluates every pair of rows. The RBF kernel is therefore approximated with random
Fourier features (Rahimi and Recht, 2007), which gives a linear problem whose cost scales with the row count.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import product
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from wirekind.errors import InputError
from wirekind.models.base import (
    Classifier,
    FoldTask,
    FoldReport,
    FoldResult,
    as_list_array,
    as_matrix,
    map_feature_matrix,
    run_concurrently,
)
from wirekind.models.hinge import MAX_SCANS, Problem, Solution, fit_machines
from wirekind.operators.classes import (
    compute_balanced_weights,
    class_sizes,
    with_label_index,
)
from wirekind.operators.features import Scaler, feature_array
from wirekind.schema import FEATURE_COLUMNS
from wirekind.scratch import stage
from wirekind.sources.paths import SharedPath

# Default grid, log-spaced in half decades: C from 0.01 to 10,000 and gamma from 0.00001 to 10.
C_VALUES = tuple(10 ** (step / 2) for step in range(-4, 9))
GAMMA_VALUES = tuple(10 ** (step / 2) for step in range(-10, 3))

# Each task returns one matrix per class, so keep the task count low: one per core, within these row limits.
_MIN_ROWS_PER_TASK = 4_000
_MAX_ROWS_PER_TASK = 10_000_000

# Apply the kernel map in batches of this many rows so that intermediate results stay in the CPU cache.
_KERNEL_MAP_BATCH_ROWS = 128


@dataclass(frozen=True)
class SvmHyperparameters:
    """The margin violation penalty ``c`` and RBF kernel coefficient ``gamma``. A gamma of None is the linear kernel."""

    c: float = 100.0
    gamma: float | None = 0.01

    def params(self) -> dict[str, Any]:
        return {"svc__C": self.c, "svc__gamma": self.gamma}


@dataclass(frozen=True)
class KernelMap:
    """Scales features and maps them to a space in which dot products approximate the kernel."""

    means: np.ndarray
    scales: np.ndarray
    frequencies: np.ndarray | None = None
    phases: np.ndarray | None = None

    @classmethod
    def draw(
        cls, scaler: Scaler, gamma: float | None, components: int, seed: int
    ) -> "KernelMap":
        means = np.array(scaler.means)
        scales = np.array(
            [1 / stddev if stddev else 0.0 for stddev in scaler.deviations]
        )
        if gamma is None:
            return cls(means, scales)
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(0, math.sqrt(2 * gamma), (len(means), components))
        return cls(means, scales, frequencies, rng.uniform(0, 2 * math.pi, components))

    @property
    def width(self) -> int:
        return len(self.means if self.phases is None else self.phases) + 1

    def __call__(self, features: np.ndarray) -> np.ndarray:
        mapped = np.empty((len(features), self.width))
        for start in range(0, len(features), _KERNEL_MAP_BATCH_ROWS):
            rows = slice(start, start + _KERNEL_MAP_BATCH_ROWS)
            block = (features[rows] - self.means) * self.scales
            if self.phases is not None:
                block = block @ self.frequencies
                block += self.phases
                # A float32 cosine is several times faster, and its error is far below the kernel approximation error.
                block = np.cos(block, dtype=np.float32)
                block *= math.sqrt(2 / len(self.phases))
            mapped[rows, :-1], mapped[rows, -1] = block, 1
        return mapped


@dataclass(frozen=True)
class SvmModel(Classifier):
    """A fitted SVM. Probabilities require ``calibration``, which maps the margins and an intercept term to logits."""

    kind: ClassVar[str] = "svm"
    classes: Sequence[str]
    features: Sequence[str]
    kernel_map: KernelMap
    weights: np.ndarray
    calibration: np.ndarray | None = None
    converged: bool = True

    @property
    def has_probabilities(self) -> bool:
        return self.calibration is not None

    def with_class_scores(self, rows: DataFrame) -> DataFrame:
        predict_scores = partial(
            _predict_class_scores, self.kernel_map, self.weights, self.calibration
        )
        return rows.withColumn(
            "class_scores", map_feature_matrix(predict_scores, self.features)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = asdict(self.kernel_map) | {
            "weights": self.weights,
            "calibration": self.calibration,
        }
        payload = {
            name: array.tolist() for name, array in arrays.items() if array is not None
        }
        SharedPath(spark, path).write_json(payload | {"converged": self.converged})

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        classes: Sequence[str],
        features: Sequence[str],
    ) -> "SvmModel":
        arrays = {
            name: np.array(values)
            for name, values in SharedPath(spark, path).read_json().items()
        }
        weights = arrays.pop("weights")
        calibration = arrays.pop("calibration", None)
        converged = bool(arrays.pop("converged", True))
        return cls(
            classes, features, KernelMap(**arrays), weights, calibration, converged
        )


@dataclass(frozen=True)
class SvmTrainer:
    """Fits support vector classifiers over a grid of C and gamma. A gamma of None is the linear kernel.

    ``components`` is the number of Fourier features. If ``probabilities`` is set, ``fit`` also calibrates the model.
    A fit that is stopped by ``max_scans`` or ``max_calibration_steps`` returns a model with ``converged=False``.
    """

    model_type: ClassVar[str] = "SVC"
    setting_schema: ClassVar[str] = "svc_c double, svc_gamma double"

    c_values: Sequence[float] = C_VALUES
    gamma_values: Sequence[float | None] = GAMMA_VALUES
    folds: int = 3
    probabilities: bool = True
    class_weighted: bool = True
    scaled: bool = True
    components: int = 256
    max_scans: int = MAX_SCANS
    max_calibration_steps: int = 500
    features: Sequence[str] = FEATURE_COLUMNS

    def describe(self) -> dict[str, Any]:
        grid = {"svc__C": list(self.c_values), "svc__gamma": list(self.gamma_values)}
        return {
            "space": grid,
            "budget": len(self.c_values) * len(self.gamma_values),
            "folds": self.folds,
        }

    def settings(self, seed: int) -> list[SvmHyperparameters]:
        """Return the full hyperparameter grid. The seed is ignored."""
        return [
            SvmHyperparameters(c, gamma)
            for c, gamma in product(self.c_values, self.gamma_values)
        ]

    def fit(
        self,
        rows: DataFrame,
        setting: SvmHyperparameters = SvmHyperparameters(),
        seed: int = 42,
    ) -> SvmModel:
        """Fit on all rows. Probabilities come from a logistic regression on out-of-fold margins (Platt, 1999)."""
        # Hash the features so that duplicate rows share a fold and cannot leak into the out-of-fold margins.
        fold_expr = f"int(pmod(xxhash64(features, {seed:d}), {self.folds:d}))"
        training_data = _TrainingData(self, rows, fold_expr)
        held_out_folds = [None, *range(self.folds)] if self.probabilities else [None]
        model, *fold_models = training_data.fit(
            [FoldTask(setting, fold) for fold in held_out_folds], seed
        )
        if not self.probabilities:
            return model
        margins_df = training_data.held_out_margins(list(enumerate(fold_models)))
        calibration, calibration_converged = _calibrate(
            margins_df, len(model.classes), self.max_calibration_steps
        )
        converged = calibration_converged and all(
            fitted.converged for fitted in (model, *fold_models)
        )
        return replace(model, calibration=calibration, converged=converged)

    def fit_folds(
        self,
        rows: DataFrame,
        fold_tasks: Sequence[FoldTask],
        seed: int,
        report: FoldReport,
    ) -> None:
        """Run the fold tasks with shared data scans. Tasks that finish on the same scan are reported together."""
        training_data = _TrainingData(self, rows, "fold")
        training_data.fit(
            fold_tasks,
            seed,
            lambda models: report(training_data.held_out_results(models)),
        )


# A small subset of the default grid, for quick exploration of new data.
QUICK_SVM_TRAINER = SvmTrainer(c_values=(1.0, 100.0), gamma_values=(0.01, 0.1))


class _TrainingData:
    """Labelled rows for one or more fits, staged once in the schema that every scan reads."""

    def __init__(self, trainer: SvmTrainer, rows: DataFrame, fold: str):
        self.trainer = trainer
        self.sizes = class_sizes(rows)
        if not self.sizes:
            raise InputError("There are no labelled rows to fit on.")
        self.classes = list(self.sizes)
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        num_rows = sum(self.sizes.values())
        self.tasks = math.ceil(
            max(
                num_rows / _MAX_ROWS_PER_TASK,
                min(num_cores, num_rows / _MIN_ROWS_PER_TASK),
            )
        )
        self.rows = stage(
            with_label_index(rows.where("label IS NOT NULL"), self.classes)
            .withColumn("features", feature_array(trainer.features))
            .selectExpr("features", "label_index", f"{fold} AS fold")
        )

    def fit(
        self,
        fold_tasks: Sequence[FoldTask],
        seed: int,
        on_fitted: Callable[[dict[FoldTask, SvmModel]], None] | None = None,
    ) -> list[SvmModel]:
        """Fit one model per fold task, with scaling and class weights computed from its own training rows.

        A task whose fold is None trains on all rows.
        """
        folds = list({task.fold for task in fold_tasks})
        fold_stats = dict(
            zip(
                folds,
                run_concurrently(
                    self.rows.sparkSession, self._statistics, folds, len(folds)
                ),
            )
        )
        kernel_keys = list(
            dict.fromkeys((setting.gamma, fold) for setting, fold in fold_tasks)
        )
        problems = []
        for gamma, fold in kernel_keys:
            scaler, class_weights = fold_stats[fold]
            c_values = [
                task.setting.c
                for task in fold_tasks
                if (task.setting.gamma, task.fold) == (gamma, fold)
            ]
            kernel_map = KernelMap.draw(scaler, gamma, self.trainer.components, seed)
            problems.append(
                Problem(kernel_map, kernel_map.width, class_weights, c_values, fold)
            )

        def on_solved(solutions: dict[tuple[int, float], Solution]) -> None:
            fitted_models = {}
            for (problem_idx, c), (weights, converged) in solutions.items():
                (gamma, fold), kernel_map = (
                    kernel_keys[problem_idx],
                    problems[problem_idx].embed,
                )
                model = SvmModel(
                    self.classes,
                    self.trainer.features,
                    kernel_map,
                    weights,
                    converged=converged,
                )
                fitted_models[FoldTask(SvmHyperparameters(c, gamma), fold)] = model
            models.update(fitted_models)
            if on_fitted:
                on_fitted(fitted_models)

        models = {}
        fit_machines(self.rows, self.tasks, problems, self.trainer.max_scans, on_solved)
        return [models[task] for task in fold_tasks]

    def held_out_margins(self, models: Sequence[tuple[int, SvmModel]]) -> DataFrame:
        """Compute the out-of-fold margins for each ``(fold, model)`` pair in a single scan."""
        fold_params = [
            (fold, model.kernel_map, model.weights) for fold, model in models
        ]
        schema = "model_no int, label_index int, margins array<double>"
        return self.rows.coalesce(self.tasks).mapInArrow(
            partial(_compute_fold_margins, fold_params), schema
        )

    def held_out_results(self, models: dict[FoldTask, SvmModel]) -> list[FoldResult]:
        """Evaluate each model on its held-out fold. Models that differ only in C share the kernel-mapped features."""
        results = [
            FoldResult(task, {}, model.converged) for task, model in models.items()
        ]
        kernels = {}
        for model_no, ((setting, fold), model) in enumerate(models.items()):
            _, _, weights_by_model = kernels.setdefault(
                (setting.gamma, fold), (fold, model.kernel_map, {})
            )
            weights_by_model[model_no] = model.weights
        schema = "model_no bigint, label_index bigint, best bigint, pairs bigint"
        counts_df = self.rows.coalesce(self.tasks).mapInArrow(
            partial(_compute_fold_confusion, list(kernels.values())), schema
        )
        for model_no, label, predicted, count in (
            counts_df.groupBy("model_no", "label_index", "best").sum("pairs").collect()
        ):
            results[model_no].confusion[
                self.classes[label], self.classes[predicted]
            ] = count
        return results

    def _statistics(self, held_out_fold: int | None) -> tuple[Scaler, np.ndarray]:
        train_df = (
            self.rows
            if held_out_fold is None
            else self.rows.where(f"fold != {held_out_fold}")
        )
        names = [
            f"feature_{position}" for position in range(len(self.trainer.features))
        ]
        scaler = Scaler(names, [0.0] * len(names), [1.0] * len(names))
        if self.trainer.scaled:
            scaler = Scaler.fit(
                train_df.selectExpr(
                    *[f"features[{i}] AS {name}" for i, name in enumerate(names)]
                ),
                names,
            )
        if not self.trainer.class_weighted:
            return scaler, np.ones(len(self.classes))
        sizes = (
            dict(enumerate(self.sizes.values()))
            if held_out_fold is None
            else class_sizes(train_df, "label_index")
        )
        class_weights = compute_balanced_weights(sizes)
        return scaler, np.array(
            [class_weights.get(index, 0.0) for index in range(len(self.classes))]
        )


def _calibrate(
    margins_df: DataFrame, num_classes: int, max_steps: int
) -> tuple[np.ndarray, bool]:
    """Return the calibration matrix that maps margins to logits, and whether its fit converged."""
    if num_classes == 1:
        return np.zeros((2, 1)), True
    train_df = stage(
        margins_df.select(
            array_to_vector(margins_df["margins"]).alias("features"), "label_index"
        )
    )
    # Light regularization keeps the coefficients finite when the margins separate the classes perfectly.
    estimator = LogisticRegression(
        labelCol="label_index", family="multinomial", regParam=1e-4, tol=1e-4
    )
    model = estimator.setMaxIter(max_steps).fit(train_df)
    calibration = np.vstack(
        [model.coefficientMatrix.toArray().T, model.interceptVector.toArray()]
    )
    return calibration, model.summary.totalIterations < max_steps


def _predict_class_scores(
    kernel_map: KernelMap,
    weights: np.ndarray,
    calibration: np.ndarray | None,
    features: np.ndarray,
) -> np.ndarray:
    margins = kernel_map(features) @ weights
    if calibration is None:
        return margins
    logits = margins @ calibration[:-1] + calibration[-1]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _compute_fold_margins(
    work: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for model_no, (fold, kernel_map, weights) in enumerate(work):
            fold_rows = batch.filter(batch["fold"].to_numpy() == fold)
            margins = as_list_array(
                kernel_map(as_matrix(fold_rows["features"], len(kernel_map.means)))
                @ weights
            )
            model_nos = np.full(len(fold_rows), model_no, np.int32)
            yield pa.record_batch(
                {
                    "model_no": model_nos,
                    "label_index": fold_rows["label_index"],
                    "margins": margins,
                }
            )


def _compute_fold_confusion(
    work: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the held-out rows of each batch by model, true class and predicted class."""
    for batch in batches:
        for fold, kernel_map, weights_by_model in work:
            fold_rows = batch.filter(batch["fold"].to_numpy() == fold)
            mapped = kernel_map(as_matrix(fold_rows["features"], len(kernel_map.means)))
            labels = fold_rows["label_index"].to_numpy().astype(np.int64)
            for model_no, weights in weights_by_model.items():
                num_classes = weights.shape[1]
                cells, counts = np.unique(
                    labels * num_classes + (mapped @ weights).argmax(axis=1),
                    return_counts=True,
                )
                columns = [
                    np.full(len(cells), model_no),
                    *np.divmod(cells, num_classes),
                    counts,
                ]
                yield pa.record_batch(
                    columns, ["model_no", "label_index", "best", "pairs"]
                )
