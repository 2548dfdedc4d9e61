"""Class-weighted random forests as MLlib models, trained by MLlib on small datasets and ``block_forest`` otherwise."""

import math
import random
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property
from itertools import batched
from typing import Any, ClassVar, NamedTuple

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirekind.errors import InputError
from wirekind.functions.sql import quoted
from wirekind.models.base import (
    Classifier,
    FoldTask,
    FoldReport,
    FoldResult,
    map_feature_matrix,
    run_concurrently,
)
from wirekind.models.binned_forest import BinnedForest
from wirekind.models.block_forest import BLOCK_ROWS, Binning, Blocks
from wirekind.models.evaluator import Confusion
from wirekind.operators.classes import (
    compute_balanced_weights,
    class_sizes,
    with_class_values,
    with_label_index,
)
from wirekind.operators.features import feature_array
from wirekind.schema import FEATURE_COLUMNS
from wirekind.scratch import get_scratch_root
from wirekind.sources.paths import SharedPath
from wirekind.sources.tables import create_small_df

# Default random search: candidate values per hyperparameter (None means no limit) and number of combinations to sample.
SEARCH_SPACE = {
    "n_estimators": range(10, 1461, 50),
    "max_depth": (None, 5, 10, 15, 20, 25),
    "max_features": ("sqrt", "log2"),
    "min_samples_leaf": range(1, 100, 2),
    "min_samples_split": range(2, 4753, 250),
    "max_samples": (None, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9),
}
SEARCH_BUDGET = 40

# Subset of the search space limited to small forests, for quick exploration of new data.
SMALL_FOREST_SPACE = {
    "n_estimators": (10, 60),
    "max_depth": (5, 10),
    "max_features": ("sqrt", "log2"),
    "min_samples_leaf": (1, 3, 5, 7, 9),
    "min_samples_split": (2, 252),
    "max_samples": (None, 0.7, 0.8, 0.9),
}

_MLLIB_MAX_DEPTH = 30

# Approximate per-core cache budget shared by the concurrent fits of a search.
_CACHED_BYTES_PER_CORE = 1 << 30

# Each fold-scoring task loads and traverses every tree. It takes about this many input rows to amortize that cost.
_ROWS_PER_SCORING_TASK = 100_000

# Fits in a group are held in memory at the same time, and are all lost if the run is killed.
_FITS_PER_GROUP = 6

# A single-leaf tree only needs the class counts of its sample, so the smallest histogram is enough.
_ONLY_ROOTS = {
    "maxDepth": 0,
    "maxBins": 2,
    "featureSubsetStrategy": "1",
    "cacheNodeIds": False,
}


class _LeanForestModel(RandomForestClassificationModel):
    """Disables the unused ``trees`` property, which PySpark reads on every new model at about 60 JVM calls per tree."""

    trees = None


class LeanForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model: JavaObject) -> RandomForestClassificationModel:
        return _LeanForestModel(java_model)

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        sc = dataset.sparkSession.sparkContext
        if self.getCacheNodeIds() and not sc.getCheckpointDir():
            sc.setCheckpointDir(get_scratch_root(dataset.sparkSession))
        # Copying drops the training summary. A binary summary references the session, which cannot be sent to tasks.
        return super()._fit(dataset).copy()


@dataclass(frozen=True)
class ForestHyperparameters:
    n_estimators: int = 60
    max_depth: int | None = 10
    max_features: str = "sqrt"
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    max_samples: float | None = None
    criterion: str = "gini"

    def params(self) -> dict[str, Any]:
        return asdict(self)


class Forest(Classifier):
    """A fitted random forest, exposed through ``forest`` and saved as an MLlib model regardless of training backend."""

    kind: ClassVar[str] = "forest"
    forest: RandomForestClassificationModel

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance (its mean share of the per-tree impurity decrease) and rank."""
        importances = self.forest.featureImportances.toArray().tolist()
        ranking = sorted(
            range(len(importances)),
            key=lambda position: (-importances[position], position),
        )
        rows = [
            (self.features[position], position, importances[position], rank)
            for rank, position in enumerate(ranking, 1)
        ]
        return create_small_df(
            spark,
            rows,
            "feature string, feature_position int, importance double, importance_rank int",
        )

    def pipeline(self) -> PipelineModel:
        """Build a pipeline that maps the feature columns to ``probability`` and the ``predicted`` class name."""
        forest = (
            self.forest.copy()
            .setFeaturesCol("features")
            .setProbabilityCol("probability")
        )
        assembler, label_decoder = self._outer_stages()
        return PipelineModel(
            [assembler, forest.setPredictionCol("class_index"), label_decoder]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save as an MLlib ``PipelineModel``, which any Spark application can load without this package."""
        self.pipeline().save(path)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        classes: Sequence[str],
        features: Sequence[str],
    ) -> "Forest":
        """Load a saved forest. Also supports the standalone (non-pipeline) models saved by version 0.2."""
        if binned_forest := BinnedForest.load_pipeline(spark, path):
            return BinnedForestModel(classes, features, binned_forest, spark)
        if not SharedPath(spark, f"{path}/stages").exists():
            return ForestModel(
                classes, features, RandomForestClassificationModel.load(path)
            )
        _, forest, _ = PipelineModel.load(path).stages
        return ForestModel(classes, features, _with_probability_output_only(forest))

    def _outer_stages(self) -> tuple[VectorAssembler, IndexToString]:
        assembler = VectorAssembler(
            inputCols=list(map(quoted, self.features)), outputCol="features"
        )
        return assembler, IndexToString(
            inputCol="class_index", outputCol="predicted", labels=list(self.classes)
        )


@dataclass(frozen=True)
class ForestModel(Forest):
    classes: Sequence[str]
    features: Sequence[str]
    forest: RandomForestClassificationModel

    def with_class_scores(self, rows: DataFrame) -> DataFrame:
        scored_df = self.forest.transform(
            rows.withColumn("_vector", array_to_vector(feature_array(self.features)))
        )
        return (
            scored_df.withColumn("_scores", vector_to_array(scored_df["_scores"]))
            .selectExpr("*", f"slice(_scores, 1, {len(self.classes)}) AS class_scores")
            .drop("_vector", "_scores")
        )


@dataclass(frozen=True)
class BinnedForestModel(Forest):
    classes: Sequence[str]
    features: Sequence[str]
    binned: BinnedForest
    spark: SparkSession

    @cached_property
    def forest(self) -> RandomForestClassificationModel:
        return _with_probability_output_only(self.binned.to_mllib(self.spark))

    def with_class_scores(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "class_scores", map_feature_matrix(self.binned.probabilities, self.features)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.binned.save_pipeline(spark, path, *self._outer_stages())


class _TrainingData(NamedTuple):
    rows: DataFrame
    classes: list[str]
    size: int


@dataclass(frozen=True)
class ForestTrainer:
    """Fits random forests and samples hyperparameters for a random search.

    MLlib splits on ``max_bins`` quantiles of each feature. Up to ``parallelism`` fits run concurrently, or fewer if
    they would evict each other's cached data. Each task sends one histogram per active node, so below about
    ``min_rows_per_task`` rows the overhead outweighs the added parallelism. MLlib samples per partition, so that
    setting affects the results for a given seed.

    For trees deeper than ``cached_depth``, MLlib caches each row's node ID per tree instead of traversing from the root
    at each level, and truncates the lineage with checkpoints in the shared scratch directory. This does not change the
    fitted forest.

    Datasets larger than ``max_mllib_rows`` are trained with the same split rules on blocks of ``block_rows`` binned
    rows, which is much faster. The bootstrap samples differ from MLlib's, so these two settings also affect the results
    for a given seed.
    """

    model_type: ClassVar[str] = "RandomForest"
    setting_schema: ClassVar[str] = """
        n_estimators int, max_depth int, max_features string, min_samples_leaf int, min_samples_split int,
        max_samples double, criterion string"""

    space: Mapping[str, Sequence] = field(default_factory=SEARCH_SPACE.copy)
    budget: int = SEARCH_BUDGET
    folds: int = 5
    class_weighted: bool = True
    max_bins: int = 256
    cached_depth: int = 10
    parallelism: int = 8
    min_rows_per_task: int = 10_000
    features: Sequence[str] = FEATURE_COLUMNS
    max_mllib_rows: int = 10_000
    block_rows: int = BLOCK_ROWS

    def describe(self) -> dict[str, Any]:
        space = {name: list(values) for name, values in self.space.items()}
        return {"space": space, "budget": self.budget, "folds": self.folds}

    def settings(self, seed: int) -> list[ForestHyperparameters]:
        """Sample distinct hyperparameter sets uniformly, without enumerating the millions of combinations."""
        rng = random.Random(seed)
        num_candidates = min(
            self.budget, math.prod(len(set(values)) for values in self.space.values())
        )
        candidates: list[ForestHyperparameters] = []
        while len(candidates) < num_candidates:
            hyperparams = ForestHyperparameters(
                **{name: rng.choice(values) for name, values in self.space.items()}
            )
            if hyperparams not in candidates:
                candidates.append(hyperparams)
        return candidates

    def mllib_params(self, hyperparams: ForestHyperparameters) -> dict[str, Any]:
        max_depth = hyperparams.max_depth or _MLLIB_MAX_DEPTH
        return {
            "numTrees": hyperparams.n_estimators,
            "maxDepth": max_depth,
            "cacheNodeIds": max_depth > self.cached_depth,
            "featureSubsetStrategy": hyperparams.max_features,
            # MLlib has no min_samples_split. Requiring half that many rows in each child enforces it.
            "minInstancesPerNode": max(
                hyperparams.min_samples_leaf,
                math.ceil(hyperparams.min_samples_split / 2),
            ),
            "subsamplingRate": hyperparams.max_samples or 1.0,
            "impurity": hyperparams.criterion,
            "maxBins": self.max_bins,
        }

    def effort(self, hyperparams: ForestHyperparameters, rows: int) -> float:
        """Estimate the cost of a fit as the number of visits to each row: one per tree and level."""
        params = self.mllib_params(hyperparams)
        num_leaves = max(
            1, rows * params["subsamplingRate"] / params["minInstancesPerNode"]
        )
        return params["numTrees"] * min(
            params["maxDepth"], 1 + 2 * math.log2(num_leaves)
        )

    def cached_bytes(self, hyperparams: ForestHyperparameters, rows: int) -> int:
        """Estimate MLlib's cache size for a fit: each row's bins, bootstrap counts and three generations of node IDs."""
        params = self.mllib_params(hyperparams)
        return rows * (
            100
            + 4 * len(self.features)
            + 4 * params["numTrees"] * (1 + 3 * params["cacheNodeIds"])
        )

    def fit(
        self,
        rows: DataFrame,
        hyperparams: ForestHyperparameters = ForestHyperparameters(),
        seed: int = 42,
    ) -> Forest:
        class_counts = class_sizes(rows)
        if sum(class_counts.values()) <= self.max_mllib_rows:
            return self._grow(self._instances(rows, class_counts), hyperparams, seed)
        binned_forest = BinnedForest.fit(
            self._blocks(rows, class_counts, seed), self.mllib_params(hyperparams), seed
        )
        return BinnedForestModel(
            list(class_counts), self.features, binned_forest, rows.sparkSession
        )

    def fit_folds(
        self, rows: DataFrame, tasks: Sequence[FoldTask], seed: int, report: FoldReport
    ) -> None:
        """Run the cross-validation tasks, longest first, building each fold's training data only once."""
        spark = rows.sparkSession
        folds = sorted({task.fold for task in tasks})
        train_dfs = {fold: rows.where(f"fold != {fold}") for fold in folds}
        class_counts = dict(
            zip(
                folds,
                run_concurrently(
                    spark, class_sizes, train_dfs.values(), self.parallelism
                ),
                strict=True,
            )
        )
        large_folds = {
            fold: counts
            for fold, counts in class_counts.items()
            if sum(counts.values()) > self.max_mllib_rows
        }
        small_folds = {
            fold: self._instances(train_dfs[fold], class_counts[fold])
            for fold in folds
            if fold not in large_folds
        }
        self._fit_folds_on_blocks(
            rows,
            large_folds,
            [task for task in tasks if task.fold in large_folds],
            seed,
            report,
        )
        self._fit_folds_by_mllib(
            rows,
            small_folds,
            [task for task in tasks if task.fold in small_folds],
            seed,
            report,
        )

    def _fit_folds_on_blocks(
        self,
        rows: DataFrame,
        class_counts: Mapping[int, dict],
        tasks: Sequence[FoldTask],
        seed: int,
        report: FoldReport,
    ) -> None:
        def build_blocks(fold: int) -> Blocks:
            return self._blocks(rows.where(f"fold != {fold}"), class_counts[fold], seed)

        def fit_group(group: list[FoldTask]) -> None:
            fold = group[0].fold
            param_maps = [self.mllib_params(task.setting) for task in group]
            forests = BinnedForest.fit_together(blocks[fold], param_maps, seed)
            try:
                num_partitions = math.ceil(
                    sum(class_counts[fold].values()) / _ROWS_PER_SCORING_TASK
                )
                holdout_df = rows.coalesce(num_partitions).where(f"fold = {fold}")
                confusion_counts = _compute_confusion_counts(
                    forests, list(class_counts[fold]), self.features, holdout_df
                )
                report(
                    [
                        FoldResult(*result)
                        for result in zip(group, confusion_counts, strict=True)
                    ]
                )
            finally:
                for forest in forests:
                    forest.trees.destroy()

        def estimate_cost(group: list[FoldTask]) -> float:
            return sum(
                self.effort(task.setting, sum(class_counts[task.fold].values()))
                for task in group
            )

        spark = rows.sparkSession
        blocks = dict(
            zip(
                class_counts,
                run_concurrently(spark, build_blocks, class_counts, self.parallelism),
                strict=True,
            )
        )
        # One multi-block fit already saturates the cores, so more concurrency would only accumulate shuffle data.
        concurrency = math.ceil(
            self.parallelism
            / max((fold_blocks.count for fold_blocks in blocks.values()), default=1)
        )
        singleton_groups = [[task] for task in tasks if blocks[task.fold].count > 1]
        groups = singleton_groups + _group_fits_by_sample(
            [task for task in tasks if blocks[task.fold].count == 1]
        )
        run_concurrently(
            spark,
            fit_group,
            sorted(groups, key=estimate_cost, reverse=True),
            concurrency,
        )

    def _fit_folds_by_mllib(
        self,
        rows: DataFrame,
        fold_data: Mapping[int, _TrainingData],
        tasks: Sequence[FoldTask],
        seed: int,
        report: FoldReport,
    ) -> None:
        spark = rows.sparkSession

        def fit_fold(task: FoldTask) -> None:
            report(
                [
                    _evaluate_holdout(
                        self._grow(fold_data[task.fold], task.setting, seed), rows, task
                    )
                ]
            )

        def estimate_cost(task: FoldTask) -> float:
            return self.effort(task.setting, fold_data[task.fold].size)

        max_cached_bytes = (
            max(
                self.cached_bytes(task.setting, fold_data[task.fold].size)
                for task in tasks
            )
            if tasks
            else 1
        )
        cache_budget = spark.sparkContext.defaultParallelism * _CACHED_BYTES_PER_CORE
        concurrency = max(1, min(self.parallelism, cache_budget // max_cached_bytes))
        cached_dfs = [
            train_data.rows.persist()
            for train_data in fold_data.values()
            if len(tasks) > len(fold_data)
        ]
        try:
            run_concurrently(
                spark,
                fit_fold,
                sorted(tasks, key=estimate_cost, reverse=True),
                concurrency,
            )
        finally:
            for cached_df in cached_dfs:
                cached_df.unpersist()

    def _weights(self, class_counts: Mapping[str, int]) -> dict[str, float]:
        if not class_counts:
            raise InputError("There are no labelled rows to fit on.")
        return (
            compute_balanced_weights(class_counts)
            if self.class_weighted
            else dict.fromkeys(class_counts, 1.0)
        )

    def _blocks(
        self, rows: DataFrame, class_counts: Mapping[str, int], seed: int
    ) -> Blocks:
        num_rows = sum(class_counts.values())
        weights = list(self._weights(class_counts).values())
        labelled_df = rows.where("label IS NOT NULL").select(
            feature_array(self.features).alias("features"), "label"
        )
        indexed_df = with_label_index(labelled_df, list(class_counts)).drop("label")
        return Blocks.of(
            indexed_df,
            num_rows,
            Binning.of(indexed_df, num_rows, weights, self.max_bins, seed),
            self.block_rows,
        )

    def _instances(
        self, rows: DataFrame, class_counts: Mapping[str, int]
    ) -> _TrainingData:
        """Build the MLlib training data, weighted by the class counts of these same rows.

        Rows are sorted within each partition so that adjacent rows follow the same paths and update the same bins,
        which improves CPU cache locality. Sorting also gives each row the same bootstrap counts when a task is retried,
        regardless of input order.
        """
        weights = self._weights(class_counts)
        class_values = {
            name: [index, weights[name]] for index, name in enumerate(class_counts)
        }
        train_df = (
            with_class_values(
                rows.where("label IS NOT NULL"),
                class_values,
                "_class double, _weight double",
            )
            .withColumn("_vector", array_to_vector(feature_array(self.features)))
            .selectExpr("_vector", "_class", "_weight")
            .withMetadata(
                "_class",
                {"ml_attr": {"type": "nominal", "num_vals": max(2, len(class_counts))}},
            )
        )
        num_rows = sum(class_counts.values())
        train_df = train_df.coalesce(math.ceil(num_rows / self.min_rows_per_task))
        return _TrainingData(
            train_df.sortWithinPartitions("_class", "_vector"),
            list(class_counts),
            num_rows,
        )

    def _grow(
        self, train_data: _TrainingData, hyperparams: ForestHyperparameters, seed: int
    ) -> ForestModel:
        column_params = {
            "featuresCol": "_vector",
            "labelCol": "_class",
            "weightCol": "_weight",
        }
        params = self.mllib_params(hyperparams)
        if not _may_split(params, train_data.size):
            params |= _ONLY_ROOTS
        estimator = LeanForestClassifier(**column_params, **params, seed=seed)
        with _cached_in_memory(train_data.rows):
            return ForestModel(
                train_data.classes,
                self.features,
                _with_probability_output_only(estimator.fit(train_data.rows)),
            )


def _group_fits_by_sample(tasks: Sequence[FoldTask]) -> list[list[FoldTask]]:
    """Batch tasks that share a fold, sample rate and split criterion, so their forests can be trained together."""
    tasks_by_key: dict[tuple, list[FoldTask]] = {}
    for task in tasks:
        tasks_by_key.setdefault(
            (task.fold, task.setting.max_samples or 1.0, task.setting.criterion), []
        ).append(task)
    return [
        list(batch)
        for group in tasks_by_key.values()
        for batch in batched(group, _FITS_PER_GROUP)
    ]


def _compute_confusion_counts(
    forests: Sequence[BinnedForest],
    classes: Sequence[str],
    features: Sequence[str],
    rows: DataFrame,
) -> list[Confusion]:
    """Count rows by true and predicted class for each forest in a single scan."""

    def predict(values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [forest.probabilities(values).argmax(axis=1) for forest in forests]
        ).astype(float)

    predictions_df = rows.select(
        "label",
        F.posexplode(map_feature_matrix(predict, features)).alias(
            "forest", "class_index"
        ),
    )
    confusion_counts = [{} for _ in forests]
    for label, forest_id, class_index, count in (
        predictions_df.groupBy(*predictions_df.columns).count().collect()
    ):
        confusion_counts[forest_id][label, classes[int(class_index)]] = count
    return confusion_counts


def _evaluate_holdout(model: Forest, rows: DataFrame, task: FoldTask) -> FoldResult:
    confusion_rows = (
        model.score(rows.where(f"fold = {task.fold}"))
        .groupBy("label", "predicted")
        .count()
        .collect()
    )
    return FoldResult(
        task, {(label, predicted): count for label, predicted, count in confusion_rows}
    )


@contextmanager
def _cached_in_memory(rows: DataFrame) -> Iterator[None]:
    """Temporarily cache ``rows``, since MLlib scans its input four times before the first split.

    The cache is memory-only, so Spark can evict it under memory pressure.
    """
    if rows.is_cached:
        yield
        return
    try:
        rows.persist(StorageLevel.MEMORY_ONLY).count()
        yield
    finally:
        rows.unpersist()


def _may_split(params: Mapping[str, Any], rows: int) -> bool:
    """Return whether a tree's bootstrap sample could be large enough for two child nodes of the minimum size.

    The sample size is Poisson-distributed and exceeds the bound used here with probability 1e-21.
    """
    expected_size = rows * params["subsamplingRate"]
    return (
        expected_size + 10 * math.sqrt(expected_size) + 34
        >= 2 * params["minInstancesPerNode"]
    )


def _with_probability_output_only(
    forest: RandomForestClassificationModel,
) -> RandomForestClassificationModel:
    """Configure the forest to output only probabilities, using internal names to avoid clashes with user columns."""
    return (
        forest.setFeaturesCol("_vector")
        .setProbabilityCol("_scores")
        .setPredictionCol("")
        .setRawPredictionCol("")
    )


QUICK_FOREST_TRAINER = ForestTrainer(SMALL_FOREST_SPACE, budget=2)

# Fits the default hyperparameters without a search.
FIXED_FOREST_TRAINER = ForestTrainer(
    {name: [value] for name, value in ForestHyperparameters().params().items()},
    budget=1,
    folds=0,
)
