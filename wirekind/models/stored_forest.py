"""Externally trained forests, stored as a table with one row per tree."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wirekind.errors import ModelNotFoundError
from wirekind.functions.sql import exprs, literal
from wirekind.models.base import Classifier, map_feature_matrix
from wirekind.schema import FEATURE_COLUMNS
from wirekind.scratch import stage
from wirekind.sources.paths import SharedPath

# Default limit on the number of tree values sent to every executor at a time (about 50 MB).
MAX_FOREST_VALUES = 5_000_000

_VALUE_COUNT_SQL = "array_size(nodes) * (4L + array_size(classes))"


@dataclass(frozen=True)
class StoredForest(Classifier):
    """Each tree is a list of ``(feature, threshold, left_pos, right_pos, leaf_probs)``, with the root first."""

    kind: ClassVar[str] = "stored_forest"
    classes: Sequence[str]
    trees: Sequence[Sequence[Sequence]]
    features: Sequence[str] = FEATURE_COLUMNS

    def with_class_scores(self, df: DataFrame) -> DataFrame:
        # Prune features that no node splits on, so they are neither read nor serialized to Python.
        split_features = {node[0] for nodes in self.trees for node in nodes}
        used_features = [
            name for name in self.features if name in split_features
        ] or self.features[:1]
        predict_proba = partial(
            _mean_leaf_probabilities, self.trees, used_features, len(self.classes)
        )
        return df.withColumn(
            "class_scores", map_feature_matrix(predict_proba, used_features)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        SharedPath(spark, path).write_json(self.trees)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        classes: Sequence[str],
        features: Sequence[str],
    ) -> "StoredForest":
        return cls(classes, SharedPath(spark, path).read_json(), features)


@dataclass(frozen=True)
class GroupedForest(Classifier):
    """A table-backed forest that is loaded and applied in groups of trees, ``max_values`` values at a time.

    Intermediate scores are staged after each group, so no process ever holds more than one group in memory.
    """

    kind: ClassVar[str] = "grouped_forest"
    classes: Sequence[str]
    trees: DataFrame
    max_values: int = MAX_FOREST_VALUES
    features: Sequence[str] = FEATURE_COLUMNS

    def with_class_scores(self, df: DataFrame) -> DataFrame:
        sizes = (
            self.trees.selectExpr("tree_no", _VALUE_COUNT_SQL)
            .orderBy("tree_no")
            .collect()
        )
        groups, remaining_capacity = [], 0
        for tree_no, num_values in sizes:
            if num_values > remaining_capacity:
                groups.append([])
                remaining_capacity = self.max_values
            groups[-1].append(tree_no)
            remaining_capacity -= num_values
        df = df.selectExpr("*", f"array_repeat(0D, {len(self.classes)}) AS _sums")
        for group in groups:
            subforest = _collect_forest(
                self.trees.where(f"tree_no BETWEEN {group[0]} AND {group[-1]}"),
                self.features,
            )
            sums_expr = f"zip_with(_sums, class_scores, (total, mean) -> total + {len(group)} * mean) AS _sums"
            df = stage(
                subforest.with_class_scores(df).selectExpr(
                    "* EXCEPT (_sums, class_scores)", sums_expr
                )
            )
        return df.selectExpr(
            "* EXCEPT (_sums)",
            f"transform(_sums, total -> total / {len(sizes)}) AS class_scores",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.write.parquet(path)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        classes: Sequence[str],
        features: Sequence[str],
    ) -> "GroupedForest":
        return cls(classes, spark.read.parquet(path), features=features)


def load_forests(
    trees: DataFrame, name: str, max_values: int = MAX_FOREST_VALUES
) -> dict[str, Classifier]:
    """Load every version of the model ``name`` from a table of trees, regardless of size.

    Versions are collected eagerly, smallest first, while their combined size is at most ``max_values``.
    The rest are loaded lazily as ``GroupedForest`` instances.
    """
    model_df = trees.where(f"model_name = {literal(name)}")
    sizes = (
        model_df.groupBy("model_version")
        .agg(*exprs(f"sum({_VALUE_COUNT_SQL}) AS size", "first(classes)"))
        .collect()
    )
    forests, budget = {}, max_values
    for version, size, classes in sorted(sizes, key=lambda row: row.size):
        version_df = model_df.where(f"model_version = {literal(version)}")
        budget = budget - size
        forests[version] = (
            _collect_forest(version_df)
            if budget >= 0
            else GroupedForest(classes, version_df, max_values)
        )
    return forests


def load_forest(
    trees: DataFrame, name: str, version: str, max_values: int = MAX_FOREST_VALUES
) -> Classifier:
    forests = load_forests(
        trees.where(f"model_version = {literal(version)}"), name, max_values
    )
    if not forests:
        raise ModelNotFoundError(
            f"Version {version} of the model {name!r} has no trees."
        )
    return forests[version]


def _collect_forest(
    trees: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> StoredForest:
    tree_rows = sorted(trees.collect(), key=lambda tree: tree.tree_no)
    return StoredForest(
        tree_rows[0].classes,
        [list(map(tuple, tree.nodes)) for tree in tree_rows],
        features,
    )


def _mean_leaf_probabilities(
    trees: Sequence, features: Sequence[str], classes: int, matrix: np.ndarray
) -> np.ndarray:
    """Average leaf probabilities over all trees for a batch, partitioning the row indices at each node."""
    columns = dict(zip(features, np.ascontiguousarray(matrix.T), strict=True))
    all_rows = np.arange(len(matrix))
    leaf_indices = np.empty_like(all_rows)
    prob_sums = np.zeros((len(matrix), classes))
    for nodes in trees:
        leaves, stack = [], [(0, all_rows)]
        while stack:
            node_idx, rows = stack.pop()
            feature, threshold, left, right, leaf_probs = nodes[node_idx]
            if feature is None:
                leaf_indices[rows] = len(leaves)
                leaves.append(leaf_probs)
            elif len(rows):
                left_mask = columns[feature].take(rows) <= threshold
                stack += [
                    (left, rows.compress(left_mask)),
                    (right, rows.compress(~left_mask)),
                ]
        prob_sums += np.reshape(leaves, (-1, classes)).take(leaf_indices, axis=0)
    return prob_sums / len(trees)
