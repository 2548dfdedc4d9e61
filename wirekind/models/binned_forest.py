"""Scoring and MLlib-compatible persistence for random forests trained on blocks of binned rows."""

import json
import math
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import SparkSession

from wirekind.functions.sql import literal
from wirekind.models.base import as_list_array, as_matrix
from wirekind.models.block_forest import Binning, Blocks
from wirekind.models.tree_nodes import SplitRules, Tree, build_bin_bitmasks
from wirekind.scratch import draft_folder, get_scratch_root
from wirekind.sources.paths import SharedPath

_NODES_PER_WRITE_TASK = 100_000

# Above this many nodes, per-row traversal is cheaper than evaluating a row bitset at every node.
_MAX_BITSET_NODES = 1500

# The time saved by scoring one tree with bitsets offsets the cost of building bitmasks for about this many bins.
_BINS_PER_TREE = 100

_NODE_SCHEMA = """
    treeID int, id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double,
    leftChild int, rightChild int, feature int, threshold double"""

_NODE_STRUCT_SQL = """
    struct(id, prediction, impurity, impurityStats, rawCount, gain, leftChild, rightChild, named_struct(
        'featureIndex', feature, 'leftCategoriesOrThreshold', if(feature < 0, array(), array(threshold)),
        'numCategories', -1) AS split) AS nodeData"""

_NODE_READ_COLUMNS = (
    "treeID",
    "id",
    "leftChild",
    "split.featureIndex",
    "get(split.leftCategoriesOrThreshold, 0)",
    "impurityStats",
)

_METADATA = "metadata/part-00000"
_CLASS_WEIGHTS = "class_weights.json"


@dataclass(frozen=True)
class BinnedForest:
    """A random forest whose ``trees`` are broadcast once per executor.

    An MLlib model, by contrast, is shipped and deserialized for every task. ``params`` holds the parameters of MLlib's
    ``RandomForestClassifier``.
    """

    trees: Broadcast[Sequence[Tree]]
    rules: SplitRules
    binning: Binning
    params: dict[str, Any]

    @classmethod
    def fit(
        cls, blocks: Blocks, params: Mapping[str, Any], seed: int
    ) -> "BinnedForest":
        return cls.fit_together(blocks, [params], seed)[0]

    @classmethod
    def fit_together(
        cls, blocks: Blocks, param_maps: Sequence[Mapping[str, Any]], seed: int
    ) -> list["BinnedForest"]:
        """Fit one forest per parameter map, with the same results as separate ``fit`` calls but less computation.

        All ``param_maps`` must have the same subsampling rate and impurity.
        """
        forest_specs = [
            (blocks.binning.rules(params, seed), params["numTrees"])
            for params in param_maps
        ]
        return [
            cls(
                blocks.copies.context.broadcast(trees),
                rules,
                blocks.binning,
                {**params, "seed": seed},
            )
            for params, (rules, _), trees in zip(
                param_maps,
                forest_specs,
                blocks.grow_together(forest_specs),
                strict=True,
            )
        ]

    @classmethod
    def load_pipeline(cls, spark: SparkSession, path: str) -> "BinnedForest | None":
        """Load a forest written by ``save_pipeline``, or return None if the pipeline was saved by MLlib."""
        model_dir = SharedPath(spark, path)
        if not (model_dir / _CLASS_WEIGHTS).exists():
            return None
        weights = np.array((model_dir / _CLASS_WEIGHTS).read_json())
        stage_dir = (
            model_dir
            / f"stages/1_{(model_dir / _METADATA).read_json()['paramMap']['stageUids'][1]}"
        )
        metadata = (stage_dir / _METADATA).read_json()
        table = (
            spark.read.parquet(f"{stage_dir}/data")
            .selectExpr("treeID", "nodeData.*")
            .selectExpr(*_NODE_READ_COLUMNS)
            .toArrow()
        )
        *columns, stats = table.sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        ).columns
        _, node_id, left, feature, threshold = (column.to_numpy() for column in columns)
        counts = np.rint(
            as_matrix(stats.combine_chunks(), metadata["numClasses"])[:, : len(weights)]
            / weights
        )
        thresholds = []
        split_bin = np.full(len(feature), -1, np.int32)
        for i in range(metadata["numFeatures"]):
            unique_thresholds, split_bin[feature == i] = np.unique(
                threshold[feature == i], return_inverse=True
            )
            thresholds.append(unique_thresholds)
        tree_arrays = (
            np.split(column, np.flatnonzero(node_id == 0)[1:])
            for column in (counts, feature, split_bin, left)
        )
        trees = list(map(Tree, *tree_arrays))
        binning = Binning(thresholds, weights)
        params = metadata["paramMap"]
        return cls(
            spark.sparkContext.broadcast(trees),
            binning.rules(params, params["seed"]),
            binning,
            params,
        )

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of a (rows, features) matrix."""
        bins = self.binning.bins_of(values)
        votes = np.zeros((len(values), len(self.rules.weights)))
        trees = self.trees.value
        bin_counts = self.binning.bins
        use_bitsets = sum(
            len(tree.left) <= _MAX_BITSET_NODES for tree in trees
        ) * _BINS_PER_TREE >= sum(bin_counts)
        bitmasks = build_bin_bitmasks(bins, bin_counts) if use_bitsets else None
        bin_offsets = np.cumsum([0, *bin_counts])
        for tree in trees:
            if use_bitsets and len(tree.left) <= _MAX_BITSET_NODES:
                leaves = tree.leaves_by_bits(bitmasks, bin_offsets, len(values))
            else:
                leaves = tree.leaves(bins)
            if len(tree.counts) < len(leaves):
                votes += _normalize_counts(tree.counts * self.rules.weights).take(
                    leaves, axis=0
                )
            else:
                votes += _normalize_counts(
                    tree.counts.take(leaves, axis=0) * self.rules.weights
                )
        return _normalize_counts(votes)

    def to_mllib(self, spark: SparkSession) -> RandomForestClassificationModel:
        """Convert to an MLlib model via a temporary directory, since MLlib can only import trained trees from disk."""
        with draft_folder(spark, get_scratch_root(spark)) as temp_dir:
            self._save(spark, temp_dir, _new_uid(), {})
            return RandomForestClassificationModel.load(str(temp_dir))

    def save_pipeline(
        self,
        spark: SparkSession,
        path: str,
        assembler: VectorAssembler,
        label_decoder: IndexToString,
    ) -> None:
        """Save a ``PipelineModel`` of ``assembler``, the forest and ``label_decoder``. Executors write the tree nodes."""
        model_dir = SharedPath(spark, path)
        uids = [assembler.uid, _new_uid(), label_decoder.uid]
        if model_dir.exists():
            raise FileExistsError(path)
        column_params = {
            "featuresCol": assembler.getOutputCol(),
            "predictionCol": label_decoder.getInputCol(),
        }
        assembler.save(f"{path}/stages/0_{uids[0]}")
        self._save(spark, model_dir / f"stages/1_{uids[1]}", uids[1], column_params)
        label_decoder.save(f"{path}/stages/2_{uids[2]}")
        (model_dir / _CLASS_WEIGHTS).write_json(self.rules.weights.tolist())
        (model_dir / _METADATA).write_json(
            _build_mllib_metadata(
                spark, "PipelineModel", _new_uid(), {"stageUids": uids}
            )
        )

    def _save(
        self,
        spark: SparkSession,
        model_dir: SharedPath,
        uid: str,
        column_params: dict[str, str],
    ) -> None:
        def generate_node_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree_id in (
                tree_id for batch in batches for tree_id in batch["id"].to_pylist()
            ):
                yield _tree_to_record_batch(
                    tree_id, self.trees.value[tree_id], self.rules, self.binning
                )

        trees, rules = self.trees.value, self.rules
        tree_ids_df = spark.range(
            0,
            len(trees),
            1,
            math.ceil(sum(len(tree.left) for tree in trees) / _NODES_PER_WRITE_TASK),
        )
        tree_ids_df.mapInArrow(generate_node_batches, _NODE_SCHEMA).selectExpr(
            "treeID", _NODE_STRUCT_SQL
        ).write.parquet(f"{model_dir}/data")
        tree_metadata = _build_mllib_metadata(
            spark,
            "classification.DecisionTreeClassificationModel",
            uid,
            {"impurity": rules.criterion},
        )
        metadata_df = tree_ids_df.selectExpr(
            "int(id) AS treeID",
            f"{literal(json.dumps(tree_metadata))} AS metadata",
            "1D AS weights",
        )
        metadata_df.write.parquet(f"{model_dir}/treesMetadata")
        forest_metadata = _build_mllib_metadata(
            spark,
            "classification.RandomForestClassificationModel",
            uid,
            self.params | column_params,
        )
        dimensions = {
            "numFeatures": len(rules.bins),
            "numClasses": max(2, len(rules.weights)),
            "numTrees": len(trees),
        }
        (model_dir / _METADATA).write_json(forest_metadata | dimensions)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Divide each row by its total, summing left to right like MLlib so a saved forest gives bit-identical scores."""
    totals = sum(counts.T)
    return counts / np.where(totals > 0, totals, 1)[:, None]


def _new_uid() -> str:
    return f"forest_{uuid.uuid4().hex[:12]}"


def _build_mllib_metadata(
    spark: SparkSession, class_name: str, uid: str, params: Mapping[str, Any]
) -> dict[str, Any]:
    provenance = {"timestamp": int(1000 * time.time()), "sparkVersion": spark.version}
    return {
        "class": f"org.apache.spark.ml.{class_name}",
        **provenance,
        "uid": uid,
        "paramMap": params,
        "defaultParamMap": {},
    }


def _tree_to_record_batch(
    tree_id: int, tree: Tree, rules: SplitRules, binning: Binning
) -> pa.RecordBatch:
    is_internal = tree.feature >= 0
    weighted_counts = tree.counts * rules.weights
    totals = weighted_counts.sum(axis=1)
    losses = rules.loss(tree.counts.T)
    left = tree.left[is_internal]
    gain = np.full(len(is_internal), -1.0)
    threshold = np.zeros(len(is_internal))
    gain[is_internal] = (
        losses[is_internal] - losses[left] - losses[left + 1]
    ) / totals[is_internal]
    threshold[is_internal] = [
        binning.thresholds[i][split_bin]
        for i, split_bin in zip(tree.feature[is_internal], tree.cut[is_internal])
    ]
    columns = {
        "treeID": np.full(len(is_internal), tree_id, np.int32),
        "id": np.arange(len(is_internal), dtype=np.int32),
        "prediction": weighted_counts.argmax(axis=1).astype(float),
        "impurity": np.maximum(losses, 0) / np.where(totals > 0, totals, 1),
        "impurityStats": as_list_array(
            np.pad(weighted_counts, [(0, 0), (0, max(0, 2 - len(rules.weights)))])
        ),
        "rawCount": tree.counts.sum(axis=1).astype(np.int64),
        "gain": gain,
        "leftChild": np.where(is_internal, tree.left, -1),
        "rightChild": np.where(is_internal, tree.left + 1, -1),
        "feature": tree.feature,
        "threshold": threshold,
    }
    return pa.record_batch(columns)
