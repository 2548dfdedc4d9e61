"""Train a classifier on the labelled rows of any table, such as flow meter records, and classify all of its rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from wirekind import scratch
from wirekind.functions.sql import quoted
from wirekind.jobs.selection import TrainingPlan
from wirekind.jobs.train import Training, require_columns, train_model
from wirekind.models.base import Trainer
from wirekind.models.forest import FIXED_FOREST_TRAINER
from wirekind.operators.labeling import FLOW_LABEL_COLUMN
from wirekind.operators.predictions import postprocess_predictions
from wirekind.operators.sampling import MIN_SPLIT_ROWS, balance_classes
from wirekind.schema import UNKNOWN_CLASS
from wirekind.sources.csv import read_csv, write_csv
from wirekind.tracking.workspace import Workspace

logger = logging.getLogger(__name__)

FLOW_FEATURES = (
    "src_port",
    "dst_port",
    "ip_proto",
    "flow_duration",
    "fwd_packets",
    "bwd_packets",
    "fwd_bytes",
    "bwd_bytes",
)

# A single attempt, with seed 42 for both the split and the model (base_seed + 1).
FLOW_PLAN = TrainingPlan(
    attempts=1,
    base_seed=41,
    split_seed=42,
    key=("flow_file", "line_no"),
    report_folds=0,
)


@dataclass(frozen=True)
class ClassificationResult:
    """Per-row results: the key columns, ``label``, ``kept``, ``split``, ``prediction`` and ``confidence``.

    If there are too few rows to train on, ``training`` is None and the last three columns are null.
    """

    rows: DataFrame
    training: Training | None = None


def train_and_classify(
    rows: DataFrame,
    workspace: Workspace,
    label: str = FLOW_LABEL_COLUMN,
    features: Sequence[str] = FLOW_FEATURES,
    trainer: Trainer = FIXED_FOREST_TRAINER,
    plan: TrainingPlan = FLOW_PLAN,
) -> ClassificationResult:
    """Balance the labelled rows, train and register a model with ``train_model``, then classify every row.

    ``plan.key`` must be unique. Null, non-numeric, NaN and infinite feature values are imputed with -1. Predictions
    are written as CSV to the run's directory. Pass ``ForestTrainer()`` to tune the forest's hyperparameters.
    """
    require_columns(rows, label, *features, *plan.key)
    key_columns = [quoted(name) for name in plan.key]
    dataset = scratch.stage(
        rows.selectExpr(
            *key_columns,
            *map(_impute_feature_sql, features),
            f"string({quoted(label)}) AS label",
        )
    )
    balanced = balance_classes(dataset, key=plan.key)
    if (balanced_count := sum(balanced.after.values())) < MIN_SPLIT_ROWS:
        logger.warning(
            "Nothing was trained: %d balanced rows are fewer than %d",
            balanced_count,
            MIN_SPLIT_ROWS,
        )
        null_columns = (
            "string(NULL) AS split",
            "string(NULL) AS prediction",
            "double(NULL) AS confidence",
        )
        return ClassificationResult(
            balanced.rows.selectExpr(*key_columns, "label", "kept", *null_columns)
        )

    training = train_model(
        replace(trainer, features=tuple(features)),
        balanced.kept_rows(),
        workspace,
        plan,
    )
    model = workspace.registry.load(
        training.model_name, version=training.model_version
    ).classifier
    scored = postprocess_predictions(model.score(balanced.rows)).select(
        *key_columns, "label", "kept", "prediction", "confidence"
    )
    splits = workspace.journal(training.run_id).rows().select(*key_columns, "split")
    result = scored.join(splits, list(plan.key), "left")
    result = result.select(
        *key_columns, "label", "kept", "split", "prediction", "confidence"
    )
    return ClassificationResult(
        write_csv(result, f"{workspace.run_folder(training.run_id)}/predictions"),
        training,
    )


def train_from_flow_files(
    spark: SparkSession,
    path: str,
    workspace_path: str,
    label: str = FLOW_LABEL_COLUMN,
    **options,
) -> ClassificationResult:
    """Run ``train_and_classify`` on labelled flow CSV files. ``unknown`` flows are classified but not trained on."""
    file_column, row_number_column = FLOW_PLAN.key
    flows = read_csv(spark, path, row_number_column, file_column)
    require_columns(flows, label)
    flows = flows.replace(UNKNOWN_CLASS, None, [quoted(label)])
    return train_and_classify(flows, Workspace(spark, workspace_path), label, **options)


def _impute_feature_sql(feature: str) -> str:
    cast_sql = f"try_cast({quoted(feature)} AS double)"
    return f"if(abs({cast_sql}) < double('inf'), {cast_sql}, -1D) AS {quoted(feature)}"
