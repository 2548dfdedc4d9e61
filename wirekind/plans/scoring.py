"""Queries that apply stored models and post-process model outputs."""

from pyspark.sql import DataFrame, SparkSession

from wirekind.jobs import classify
from wirekind.models.comparison import compare_versions
from wirekind.models.stored_forest import load_forest, load_forests
from wirekind.operators import predictions
from wirekind.operators.features import with_features
from wirekind.operators.gaps import number_ipv4_packets
from wirekind.plans import inputs
from wirekind.plans.inputs import MAIN_MODEL, MAIN_VERSION
from wirekind.schema import CONTEXT_COLUMNS, FRAME_KEY, OUTPUT_KEY
from wirekind.sources.tables import read_table

_RUN_GROUP_COLUMNS = ["run_id", "model_name"]


def classify_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every packet in the captures with the registered forest, and store predictions, counts and metrics."""
    workspace = inputs.create_workspace_with_main_model(spark, folder)
    return classify.classify_captures(
        inputs.captures(spark, folder), MAIN_MODEL, workspace
    ).predictions


def classify_packet_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the raw packet exports with the forest's Staging version, marking low-confidence packets as unknown."""
    lines = read_table(spark, folder, "export_lines")
    workspace = inputs.create_workspace_with_main_model(spark, folder)
    scoring_config = classify.Scoring(
        stage="Staging", threshold=predictions.MIN_CONFIDENCE
    )
    return classify.classify_exports(
        lines, MAIN_MODEL, workspace, scoring_config
    ).predictions


def score_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every IPv4 packet with the stored forest, keeping its context columns and a sequential index."""
    packets = number_ipv4_packets(inputs.read_raw_frames(spark, folder), "sample_idx")
    return _predict(spark, folder, packets).selectExpr(
        *FRAME_KEY,
        f"'{MAIN_MODEL}' AS model_name",
        "sample_idx",
        "prediction",
        *CONTEXT_COLUMNS,
        "confidence",
    )


def device_class_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each device's class by voting over its packet predictions, and compare it with the inventory."""
    scored_df = _predict(spark, folder, inputs.read_packets_with_gaps(spark, folder))
    return predictions.predict_device_classes(
        scored_df, inputs.read_packet_mapping(spark, folder)
    )


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Score the labelled traffic with every stored version of the forest, to decide which to promote."""
    packets = inputs.labelled_packets(spark, folder, gaps_as_in_scoring=True)
    versions = load_forests(read_table(spark, folder, "forest_trees"), MAIN_MODEL)
    return compare_versions(with_features(packets), versions, baseline=MAIN_VERSION)


def confidence_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model output with its confidence, replacing low-confidence predictions with unknown."""
    outputs = inputs.model_outputs(
        spark, folder, "model_name", "predicted", *CONTEXT_COLUMNS, "confidence"
    )
    return predictions.reject_low_confidence(
        outputs, predictions.MIN_CONFIDENCE
    ).selectExpr(
        *OUTPUT_KEY,
        "model_name",
        "prediction",
        *CONTEXT_COLUMNS,
        "confidence",
        "rejected",
    )


def top_k_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three classes and their probabilities for each scored packet."""
    return predictions.top_k_classes(
        inputs.model_outputs(spark, folder, "classes", "probabilities"), OUTPUT_KEY, k=3
    )


def prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the packets per predicted class in each scoring run."""
    return predictions.prediction_counts(
        inputs.model_outputs(spark, folder, "model_name", "predicted"),
        _RUN_GROUP_COLUMNS,
    )


def inference_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each scoring run: mean confidence, rows scored and number of predicted classes."""
    outputs = inputs.model_outputs(
        spark, folder, "model_name", "predicted", "confidence"
    )
    return predictions.inference_metrics(outputs, _RUN_GROUP_COLUMNS)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute coverage and accuracy per model and confidence threshold for devices in the inventory."""
    outputs = inputs.model_outputs(
        spark, folder, "model_name", "eth_src", "predicted", "confidence"
    )
    return predictions.threshold_sweep(
        outputs, inputs.read_packet_mapping(spark, folder)
    )


def _predict(spark: SparkSession, folder: str, packets: DataFrame) -> DataFrame:
    return classify.predict(
        packets,
        load_forest(
            read_table(spark, folder, "forest_trees"), MAIN_MODEL, MAIN_VERSION
        ),
    )
