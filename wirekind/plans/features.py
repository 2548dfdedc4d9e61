"""Queries that transform packets into model features."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from wirekind.jobs import prepare
from wirekind.models.storage import Signature
from wirekind.operators import drift, features, gaps
from wirekind.operators.classes import class_sizes, with_label_index
from wirekind.operators.profiles import estimate_quantiles
from wirekind.plans import inputs
from wirekind.schema import (
    CONTEXT_COLUMNS,
    ENCODED_COLUMNS,
    EXPORT_KEY,
    FEATURE_COLUMNS,
    FRAME_KEY,
    GAP_COLUMNS,
    INDICATOR_COLUMNS,
)
from wirekind.scratch import new_scratch_path, stage
from wirekind.sources.packet_csv import parse_export_lines
from wirekind.sources.paths import SharedPath
from wirekind.sources.tables import read_table


def packet_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse packet CSV exports with differing headers and malformed lines into one typed table."""
    return parse_export_lines(read_table(spark, folder, "export_lines"))


def prepare_scoring_table(spark: SparkSession, folder: str) -> DataFrame:
    """Transform the raw packet exports into the context columns and 28 features required for scoring."""
    lines = read_table(spark, folder, "export_lines")
    return prepare.prepare_scoring_table(
        lines, new_scratch_path(spark, "scoring-table")
    ).rows


def prepare_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled packet exports as a class-balanced training table, and report which rows were kept."""
    lines = read_table(spark, folder, "export_lines")
    table = prepare.prepare_training_table(
        lines, new_scratch_path(spark, "training-table")
    )
    return table.balance.rows.selectExpr(
        *EXPORT_KEY, *FEATURE_COLUMNS, "label", "class_cap", "kept"
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing values in each packet column before they are filled."""
    return features.null_profile(inputs.read_ipv4_packets(spark, folder))


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Replace every missing packet value with -1, including in string columns."""
    return features.fill_missing(inputs.read_ipv4_packets(spark, folder))


def encode_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each frame's protocol number, TCP flags and protocol stack as 13 indicator columns."""
    frames = (
        inputs.read_raw_frames(spark, folder)
        .selectExpr(*FRAME_KEY, *ENCODED_COLUMNS)
        .distinct()
    )
    return features.encode_packets(frames).selectExpr(*FRAME_KEY, *INDICATOR_COLUMNS)


def packet_time_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each packet's time delta from the previous frame in its capture, before and after the IPv4 filter."""
    return inputs.read_packets_with_gaps(spark, folder).selectExpr(
        *FRAME_KEY, *GAP_COLUMNS
    )


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the context columns and the 28 features of every IPv4 packet."""
    packets = inputs.read_packets_with_gaps(spark, folder)
    return features.with_features(packets).selectExpr(
        *FRAME_KEY, *CONTEXT_COLUMNS, *FEATURE_COLUMNS
    )


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 28 features and the label of every packet from an inventoried device."""
    packets = inputs.labelled_packets(spark, folder)
    return features.with_features(packets).selectExpr(
        *FRAME_KEY, *FEATURE_COLUMNS, "label"
    )


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble a feature vector and a label index per labelled packet, and save the model signature."""
    rows = stage(training_features(spark, folder))
    signature = Signature.of(rows, list(class_sizes(rows)))
    SharedPath(
        spark, f"{new_scratch_path(spark, 'vectors')}/signature.json"
    ).write_json(asdict(signature))
    vectors = with_label_index(rows, signature.classes).withColumn(
        "features", features.feature_array()
    )
    return vectors.selectExpr(*FRAME_KEY, "features", "label", "label_index")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scale each training feature to zero mean and unit variance, and save the fitted scaler."""
    rows = stage(training_features(spark, folder))
    scaler = features.Scaler.fit(rows)
    SharedPath(spark, f"{new_scratch_path(spark, 'scaling')}/scaler.json").write_json(
        asdict(scaler)
    )
    return rows.withColumn("scaled", scaler.scaled()).selectExpr(
        *FRAME_KEY, "scaled", "label"
    )


def displayed_delta_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure per-class training/serving skew in the displayed time delta of the same packets."""
    return gaps.displayed_gap_skew(
        inputs.read_raw_frames(spark, folder), inputs.read_packet_mapping(spark, folder)
    )


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate per-class quantiles of packet size, time delta, TTL and TCP window."""
    return estimate_quantiles(inputs.labelled_packets(spark, folder))


def feature_drift(
    spark: SparkSession, folder: str, cutoff: str = "2026-03-16 00:00:00Z"
) -> DataFrame:
    """Measure per-class feature drift since a cutoff, which indicates when retraining is needed."""
    packets = features.with_features(
        inputs.labelled_packets(spark, folder, gaps_as_in_scoring=True)
    )
    return drift.compute_feature_drift(
        packets, f"frame_time_epoch < unix_seconds(TIMESTAMP '{cutoff}')"
    )
