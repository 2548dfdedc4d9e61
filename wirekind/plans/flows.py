"""Queries that build flows from packets and label flow records."""

from pyspark.sql import DataFrame, SparkSession

from wirekind.jobs import flow_labeling
from wirekind.jobs.decode import Decoded
from wirekind.jobs.export import export_flows
from wirekind.operators import flow_meter, flows
from wirekind.operators.labeling import coverage_aggregates, with_flow_label
from wirekind.plans import inputs
from wirekind.scratch import new_scratch_path
from wirekind.sources.tables import read_table


def packet_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize packets into bidirectional flows with an idle timeout, and compute per-direction metrics."""
    return flows.packet_flows(inputs.read_frames_for_sort(spark, folder))


def flow_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each flow's packet size, inter-arrival time and TCP flag statistics, with its device class."""
    statistics = flows.flow_statistics(inputs.read_frames_for_sort(spark, folder))
    metric_columns = statistics.drop(*flows.FLOW_KEY, "src_mac").columns
    labelled = with_flow_label(
        statistics, inputs.read_flow_mapping(spark, folder), label_column="label"
    )
    return labelled.selectExpr(*flows.FLOW_KEY, "label", *metric_columns)


def export_capture_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flows of all captures as one CSV table, each tagged with its capture, and read it back."""
    return export_flows(
        inputs.captures(spark, folder), new_scratch_path(spark, "flow-export")
    ).rows


def flow_meter_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a flow meter's full feature set from captures: bulk rates, subflows, active and idle periods."""
    return flow_meter.flow_meter_features(
        Decoded.of(inputs.captures(spark, folder)).staged().frames()
    )


def label_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Label flow records with their sender's device class, write the matched records as CSV, and read them back."""
    records = read_table(spark, folder, "flow_records")
    mapping = inputs.read_flow_mapping(spark, folder)
    return flow_labeling.label_flows(
        records, mapping, new_scratch_path(spark, "labelled-flows")
    ).rows


def label_flow_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Label a directory tree of flow CSV files, preserving its layout and marking unmatched flows as unknown."""
    records = read_table(spark, folder, "flow_records")
    mapping = inputs.read_flow_mapping(spark, folder)
    return flow_labeling.label_flow_records(
        records, mapping, new_scratch_path(spark, "labelled-tree")
    ).rows


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that labelling keeps and drops in each flow file."""
    labelled = with_flow_label(
        read_table(spark, folder, "flow_records"),
        inputs.read_flow_mapping(spark, folder),
    )
    return labelled.groupBy("flow_file").agg(*coverage_aggregates())
