"""Cleaned inputs shared by several queries.

The ``frames``, ``model_outputs``, ``holdout_pairs`` and ``search_trials`` tables contain redelivered duplicates.
They are deduplicated with ``distinct`` after filtering and projecting to the key and required columns. This
minimizes shuffle size, and partial aggregation removes duplicates before the shuffle, however many a row has.
Steps that sort frames do their own deduplication.
"""

from pyspark.sql import DataFrame, SparkSession

from wirekind.operators import gaps
from wirekind.operators.inventory import build_device_mapping
from wirekind.operators.labeling import IS_IPV4
from wirekind.operators.predictions import with_confidence
from wirekind.operators.repeats import deduplicate_if_skewed
from wirekind.schema import FRAME_KEY, OUTPUT_KEY
from wirekind.scratch import new_scratch_path
from wirekind.sources.captures import require_captures
from wirekind.sources.store import TableStore
from wirekind.sources.tables import read_table
from wirekind.tracking.workspace import Workspace

# The stored forest model used by the scoring queries, and its production version.
MAIN_MODEL = "forest_main"
MAIN_VERSION = "9"


def read_raw_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Read the frames, including duplicates, without the ``arrived_at`` column."""
    return read_table(spark, folder, "frames").drop("arrived_at")


def read_frames_for_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Read the frames, deduplicating only if duplicates would skew a sort."""
    return deduplicate_if_skewed(read_raw_frames(spark, folder))


def read_packets_with_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Read deduplicated IPv4 packets with their time deltas as computed for scoring."""
    return gaps.filter_displayed_packets(
        read_raw_frames(spark, folder), redelivered=True
    )


def labelled_packets(
    spark: SparkSession, folder: str, gaps_as_in_scoring: bool = False
) -> DataFrame:
    """Read deduplicated IPv4 packets sent by inventoried devices, with their labels and time deltas."""
    frames = read_raw_frames(spark, folder)
    mapping = read_packet_mapping(spark, folder)
    return gaps.labelled_packets(frames, mapping, gaps_as_in_scoring, redelivered=True)


def read_ipv4_packets(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read deduplicated IPv4 packets with the key and the given columns, or all columns if none are given."""
    packets = read_raw_frames(spark, folder).where(IS_IPV4)
    return (packets.selectExpr(*FRAME_KEY, *columns) if columns else packets).distinct()


def captures(spark: SparkSession, folder: str) -> DataFrame:
    return require_captures(read_table(spark, folder, "capture_files"))


def read_packet_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Read the device mapping for packets, skipping inventory rows without a class."""
    return build_device_mapping(read_table(spark, folder, "device_inventory"))


def read_flow_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Read the device mapping for flows, where an inventory row without a class clears earlier entries."""
    return build_device_mapping(
        read_table(spark, folder, "device_inventory"), blank_erases=True
    )


def model_outputs(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read deduplicated model outputs with the key and the given columns, which may include ``confidence``."""
    return (
        with_confidence(read_table(spark, folder, "model_outputs"))
        .selectExpr(*OUTPUT_KEY, *columns)
        .distinct()
    )


def holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Read deduplicated holdout predictions as a confusion table with a count of 1 per packet."""
    return (
        read_table(spark, folder, "holdout_pairs")
        .distinct()
        .selectExpr("*", "1L AS pairs")
    )


def create_store(spark: SparkSession, prefix: str) -> TableStore:
    return TableStore(spark, new_scratch_path(spark, prefix))


def create_workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, new_scratch_path(spark, "workspace"))


def create_workspace_with_main_model(spark: SparkSession, folder: str) -> Workspace:
    """Create a workspace and import all versions of ``MAIN_MODEL`` into its registry."""
    workspace = create_workspace(spark)
    entries, trees = (
        read_table(spark, folder, name) for name in ("model_registry", "forest_trees")
    )
    is_main_model = f"model_name = '{MAIN_MODEL}'"
    workspace.registry.import_tables(
        entries.where(is_main_model), trees.where(is_main_model)
    )
    return workspace
