"""Queries on the device inventory and the per-site update sheets."""

from pyspark.sql import DataFrame, SparkSession

from wirekind.functions import addresses
from wirekind.jobs import inventory_updates
from wirekind.operators import inventory
from wirekind.plans import inputs
from wirekind.scratch import new_scratch_path
from wirekind.sources.tables import read_table


def normalize_mac(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the inventory's manually entered MAC addresses. Invalid addresses become null."""
    inventory_df = read_table(spark, folder, "device_inventory").withColumn(
        "mac", addresses.normalize_mac("mac_address")
    )
    return inventory_df.selectExpr("row_no", "mac", "upper(mac) AS mac_upper")


def device_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and deduplicate the inventory to one class per MAC address."""
    return inputs.read_packet_mapping(spark, folder)


def resolve_sheet_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the MAC and class columns of each update sheet, and write a report of sheets missing either."""
    sheets = read_table(spark, folder, "inventory_sheets")
    inventory.find_rejected_sheets(sheets).write.json(
        new_scratch_path(spark, "rejected-sheets")
    )
    return inventory.sheet_columns(sheets).drop("headers")


def sheet_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract a MAC-to-class mapping from each update sheet, allowing for different header names."""
    return inventory.extract_sheet_mappings(
        read_table(spark, folder, "inventory_sheets")
    )


def inventory_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store the device mapping, upsert the update sheets into it, and return the merge outcome per MAC."""
    store = inputs.create_store(spark, "inventory")
    inventory_updates.store_mapping(inputs.read_packet_mapping(spark, folder), store)
    return inventory_updates.merge_sheets(
        read_table(spark, folder, "inventory_sheets"), store
    )


def relabel_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Store the packet labels, update them after merging the sheets, and return the relabelled packets."""
    store = inputs.create_store(spark, "packet-labels")
    frames = inputs.read_raw_frames(spark, folder)
    inventory_updates.store_mapping(inputs.read_packet_mapping(spark, folder), store)
    inventory_updates.store_packet_labels(frames, store)
    inventory_updates.merge_sheets(read_table(spark, folder, "inventory_sheets"), store)
    return inventory_updates.relabel_packets(frames, store)
