"""Build a mapping with one class per MAC address from manually maintained device inventory sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirekind.errors import InputError
from wirekind.functions.addresses import normalize_mac
from wirekind.functions.csv_cells import position_of
from wirekind.functions.sql import exprs, quoted
from wirekind.functions.text import normalize_names
from wirekind.operators.joins import join_lookup

# Accepted header names for the MAC and class columns, in order of preference.
MAC_HEADERS = ("mac address", "mac", "adres mac", "mac_address")
CLASS_HEADERS = (
    "klasa_urzadzenia",
    "klasa urzadzenia",
    "klasa",
    "class",
    "device_class",
    "klasa_urządzenia",
)

_CHANGE_TYPE_SQL = """
    CASE WHEN old_label IS NULL THEN 'inserted'
         WHEN new_label IS NULL THEN 'deleted'
         WHEN old_label != new_label THEN 'updated'
         ELSE 'unchanged' END AS action"""


def find_column(df: DataFrame, headers: Sequence[str]) -> str:
    """Return the column name matching the earliest entry in ``headers``, ignoring case and surrounding whitespace."""
    normalized_headers = [header.strip().lower() for header in headers]
    matches = [
        name
        for name in reversed(df.columns)
        if name.strip().lower() in normalized_headers
    ]
    if not matches:
        raise InputError(
            f"None of the columns {df.columns} is named {' or '.join(map(repr, headers))}."
        )
    return min(matches, key=lambda name: normalized_headers.index(name.strip().lower()))


def build_device_mapping(
    inventory: DataFrame,
    blank_erases: bool = False,
    mac_headers: Sequence[str] = MAC_HEADERS,
    class_headers: Sequence[str] = CLASS_HEADERS,
) -> DataFrame:
    """Deduplicate an inventory to one ``(mac, label, row_no)`` row per MAC, keeping the highest ``row_no``.

    Rows without a class are skipped or, with ``blank_erases``, delete their MAC from the mapping.
    Raises ``InputError`` if the MAC or class column is missing, or if the mapping is empty.
    """
    mac_column = find_column(inventory, mac_headers)
    label_column = find_column(inventory, class_headers)
    entries = (
        inventory.selectExpr(
            f"string({quoted(mac_column)}) AS mac",
            f"nullif(string({quoted(label_column)}), '') AS label",
            "row_no",
        )
        .withColumn("mac", normalize_mac("mac"))
        .where(
            "mac IS NOT NULL"
            if blank_erases
            else "label IS NOT NULL AND mac IS NOT NULL"
        )
    )
    mapping = (
        entries.groupBy("mac")
        .agg(*exprs("max_by(label, row_no) AS label", "max(row_no) AS row_no"))
        .where("label IS NOT NULL")
    )
    # Without deletes, any valid entry implies a non-empty mapping, so check the entries to avoid a shuffle.
    if (mapping if blank_erases else entries).isEmpty():
        raise InputError("The inventory maps no valid MAC address to a class.")
    return mapping


def sheet_columns(sheets: DataFrame) -> DataFrame:
    """Return each sheet's ``headers``, the positions of its MAC and class columns, and whether it has both."""
    headers = sheets.groupBy("sheet_id").agg(
        F.expr("first(if(sheet_row = 1, cells, NULL), true) AS headers")
    )
    return _find_column_positions(headers).selectExpr(
        "*", "mac_position IS NOT NULL AND class_position IS NOT NULL AS accepted"
    )


def find_rejected_sheets(sheets: DataFrame) -> DataFrame:
    """Return the sheets that are missing a MAC or class column, along with their headers."""
    return sheet_columns(sheets).where("NOT accepted").select("sheet_id", "headers")


def extract_sheet_mappings(sheets: DataFrame) -> DataFrame:
    """Return the last row for each MAC in each accepted sheet. A null ``label`` marks the MAC for deletion."""
    positions = _find_column_positions(
        sheets.where("sheet_row = 1").selectExpr("sheet_id", "cells AS headers")
    )
    accepted_sheets = positions.drop("headers").dropna()
    return (
        join_lookup(sheets.where("sheet_row > 1"), accepted_sheets, ["sheet_id"])
        .selectExpr(
            "*",
            "try_element_at(cells, mac_position) AS mac",
            "nullif(try_element_at(cells, class_position), '') AS label",
        )
        .withColumn("mac", normalize_mac("mac"))
        .where("mac IS NOT NULL")
        .groupBy("sheet_id", "mac")
        .agg(
            F.expr(
                "max_by(struct(label, sheet_row, uploaded_at), sheet_row) AS last_row"
            )
        )
        .select("sheet_id", "mac", "last_row.*")
    )


def merge_updates(mapping: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``extract_sheet_mappings`` output into a mapping, returning one row per MAC with an old or new class.

    The latest upload takes precedence, with ties broken by the highest sheet ID.
    """
    latest_updates = updates.groupBy("mac").agg(
        F.expr(
            "max_by(struct(label, sheet_id), struct(uploaded_at, sheet_id)) AS winner"
        )
    )
    return (
        mapping.join(latest_updates, "mac", "full")
        .selectExpr(
            "mac",
            "label AS old_label",
            "if(winner IS NULL, label, winner.label) AS new_label",
            "winner.sheet_id",
        )
        .where("old_label IS NOT NULL OR new_label IS NOT NULL")
        .selectExpr("mac", "old_label", "new_label", _CHANGE_TYPE_SQL, "sheet_id")
    )


def diff_mappings(old_mapping: DataFrame, new_mapping: DataFrame) -> DataFrame:
    """Return the MACs whose class differs between two mappings."""
    return (
        old_mapping.selectExpr("mac", "label AS old_label")
        .join(new_mapping.selectExpr("mac", "label AS new_label"), "mac", "full")
        .where("old_label IS DISTINCT FROM new_label")
        .selectExpr("*", _CHANGE_TYPE_SQL)
    )


def _find_column_positions(headers: DataFrame) -> DataFrame:
    """Find the MAC and class column positions in each sheet's ``headers``, using the rightmost of any duplicates."""
    return (
        headers.withColumn("mirrored", F.reverse(normalize_names("headers")))
        .withColumn("mac_from_right", position_of("mirrored", *MAC_HEADERS))
        .withColumn("class_from_right", position_of("mirrored", *CLASS_HEADERS))
        .selectExpr(
            "sheet_id",
            "headers",
            "array_size(headers) + 1 - mac_from_right AS mac_position",
            "array_size(headers) + 1 - class_from_right AS class_position",
        )
    )
