"""Add device class labels to flow meter CSV files.

Use a mapping in which a blank class clears earlier ones: ``build_device_mapping(inventory, blank_erases=True)``.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wirekind.errors import InputError
from wirekind.functions.csv_cells import (
    cell_value,
    cell_values,
    position_of,
    split_cells,
    written_cell,
)
from wirekind.functions.sql import literal, quoted
from wirekind.operators.joins import join_lookup
from wirekind.operators.labeling import (
    FLOW_LABEL_COLUMN,
    FLOW_MAC_COLUMN,
    coverage_aggregates,
    with_flow_label,
)
from wirekind.schema import UNKNOWN_CLASS
from wirekind.scratch import stage
from wirekind.sources.csv import format_line, parse_line, read_csv, write_csv
from wirekind.sources.lines import read_lines
from wirekind.sources.trees import write_tree

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FlowLabelingResult:
    """A DataFrame over the output CSV, with counts of the rows kept and dropped during labelling."""

    rows: DataFrame
    total_rows: int = 0
    kept_rows: int = 0
    removed_rows: int = 0
    invalid_mac_rows: int = 0


@dataclass(frozen=True)
class DirectoryLabelingResult:
    """The output rows, and a ``(written_path, flows)`` summary of each output file."""

    rows: DataFrame
    files: DataFrame


def label_flows(
    flows: DataFrame,
    mapping: DataFrame,
    output: str,
    mac_column: str = FLOW_MAC_COLUMN,
    label_column: str = FLOW_LABEL_COLUMN,
) -> FlowLabelingResult:
    """Label flows by sender MAC and write them as CSV, keeping all columns and dropping unmatched flows."""
    coverage = Observation()
    labelled = with_flow_label(flows, mapping, mac_column, label_column)
    observed = labelled.observe(
        coverage, *coverage_aggregates(mac_column, label_column)
    )
    written = write_csv(observed.where(f"{quoted(label_column)} IS NOT NULL"), output)
    counts = coverage.get
    logger.info("Labelled flows in %s: %s", output, counts)
    return FlowLabelingResult(written, **counts)


def label_flow_csv(
    spark: SparkSession, path: str, mapping: DataFrame, output: str, **columns: str
) -> FlowLabelingResult:
    """Run ``label_flows`` on a CSV file, or on a directory of files with the same header."""
    return label_flows(read_csv(spark, path), mapping, output, **columns)


def label_flow_folder(
    spark: SparkSession,
    path: str,
    mapping: DataFrame,
    output: str,
    pattern: str = "*.csv",
    **options: str,
) -> DataFrame:
    """Run ``label_flow_lines`` on the files in a directory tree that match ``pattern``."""
    return label_flow_lines(
        read_lines(spark, path, pattern, quoted_breaks=True), mapping, output, **options
    )


def label_flow_records(
    records: DataFrame, mapping: DataFrame, output: str, suffix: str = ".csv"
) -> DirectoryLabelingResult:
    """Run ``label_flow_lines`` on records keyed by ``flow_file`` and ``line_no``, then read the output back."""
    matching = records.where(
        f"endswith(flow_file, {literal(suffix)})"
    ).withColumnRenamed("flow_file", "relative_path")
    if matching.isEmpty():
        raise InputError(f"No flow file ends in {suffix}.")
    schema = matching.drop("relative_path").schema
    headers = matching.select(
        "relative_path", F.lit(1), F.lit(",".join(schema.names))
    ).distinct()
    lines = matching.select(
        "relative_path", "line_no", format_line(schema.names).alias("line_text")
    ).union(headers)
    files = label_flow_lines(lines, mapping, output)

    written = read_lines(
        records.sparkSession, output, f"*{suffix}", quoted_breaks=True
    ).where("line_no > 1")
    rows = written.withColumn(
        "cells",
        parse_line(f"{schema.toNullable().toDDL()}, {FLOW_LABEL_COLUMN} string"),
    )
    return DirectoryLabelingResult(
        rows.selectExpr("relative_path AS flow_file", "cells.*"), files
    )


def label_flow_lines(
    lines: DataFrame,
    mapping: DataFrame,
    output: str,
    mac_column: str = FLOW_MAC_COLUMN,
    label_column: str = FLOW_LABEL_COLUMN,
    unknown: str = UNKNOWN_CLASS,
) -> DataFrame:
    """Label every row of the CSV files in ``lines``, write them to ``output``, and return the list of output files.

    Files may have different schemas or no data rows. All files are processed in a single pass over their lines, and
    only the MAC and label fields are modified.
    """
    layouts = stage(
        _resolve_flow_layouts(lines.where("line_no = 1"), mac_column, label_column)
    )
    if invalid_layout := layouts.where("mac_position IS NULL").first():
        raise InputError(
            f"The flow file {invalid_layout.relative_path} has no column {mac_column!r}."
        )
    flows = (
        join_lookup(
            lines.where("line_no != 1 AND line_text != ''"),
            layouts.drop("header"),
            ["relative_path"],
        )
        .withColumn("cells", split_cells("line_text"))
        .selectExpr("*", "try_element_at(cells, mac_position) AS mac")
        .withColumn("mac", cell_value("mac"))
    )
    # Extra fields beyond the header width are preserved at the end of the line.
    output_line_sql = """
        array_join(transform(sequence(1, greatest(width, label_position)), place ->
            CASE place WHEN mac_position THEN mac WHEN label_position THEN label
                       ELSE try_element_at(cells, place) END) || slice(cells, width + 1, size(cells)), ',', '')"""
    labelled = with_flow_label(flows, mapping, "mac", "label").fillna(
        unknown, ["label"]
    )
    labelled = labelled.withColumn("label", written_cell("label"))
    rows = labelled.selectExpr(
        "relative_path", "line_no", f"{output_line_sql} AS line_text"
    )
    files = write_tree(
        rows.union(layouts.selectExpr("relative_path", "1", "header")), output
    )
    logger.info("Wrote %d labelled flow files under %s", files.count(), output)
    return files.selectExpr("written_path", "lines - 1 AS flows")


def _resolve_flow_layouts(
    headers: DataFrame, mac_column: str, label_column: str
) -> DataFrame:
    """Return each file's MAC and label column positions and output header, reusing any existing label column."""
    return (
        headers.withColumns(
            {"names": cell_values("line_text"), "new_name": F.lit(label_column)}
        )
        .withColumns(
            {
                "mac_position": position_of("names", mac_column),
                "existing": position_of("names", label_column),
                "new_name": written_cell("new_name"),
            }
        )
        .selectExpr(
            "relative_path",
            "mac_position",
            "coalesce(existing, array_size(names) + 1) AS label_position",
            "array_size(names) AS width",
            "if(existing IS NULL, concat(line_text, ',', new_name), line_text) AS header",
        )
    )
