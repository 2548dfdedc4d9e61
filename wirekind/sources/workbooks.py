"""Read device inventories from Excel workbooks, CSV files or Parquet tables."""

import io
import posixpath
from collections.abc import Iterator
from functools import reduce
from xml.etree import ElementTree
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirekind.errors import InputError
from wirekind.functions.sql import quoted
from wirekind.scratch import stage
from wirekind.sources.csv import read_csv
from wirekind.sources.files import require_existing_path


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Read a device inventory with a ``row_no`` column from an ``.xlsx`` file, a ``.csv`` file or a Parquet table."""
    extension = posixpath.splitext(path)[1].lower()
    if extension == ".csv":
        return read_csv(spark, path, row_number="row_no")
    if extension == ".xlsx":
        sheet = read_workbooks(spark, path)
        header = sheet.where("sheet_row = 1").first()
        column_exprs = [
            f"get(cells, {i}) AS {quoted(name)}"
            for i, name in enumerate(header.cells if header else [])
            if name
        ]
        return sheet.where("sheet_row > 1").selectExpr(
            "sheet_row AS row_no", *column_exprs
        )
    inventory = spark.read.parquet(str(require_existing_path(spark, path)))
    if "row_no" not in inventory.columns:
        raise InputError(
            f"The inventory {path} needs a row_no column to tell which row is the latest."
        )
    return inventory


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the first sheet of each ``.xlsx`` file at ``path`` into the ``inventory_sheets`` schema.

    ``sheet_id`` is a hash of the file path, and ``uploaded_at`` is the file's modification time.
    """
    files = spark.read.load(
        str(require_existing_path(spark, path)),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="[!~]*.{xlsx,XLSX}",
    )
    parse_sheet_udf = F.udf(
        lambda content: list(_iter_sheet_rows(content)),
        "array<array<string>>",
        useArrow=True,
    )
    rows = files.select(
        "path", "modificationTime", F.posexplode(parse_sheet_udf("content"))
    )
    return stage(
        rows.selectExpr(
            "xxhash64(path) AS sheet_id",
            "pos + 1L AS sheet_row",
            "modificationTime AS uploaded_at",
            "col AS cells",
        )
    )


def _iter_sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Yield the first sheet's stored values as strings, row by row. A workbook is a zip archive of XML parts."""
    with ZipFile(io.BytesIO(content)) as archive:

        def read_part(name: str) -> ElementTree.Element:
            return ElementTree.fromstring(
                archive.read(posixpath.join("/xl", name).lstrip("/"))
            )

        shared_strings, sheet_ids = (
            [],
            read_part("workbook.xml").find("{*}sheets/{*}sheet").attrib.values(),
        )
        for relationship in read_part("_rels/workbook.xml.rels"):
            if relationship.get("Type").endswith("/sharedStrings"):
                shared_strings = [
                    _text(element) for element in read_part(relationship.get("Target"))
                ]
            elif relationship.get("Id") in sheet_ids:
                sheet = read_part(relationship.get("Target"))

    for row in sheet.iterfind("{*}sheetData/{*}row"):
        cells: list[str | None] = []
        for cell in row.iterfind("{*}c"):
            # The file omits empty cells, so derive the column number from the cell reference, such as "AB12".
            column = reduce(
                lambda acc, letter: acc * 26 + ord(letter) - 64,
                cell.get("r", "").strip("0123456789"),
                0,
            )
            value = (
                _text(cell.find("{*}is"))
                if cell.get("t") == "inlineStr"
                else cell.findtext("{*}v")
            )
            cells += [None] * (column - 1 - len(cells))
            cells.append(
                shared_strings[int(value)] if value and cell.get("t") == "s" else value
            )
        yield cells


def _text(element: ElementTree.Element | None) -> str | None:
    if element is None:
        return None
    return "".join(
        run.text or ""
        for run in [*element.iterfind("{*}t"), *element.iterfind("{*}r/{*}t")]
    )
