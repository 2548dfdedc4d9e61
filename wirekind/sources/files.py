"""List directory trees in parallel and access their files from executors."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wirekind.errors import InputError
from wirekind.functions.sql import literal
from wirekind.scratch import stage
from wirekind.sources.paths import SharedPath
from wirekind.sources.tables import create_small_df

# A null size marks a directory that has not been listed yet.
_LISTING_SCHEMA = "relative_path string, size_bytes bigint"


def resolve_filesystem(root_uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path for use on executors."""
    return fs.FileSystem.from_uri(root_uri.replace("s3a://", "s3://", 1))


def require_existing_path(spark: SparkSession, path: str) -> SharedPath:
    location = SharedPath(spark, path)
    if not location.exists():
        raise InputError(f"There is no file or folder {path}.")
    return location


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(root_uri, relative_path, size_bytes)`` for a single file or for every file under a directory.

    Spark's built-in listing skips empty files and names that start with an underscore or a dot, and holds the result
    on the driver. Here the subdirectories of the top two levels are distributed to tasks, which list them recursively.
    """
    location = require_existing_path(spark, path)
    if location.is_file():
        root_uri = location.uri().rpartition("/")[0]
        entries = create_small_df(
            spark, [(location.name(), location.size())], _LISTING_SCHEMA
        )
    else:
        root_uri = location.uri()
        entries = create_small_df(spark, [("", None)], _LISTING_SCHEMA)
        for recursive in (False, False, True):
            entries = entries.mapInArrow(
                partial(_list_folders, root_uri, recursive), _LISTING_SCHEMA
            )
            if not recursive:
                entries = entries.repartition(
                    spark.sparkContext.defaultParallelism, "relative_path"
                )
        entries = stage(entries)
    return entries.selectExpr(f"{literal(root_uri)} AS root_uri", "*")


def _list_folders(
    root_uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(root_uri)
    included_types = (
        (fs.FileType.File,) if recursive else (fs.FileType.File, fs.FileType.Directory)
    )
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        for directory in (
            batch["relative_path"].filter(batch["size_bytes"].is_null()).to_pylist()
        ):
            listing = filesystem.get_file_info(
                fs.FileSelector(f"{root}/{directory}".rstrip("/"), recursive=recursive)
            )
            entries = [entry for entry in listing if entry.type in included_types]
            paths = [entry.path.removeprefix(root).lstrip("/") for entry in entries]
            yield pa.record_batch(
                [paths, [entry.size for entry in entries]], schema=batch.schema
            )
