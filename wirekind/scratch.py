"""Intermediate tables in the cluster's shared checkpoint directory.

A result that several steps read is materialized there once. Unlike a cached DataFrame, it survives
executor loss, and Spark has its size statistics when planning the next step.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wirekind.sources.paths import SharedPath


class _StagingFolder(SharedPath):
    """A temporary folder with a unique random name. The library never deletes files outside these folders."""

    def __init__(self, spark: SparkSession, within: str | None = None):
        super().__init__(
            spark,
            (
                f"{within}/_draft-{uuid.uuid4().hex}"
                if within
                else new_scratch_path(spark, "stage")
            ),
        )

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


_scoped_folders: ContextVar[list[_StagingFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='wirekind-')}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/wirekind/{prefix}-{uuid.uuid4().hex}"


def stage(
    rows: DataFrame,
    reader: SparkSession | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Materialize ``rows`` to a temporary Parquet table and return a DataFrame that reads it.

    The table is deleted when the enclosing ``scope`` exits, or at application exit if there is no scope.
    ``reader`` is the session that reads it back, by default the one that wrote it. ``options`` are passed to the writer.
    """
    spark = reader or rows.sparkSession
    folder = _StagingFolder(spark)
    scoped_folders = _scoped_folders.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    rows.write.options(**(options or {})).parquet(str(folder))
    if scoped_folders is None:
        folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(str(folder))


@contextmanager
def scope() -> Iterator[None]:
    """Delete the tables staged inside the block on exit, so they do not accumulate in long-running jobs."""
    folders: list[SharedPath] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def draft_folder(spark: SparkSession, within: str) -> Iterator[SharedPath]:
    """Yield a hidden staging folder whose files can be renamed into ``within``. Any remaining files are deleted on exit."""
    folder = _StagingFolder(spark, within)
    try:
        yield folder
    finally:
        folder.remove()


def stage_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by ``build_df``, then delete the intermediate tables staged while building it."""
    outer_context = copy_context()
    with scope():
        return outer_context.run(stage, build_df())
