"""Append-only tables, stored as plain Parquet under ``<store>/batch=<number>/table=<name>``.

A batch is written to a staging directory and then renamed to its batch number. The rename is the only commit marker:
a job that fails before it changes nothing, and only one concurrent writer can claim a number, provided the file system
has atomic renames. Committed files are never overwritten or deleted, and any Parquet reader can read them.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirekind.errors import CommitConflictError, InputError
from wirekind.sources.paths import SharedPath
from wirekind.sources.tables import create_small_df


@dataclass(frozen=True)
class Table:
    """A table definition. Reads return the rows of all batches, or the latest row per ``key`` if one is set.

    If ``whole`` is set, each batch is a full snapshot. A table with a ``schema`` can be read before its first batch.
    """

    name: str
    key: tuple[str, ...] = ()
    whole: bool = False
    partition_by: tuple[str, ...] = ()
    schema: str | None = None


def retry_on_conflict(job: Callable) -> Callable:
    """Retry ``job`` whenever another writer commits first. Each conflict means that some writer made progress."""

    @wraps(job)
    def wrapper(*args, **kwargs):
        while True:
            with suppress(CommitConflictError):
                return job(*args, **kwargs)

    return wrapper


def get_latest_rows(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``batch`` for each key."""
    columns = df.drop("batch").columns
    latest_row = F.max_by(
        F.struct(*[name for name in columns if name not in key_columns]), "batch"
    ).alias("newest")
    return (
        df.groupBy(*key_columns)
        .agg(latest_row)
        .select(*key_columns, "newest.*")
        .select(columns)
    )


class TableStore:
    """A directory of tables that are committed together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = SharedPath(spark, path)
        if (self.path / "_commits").exists():
            raise InputError(
                f"The store {path} has the commit log of an earlier wirekind. Load it anew."
            )

    def last_batch(self, table: Table | None = None) -> int:
        """Return the latest batch number of the store, or of ``table`` if given; 0 if there is none."""
        batch_paths = self.path.matches(
            "batch=*" + (f"/table={table.name}" if table else "")
        )
        return max(
            (
                int(path.removeprefix("batch=").partition("/")[0])
                for path in batch_paths
            ),
            default=0,
        )

    def has(self, table: Table) -> bool:
        return self.last_batch(table) > 0

    def has_batch(self, batch_number: int) -> bool:
        return (self.path / f"batch={batch_number}").exists()

    def read(self, table: Table, batch: int | None = None) -> DataFrame:
        """Read the current state of the table, or only the rows written by ``batch``."""
        df = self.batches(
            table, self.last_batch(table) if table.whole and batch is None else batch
        )
        return get_latest_rows(df, table.key) if table.key else df.drop("batch")

    def batches(self, table: Table, batch: int | None = None) -> DataFrame:
        """Read the rows as written, including their ``batch`` number."""
        schema = table.schema and f"{table.schema}, batch bigint"
        if self.has(table):
            df = self.spark.read.load(
                self.folders(table, batch), "parquet", schema, basePath=str(self.path)
            )
            return df.drop("table")
        if schema is None:
            raise InputError(f"No {table.name} have been stored in {self.path} yet.")
        return create_small_df(self.spark, [], schema)

    def folders(self, table: Table, batch: int | None = None) -> str:
        """Return a glob that matches the table's directories."""
        return f"{self.path.as_glob()}/batch={batch or '*'}/table={table.name}"

    @contextmanager
    def commit(
        self, batch_number: int | None = None, blind: bool = False
    ) -> Iterator["Commit"]:
        """Commit the block's writes as ``batch_number`` (by default the next batch), unless the block raises.

        Raises ``CommitConflictError`` if another writer claimed that number first, so read the store inside the block.
        A ``blind`` commit only appends rows that do not depend on the store, and takes the next free number.
        """
        commit = Commit(
            self.spark, self._new_draft(), batch_number or self.last_batch() + 1
        )
        yield commit
        while not self._publish(commit.folder, f"batch={commit.number}"):
            if not blind:
                raise CommitConflictError(
                    f"Another writer stored batch {commit.number} of {self.path}."
                )
            commit.folder = self._recovered(commit.folder, f"batch={commit.number}")
            commit.number += 1

    def pinned(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Return a small JSON value persisted with the store, creating it on first use. The first writer wins."""
        if not (self.path / f"_{name}").exists():
            staging_dir = self._new_draft()
            (staging_dir / "value.json").write_json(default_factory())
            self._publish(staging_dir, f"_{name}")
        return (self.path / f"_{name}/value.json").read_json()

    def _new_draft(self) -> SharedPath:
        return self.path / f"_draft-{uuid.uuid4().hex}"

    def _publish(self, staging_dir: SharedPath, target_name: str) -> bool:
        """Try to rename the staging directory to ``target_name`` and return whether it was published.

        A rename never replaces a non-empty directory, so the signature file there identifies the successful writer.
        """
        signature = staging_dir.name() + ".signature"
        if not (staging_dir / signature).exists():
            (staging_dir / signature).create()
        with suppress(FileExistsError):
            staging_dir.move_to(self.path / target_name)
        return (self.path / target_name / signature).exists()

    def _recovered(self, staging_dir: SharedPath, target_name: str) -> SharedPath:
        """Locate the staging directory after a conflict. In a race, the rename may have moved it inside the target."""
        return (
            staging_dir
            if staging_dir.exists()
            else self.path / target_name / staging_dir.name()
        )


@dataclass
class Commit:
    """An in-progress batch that is written to its staging directory, ``folder``."""

    spark: SparkSession
    folder: SharedPath
    number: int

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Write this batch's rows for ``table``. Return a scan of them, valid only until the batch is published."""
        table_dir = self.folder / f"table={table.name}"
        df.write.parquet(str(table_dir), partitionBy=list(table.partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(table_dir.as_glob())
