"""Shared utilities for streaming jobs: file sources and a sink that commits one store batch per micro-batch.

State is kept in Spark's state store, under the checkpoint in each job's table store directory.
"""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wirekind import scratch
from wirekind.sources.store import Commit, Table, TableStore
from wirekind.sources.tables import SCHEMAS

# Approximate input size limit per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 << 30

# By default, Spark skips files more than a week older than the newest file.
_FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d"}

# Spark rejects an aggregation after a custom stateful operator because a watermark could drop rows between them.
# These streams have no watermark, so the check is safe to disable. No-data micro-batches are disabled because, with
# state timeouts, they would prevent a stream from terminating after its backlog.
_STREAM_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_start_lock = threading.Lock()

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using the schema of the given input table."""
    rate_limit_options = (
        {} if max_batch_bytes is None else {"maxBytesPerTrigger": max_batch_bytes}
    )
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**_FILE_SOURCE_OPTIONS, **rate_limit_options)
        .parquet(path)
    )


def read_table_stream(store: TableStore, table: Table) -> DataFrame:
    """Read the batches of a stored table as a stream."""
    reader = store.spark.readStream.schema(table.schema).options(
        **_FILE_SOURCE_OPTIONS, maxBytesPerTrigger=MAX_BATCH_BYTES
    )
    return reader.parquet(store.folders(table))


def get_rocksdb_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB settings for streams with per-row state, to keep it on executor disks instead of the heap."""
    settings = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}
    if spark.conf.get("spark.hadoop.fs.file.impl", "").endswith(".RawLocalFileSystem"):
        # Hadoop can only copy RocksDB files to the checkpoint from its default local file system.
        settings |= {
            "fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
    return settings


def start_stream(
    df: DataFrame,
    store: TableStore,
    write_batch: Callable[[DataFrame, Commit], None],
    interval: str | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start an exactly-once query that commits its n-th micro-batch as batch n of a dedicated ``store``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it processes the
    available data and terminates. In both cases, restarting with the same store resumes from the checkpoint.
    ``settings`` are Spark configuration overrides that apply only to this query.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_batch(batch_id + 1):
            # The job stopped between the store commit and Spark's commit, so replay the batch only to update state.
            batch_df.write.save(format="noop", mode="append")
            return
        with scratch.scope(), store.commit(batch_id + 1) as commit:
            write_batch(batch_df, commit)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(
        write_batch_idempotently
    )
    conf = df.sparkSession.conf
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session configuration at startup, so the overrides can be reverted afterwards.
    overrides = {**_STREAM_SETTINGS, **(settings or {})}
    with _start_lock:
        original_settings = {name: conf.get(name, None) for name in overrides}
        try:
            for setting in overrides.items():
                conf.set(*setting)
            return writer.start(checkpointLocation=f"{store.path}/_checkpoint")
        finally:
            for name, value in original_settings.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)


def count_committed_batches(store: TableStore) -> int:
    """Return the number of micro-batches Spark has committed to the store's checkpoint."""
    return max(
        (
            int(name) + 1
            for name in (store.path / "_checkpoint/commits").matches("[0-9]*")
        ),
        default=0,
    )


def read_state(store: TableStore, num_batches: int | None = None) -> DataFrame:
    """Read each state entry's ``key`` and ``value`` after ``num_batches`` committed micro-batches (default: all)."""
    batch_id = (num_batches or count_committed_batches(store)) - 1
    return store.spark.read.load(
        f"{store.path}/_checkpoint", "statestore", batchId=batch_id
    )


class StreamChain:
    """Two streaming queries, where the second reads the output of the first.

    Chaining is needed because Spark allows only one custom stateful operator per query.
    """

    def __init__(
        self,
        first_query: StreamingQuery,
        start_second: Callable[[], StreamingQuery],
        interval: str | None,
    ):
        self._start_second = start_second
        self.streams = [first_query, start_second()] if interval else [first_query]

    def awaitTermination(self) -> None:
        """Block until both queries have processed the backlog or, with an interval, until either stops or fails."""
        try:
            if len(self.streams) == 1:
                self.streams[0].awaitTermination()
                self.streams.append(self._start_second())
                self.streams[1].awaitTermination()
            while not any(query.awaitTermination(1) for query in self.streams):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.streams:
            query.stop()
