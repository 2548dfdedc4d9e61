"""Incrementally load the packet table by decoding only captures that have not been ingested yet."""

from pyspark.sql import DataFrame

from wirekind import scratch
from wirekind.jobs.decode import Decoded
from wirekind.operators.joins import filter_by_keys
from wirekind.sources.store import Table, TableStore, retry_on_conflict

LOADED_PACKETS = Table("loaded_packets")
LOADED_CAPTURES = Table(
    "captures",
    schema="source_file string, load_no int, packets bigint, damaged boolean",
)


@retry_on_conflict
def load_new_captures(captures: DataFrame, store: TableStore) -> int:
    """Append packets from captures that have not been loaded yet, and return the load number.

    Empty and corrupt captures are also recorded, so they are not retried. Packets and audit records are committed
    atomically, so an interrupted load is safe to rerun. If two loads run concurrently, the later one retries.
    """
    with scratch.scope(), store.commit() as commit:
        # Anti-join on file names first to avoid reading the content of captures that are already loaded.
        new_files = captures.select("source_file").join(
            store.read(LOADED_CAPTURES), "source_file", "left_anti"
        )
        if not new_files.isEmpty():
            new_captures = (
                filter_by_keys(captures, new_files)
                if store.has(LOADED_PACKETS)
                else captures
            )
            decoded = Decoded.of(new_captures).staged()
            audit_records = decoded.audit().selectExpr(
                "source_file",
                f"{commit.number} AS load_no",
                "raw_rows AS packets",
                "status = 'bad' AS damaged",
            )
            commit.append(LOADED_PACKETS, decoded.raw_packets())
            commit.append(LOADED_CAPTURES, audit_records)
    return commit.number
