import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import timestamp_at, frame, table
from wirekind import scratch
from wirekind.errors import CommitConflictError, InputError
from wirekind.jobs.export import PACKETS, store_packets
from wirekind.sources.store import Table, TableStore
from wirekind.sources.tables import create_small_df

PAIRS_TABLE = Table("pairs")


def make_pairs_df(spark, **values):
    return create_small_df(spark, values.items(), "k string, v int")


def test_failed_commit_leaves_store_unchanged(spark, store):
    with pytest.raises(InputError):
        store.read(PAIRS_TABLE)
    with store.commit() as commit:
        commit.append(PAIRS_TABLE, make_pairs_df(spark, a=1))
    with pytest.raises(ZeroDivisionError), store.commit() as commit:
        commit.append(PAIRS_TABLE, make_pairs_df(spark, b=2))
        raise ZeroDivisionError
    assert (collect_sorted_rows(store.read(PAIRS_TABLE)), store.last_batch()) == (
        [("a", 1)],
        1,
    )


def test_concurrent_commit_conflicts_when_another_finishes_first(spark, store):
    with pytest.raises(CommitConflictError), store.commit() as slow_commit:
        slow_commit.append(PAIRS_TABLE, make_pairs_df(spark, a=1))
        with TableStore(spark, str(store.path)).commit() as fast_commit:
            fast_commit.append(PAIRS_TABLE, make_pairs_df(spark, b=2))
    assert collect_sorted_rows(store.read(PAIRS_TABLE)) == [("b", 2)]


def test_concurrent_blind_appends_get_unique_batch_numbers(spark, store):
    barrier = threading.Barrier(8)

    def append_value(value: int) -> None:
        with TableStore(spark, str(store.path)).commit(blind=True) as commit:
            commit.append(PAIRS_TABLE, make_pairs_df(spark, k=value))
            barrier.wait()

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(append_value, range(16)))
    assert (store.last_batch(), collect_sorted_rows(store.read(PAIRS_TABLE), "v")) == (
        16,
        [(value,) for value in range(16)],
    )


def test_batches_support_append_upsert_and_overwrite_as_plain_parquet(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "site [1] {a,b} 50%"))
    for df in (make_pairs_df(spark, a=1, b=1), make_pairs_df(spark, a=2, c=None), None):
        with store.commit() as commit:
            if df:
                commit.append(PAIRS_TABLE, df)
    assert collect_sorted_rows(store.read(replace(PAIRS_TABLE, key=("k",)))) == [
        ("a", 2),
        ("b", 1),
        ("c", None),
    ]
    assert collect_sorted_rows(store.read(replace(PAIRS_TABLE, whole=True))) == [
        ("a", 2),
        ("c", None),
    ]
    assert collect_sorted_rows(store.read(PAIRS_TABLE, batch=1)) == [("a", 1), ("b", 1)]
    assert_same_rows(
        store.read(PAIRS_TABLE), pq.read_table(str(store.path), columns=["k", "v"])
    )


def test_pinned_value_is_set_only_once(store):
    assert [
        store.pinned("colour", lambda colour=colour: colour)
        for colour in ("red", "blue")
    ] == ["red", "red"]


def test_store_packets_is_idempotent(spark, store):
    packets_df = table(spark, "frames", [frame(1), frame(2)])
    csv_dir = [store_packets(packets_df, store) for _ in range(2)][-1]
    assert_same_rows(store.read(PACKETS), packets_df)
    assert spark.read.csv(csv_dir, header=True).count() == 2


def test_scope_deletes_its_staged_tables_on_exit(spark):
    unscoped_df = scratch.stage(spark.range(3))
    with scratch.scope():
        scoped_file = Path(urlsplit(scratch.stage(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.parent.exists()
    assert unscoped_df.count() == 3


def test_stage_result_keeps_output_and_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(scratch.stage(spark.range(3)))
        return intermediate_dfs[0].where("id > 0")

    assert scratch.stage_result(build).count() == 2
    assert not Path(urlsplit(intermediate_dfs[0].inputFiles()[0]).path).exists()
