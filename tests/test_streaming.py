"""Test that streaming results match batch results regardless of micro-batch boundaries, redeliveries and restarts."""

import random
import time
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.rows import (
    CAMERA,
    PLUG,
    STRANGER,
    timestamp_at,
    frame,
    make_mapping_df,
    reply,
    table,
    make_out_of_order_frames,
)
from wirekind.models.stored_forest import StoredForest
from wirekind.operators.gaps import filter_displayed_packets
from wirekind.schema import GAP_COLUMNS
from wirekind.sources.paths import SharedPath
from wirekind.sources.tables import read_table
from wirekind.streaming import flows, live_tables
from wirekind.streaming.runner import read_parquet_stream, read_state

ON_TIME_CONDITION = "unix_micros(arrived_at) <= (frame_time_epoch + 3600) * 1000000"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes each batch to the source directory and restarts the stream to process it."""
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def run_batches(start_query, table_name, *batches):
        for rows in batches:
            pq.write_table(
                table(spark, table_name, rows).toArrow(),
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            )
            start_query(
                read_parquet_stream(spark, str(source_dir), table_name)
            ).awaitTermination()

    return run_batches


@pytest.fixture
def inventory(spark):
    devices = enumerate([(CAMERA, "camera"), (PLUG, "plug")])
    rows = [
        {"row_no": row_no, "mac_address": mac, "device_class": label}
        for row_no, (mac, label) in devices
    ]
    return table(spark, "device_inventory", rows).toArrow()


def make_ordered_batches(rows: list[dict], num_batches: int) -> list[list[dict]]:
    """Split rows into batches by arrival time, adding some duplicates from earlier batches to simulate redelivery."""
    sorted_rows = sorted(rows, key=lambda row: row["arrived_at"])
    batch_size = -(-len(sorted_rows) // num_batches)
    return [
        sorted_rows[start : start + batch_size] + sorted_rows[:start:7]
        for start in range(0, len(sorted_rows), batch_size)
    ]


def make_shuffled_batches(rows: list[dict]) -> list[list[dict]]:
    shuffled_rows = random.Random(0).sample(rows, len(rows))
    return [shuffled_rows[::2], shuffled_rows[1::2] + shuffled_rows[:40]]


def make_gap_sensitive_forest() -> StoredForest:
    """Build a forest whose confidence encodes both gap features, so that an incorrect gap shows up in the output."""
    thresholds = [-100, -49, -1, 0, 0.05, 0.3, 1, 4, 46, 100, 122, 500, 901, 1500]
    trees = []
    for gap_column, scale in zip(GAP_COLUMNS, (64, 4096), strict=True):
        nodes = []
        for index, threshold in enumerate(thresholds):
            leaf = (None, None, None, None, [1 - index / scale, index / scale])
            nodes += [
                (gap_column, threshold, len(nodes) + 1, len(nodes) + 2, None),
                leaf,
            ]
        trees.append([*nodes, (None, None, None, None, [1 - 20 / scale, 20 / scale])])
    return StoredForest(["a", "b"], trees)


def test_flows_are_extended_merged_and_reversed_across_batches(
    spark, store, deliver, tiny_tables
):
    initial_frames = [
        frame(2, 100, source_file="c.pcap"),
        frame(4, 300, source_file="c.pcap"),
    ]
    bridging_frames = [
        reply(n, seconds, source_file="c.pcap", arrived_at=timestamp_at(310))
        for n, seconds in ((1, 0), (3, 200))
    ]
    rows = make_out_of_order_frames(seed=4) + bridging_frames
    deliver(
        partial(flows.start_flows, store=store),
        "frames",
        initial_frames,
        [],
        *make_ordered_batches(rows, 3),
    )
    on_time_frames = (
        table(spark, "frames", initial_frames + rows).where(ON_TIME_CONDITION).toArrow()
    )
    assert_same_rows(
        flows.read_all_flows(store),
        run_sql("packet_flows", tiny_tables, frames=on_time_frames),
    )
    assert (
        0 < flows.read_closed_flows(store).count() < flows.read_all_flows(store).count()
    )


@pytest.mark.parametrize(
    "published", [False, True], ids=["before the commit", "after the commit"]
)
def test_rows_are_written_exactly_once_after_crash(
    spark, store, deliver, tiny_tables, inventory, monkeypatch, published
):
    rows = make_out_of_order_frames(seed=5)
    first_batch, second_batch = make_shuffled_batches(rows)
    start_query = partial(
        live_tables.start_labelling, mapping=make_mapping_df(spark), store=store
    )
    original_move_to = SharedPath.move_to

    def failing_move_to(source, target):
        if published:
            original_move_to(source, target)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SharedPath, "move_to", failing_move_to)
        deliver(start_query, "frames", first_batch)
    deliver(start_query, "frames", second_batch)
    table_overrides = {
        "frames": table(spark, "frames", rows).toArrow(),
        "device_inventory": inventory,
    }
    assert_same_rows(
        store.read(live_tables.LABELLED_PACKETS),
        run_sql("label_packets", tiny_tables, **table_overrides),
    )


def test_many_short_runs_use_rocksdb_state_and_only_native_operators(
    spark, store, deliver
):
    base_row = {
        "model_name": "m",
        "frame_time_epoch": 7200,
        "predicted": "a",
        "classes": ["a"],
    }
    rows = [
        base_row
        | {"run_id": n // 2, "sample_idx": n % 2, "probabilities": [0.25 + n % 2 / 2]}
        for n in range(400)
    ]
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    queries = []
    original_provider = spark.conf.get(provider_key)

    def start_query(outputs_df):
        queries.append(live_tables.start_prediction_windows(outputs_df, store))
        return queries[-1]

    deliver(start_query, "model_outputs", rows[:300] * 2, rows[100:])
    assert collect_sorted_rows(
        store.read(live_tables.PREDICTION_WINDOWS), "packets", "avg_confidence"
    ) == [(400, 0.5)]
    operators = {
        operator.operatorName: operator
        for operator in queries[-1].lastProgress.stateOperators
    }
    assert (
        set(operators) == {"dedupe", "stateStoreSave"}
        and "rocksdbSstFileSize" in operators["dedupe"].customMetrics
    )
    assert spark.conf.get(provider_key) == original_provider


def test_deduplicates_across_batches_with_one_state_row_per_block(
    spark, store, deliver
):
    rows = [
        frame(frame_number)
        for frame_number in [-(2**63), -1, *range(300), 2**15 - 1, 2**15, 2**63 - 1]
    ]
    start_query = partial(
        live_tables.start_labelling, mapping=make_mapping_df(spark), store=store
    )
    unknown_device_frame = frame(1, source_file="b.pcap", eth_src=STRANGER)
    deliver(
        start_query,
        "frames",
        rows[::3],
        rows[1::3],
        [unknown_device_frame],
        rows[2::3],
        rows,
    )
    assert collect_sorted_rows(
        store.read(live_tables.LABELLED_PACKETS), "frame_number"
    ) == [(row["frame_number"],) for row in rows]
    assert read_state(store).count() == 5


def test_running_streams_close_flows_of_idle_capture(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(flows, "USUAL_DISORDER_SECONDS", -flows.LATE_AFTER_SECONDS)
    (tmp_path / "feed").mkdir()
    pipeline = flows.start_flows(
        read_parquet_stream(spark, str(tmp_path / "feed"), "frames"),
        store,
        "1 second",
        idle_seconds=1,
    )
    try:
        for name in ("quiet", "next"):
            pq.write_table(
                table(spark, "frames", [frame(1, source_file=name)]).toArrow(),
                tmp_path / name,
            )
            (tmp_path / name).rename(tmp_path / "feed" / name)
            for query in pipeline.streams:
                query.processAllAvailable()
            time.sleep(1)
    finally:
        pipeline.stop()
    assert collect_sorted_rows(flows.read_closed_flows(store), "source_file") == [
        ("quiet",)
    ]
    assert collect_sorted_rows(flows.read_all_flows(store), "source_file") == [
        ("next",),
        ("quiet",),
    ]
