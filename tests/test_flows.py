from itertools import groupby

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.rows import PLUG, arp, frame, reply, table, make_out_of_order_frames
from wirekind.operators.flow_meter import flow_meter_features
from wirekind.operators.flows import packet_flows
from wirekind.plans import flows as queries


def test_splits_flow_only_when_gap_exceeds_idle_timeout(spark):
    rows = [
        frame(1, 0),
        reply(2, 120),
        reply(3, "240.000000001"),
        frame(4, "240.000000001"),
        arp(5, 180),
    ]
    rows += [
        frame(6, 180, tcp_dstport=None),
        frame(7, 180, source_file="b.pcap", tcp_len=None),
    ]
    columns = (
        "first_frame",
        "src_port",
        "flow_duration",
        "fwd_packets",
        "bwd_packets",
        "bwd_byte_rate > 0",
    )
    assert collect_sorted_rows(
        packet_flows(table(spark, "frames", rows + rows[:2])),
        *columns,
        "fwd_min_header",
    ) == [
        (1, 40000, 120.0, 1, 1, True, 40),
        (3, 443, 0.0, 1, 1, False, 40),
        (7, 40000, 0.0, 1, 0, False, 0),
    ]


def test_first_packet_is_selected_by_timestamp_not_frame_number(spark):
    flows_df = packet_flows(
        table(spark, "frames", [frame(1, 2), reply(2, 1), frame(3, 9)]), idle_seconds=5
    )
    assert collect_sorted_rows(
        flows_df, "first_frame", f"src_mac = '{PLUG}'", "bwd_packets"
    ) == [(2, True, 1), (3, False, 0)]


def reference_flow_features(packets: list[dict]) -> dict:
    """Compute flow meter features for one flow's ordered packets (naive reference implementation)."""
    times = [
        float(packet["frame_time_epoch"] - packets[0]["frame_time_epoch"])
        for packet in packets
    ]
    gaps = np.diff(times)
    active_periods = np.split(times, np.flatnonzero(gaps > 5) + 1)
    samples = {
        "gap": gaps,
        "idle": gaps[gaps > 5],
        "active": [period[-1] - period[0] for period in active_periods],
    }
    features = {"subflows": 1 + (gaps > 1).sum(), "active_periods": len(active_periods)}

    runs: list[list[dict]] = []
    for packet in (packet for packet in packets if packet["tcp_len"]):
        previous = runs[-1][-1] if runs else {"is_forward": None}
        if (
            previous["is_forward"] != packet["is_forward"]
            or packet["frame_time_epoch"] - previous["frame_time_epoch"] > 1
        ):
            runs.append([])
        runs[-1].append(packet)

    for direction, is_forward in (("fwd", True), ("bwd", False)):
        packet_indices = [
            index
            for index, packet in enumerate(packets)
            if packet["is_forward"] == is_forward
        ]
        samples[f"{direction}_gap"] = np.diff(
            [times[index] for index in packet_indices]
        )
        samples[f"{direction}_len"] = [
            packets[index]["frame_len"] for index in packet_indices
        ]
        bulks = [
            run for run in runs if len(run) >= 4 and run[0]["is_forward"] == is_forward
        ]
        bulk_seconds = float(
            sum(
                run[-1]["frame_time_epoch"] - run[0]["frame_time_epoch"]
                for run in bulks
            )
        )
        bulk_bytes = sum(packet["tcp_len"] for run in bulks for packet in run)
        features[f"{direction}_bulks"] = len(bulks)
        features[f"{direction}_bulk_byte_rate"] = (
            bulk_bytes / bulk_seconds if bulk_seconds else 0
        )
        features[f"{direction}_packets_per_subflow"] = (
            len(packet_indices) / features["subflows"]
        )
        features[f"{direction}_initial_window"] = (
            packets[packet_indices[0]]["tcp_window_size_value"] if packet_indices else 0
        )
    for name, values in samples.items():
        for statistic in ("min", "max", "mean", "std"):
            features[f"{name}_{statistic}"] = (
                getattr(np, statistic)(values) if len(values) else 0
            )
    return features


def test_flow_meter_features_match_reference_implementation(spark, tiny_tables):
    # A bulk transfer that spans time buckets and is not split by pure ACKs, then a zero-duration backward bulk.
    burst = [frame(n, f"{n * 0.9:.1f}") for n in range(60)] + [
        reply(60 + n, n + 0.05, tcp_len=0) for n in range(40)
    ]
    burst += [reply(100 + n, 70, tcp_window_size_value=n) for n in range(4)]
    frames_df = table(
        spark,
        "frames",
        make_out_of_order_frames(seed=2)
        + [row | {"source_file": "c.pcap"} for row in burst],
    )
    actual = {row[:2]: row for row in flow_meter_features(frames_df).collect()}

    sort_keys = [
        (name, "ascending")
        for name in ("source_file", "first_frame", "frame_time_epoch", "frame_number")
    ]
    packets = (
        run_sql("flow_packets", tiny_tables, frames=frames_df.toArrow())
        .sort_by(sort_keys)
        .to_pylist()
    )
    flows = groupby(
        packets, lambda packet: (packet["source_file"], packet["first_frame"])
    )
    expected = {
        key: reference_flow_features(list(flow_packets)) for key, flow_packets in flows
    }
    assert actual.keys() == expected.keys()
    for key, features in expected.items():
        assert {name: actual[key][name] for name in features} == pytest.approx(
            features, abs=1e-9
        )
    assert (
        actual["c.pcap", 0].fwd_packets_per_bulk,
        actual["c.pcap", 0].bwd_bulks,
    ) == (60, 1)


def test_flow_meter_features_include_exported_flow_columns(spark, tiny_tables):
    features = queries.flow_meter_features(spark, tiny_tables).toArrow()
    exported_df = queries.export_capture_flows(spark, tiny_tables).withColumnRenamed(
        "source_pcap", "source_file"
    )
    assert_same_rows(features.select(exported_df.columns), exported_df)
    assert not any(column.null_count for column in features.columns)
