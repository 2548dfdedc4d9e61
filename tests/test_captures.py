"""Tests for decoding and exporting captures, validated against a reference dissector."""

import csv
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import wire
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.dissect import dissect, is_capture_file
from tests.support.rows import CAMERA, STRANGER, table
from tests.support.wire import ethernet, ipv4, tcp, udp
from wirekind.errors import DamagedCaptureError, InputError
from wirekind.jobs import export
from wirekind.jobs.ingest import load_new_captures
from wirekind.schema import EXPORT_FIELDS, FRAME_KEY
from wirekind.sources.captures import find_captures, build_manifest, read_records
from wirekind.sources.tables import read_table

TLS = b"\x17\x03\x03\x00\x01x"
EDGE_CASE_FRAMES = [
    ethernet(ipv4(6, tcp(TLS, flags=0xFC2, options=bytes(12)), options=bytes(8))),
    ethernet(ipv4(6, tcp(TLS, ports=(53, 1)))),
    ethernet(ipv4(6, tcp())) + b"\x16\x03 padding that looks like TLS",
    ethernet(ipv4(6, tcp(b"\x16"))) + b"\x03",
    ethernet(ipv4(17, udp(ports=(1900, 65535)), source="255.0.128.1"), tags=(0x8100,)),
    ethernet(ipv4(17, udp()), tags=(0x88A8, 0x8100)),
    ethernet(ipv4(17, udp()), tags=(0x8100,) * 300),
    ethernet(ipv4(17, udp(), fragment=0x2000)),
    ethernet(ipv4(17, udp(), fragment=0x1000)),
    ethernet(ipv4(1, b"\x0b" + bytes(7) + ipv4(17, udp(), options=bytes(4)))),
    ethernet(ipv4(1, b"\x03" + bytes(7) + ipv4(6, tcp()))),
    ethernet(ipv4(1, b"\x08" + bytes(7) + ipv4(17, udp()))),
    ethernet(ipv4(2, bytes(8))),
    ethernet(ipv4(47, tcp())),
    ethernet(bytes(28), STRANGER, ether_type=0x0806),
    ethernet(b"", tags=(0x8100,))[:-1],
    b"",
]


def to_arrow_table(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema)


@pytest.fixture(scope="module")
def files(tables):
    rows = pq.read_table(f"{tables}/capture_files.parquet").to_pylist()
    return [row for row in rows if is_capture_file(row["source_file"])]


@pytest.fixture(scope="module")
def dissected(files):
    return {
        row["source_file"]: dissect(row["source_file"], row["file_bytes"])
        for row in files
    }


@pytest.fixture(scope="module")
def frames(dissected):
    return [row for rows, _ in dissected.values() for row in rows]


@pytest.fixture(scope="module")
def sql(spark, tables, frames):
    """Return a cached function that runs a named SQL query against the dissected frames."""
    frames_table = table(spark, "frames", frames).toArrow()
    return cache(lambda name: run_sql(name, tables, frames=frames_table))


@pytest.fixture
def tree(tmp_path):
    """Create a capture directory with edge-case file names and one intentionally truncated file."""
    valid_pcap = wire.pcap(EDGE_CASE_FRAMES[:2])
    contents = {
        "site 1/load 50%+küche.pcap": valid_pcap,
        "_hidden/.deep/er/still/_x.pcapng": wire.pcapng(
            [ethernet(ipv4(17, udp()), STRANGER)]
        ),
        "cut.pcap": valid_pcap[:-1],
        "empty.pcap": b"",
        "site 1/._sidecar.pcap": valid_pcap,
        "upper.PCAP": valid_pcap,
    }
    for name, content in contents.items():
        (tmp_path / "in 100%" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in 100%" / name).write_bytes(content)
    return str(tmp_path / "in 100%")


def parametrize_queries(*names: str):
    cases = [
        pytest.param(name, marks=pytest.mark.query(name, "sf0.01")) for name in names
    ]
    return pytest.mark.parametrize("result", cases, indirect=True)


@parametrize_queries("capture_records", "capture_scan")
def test_decodes_all_frames(result, frames):
    assert_same_rows(result, to_arrow_table(frames, result.schema))


@parametrize_queries("capture_protocol_stack")
def test_protocol_stacks_match_reference(result, frames):
    assert_same_rows(
        result,
        to_arrow_table([row for row in frames if "ip_src" in row], result.schema),
    )


@parametrize_queries("export_raw_packets")
def test_raw_export_round_trips_losslessly(result, sql):
    expected = sql("store_ipv4_packets").join(
        sql("packet_time_deltas"), list(FRAME_KEY)
    )
    assert_same_rows(result, expected.select(result.column_names))


@parametrize_queries("export_labeled_packets")
def test_labelled_export_time_deltas_match_training_features(result, sql):
    time_deltas = sql("training_features").select(
        [*FRAME_KEY, "frame_time_delta", "frame_time_delta_displayed"]
    )
    assert_same_rows(
        result,
        sql("label_packets")
        .join(time_deltas, list(FRAME_KEY))
        .select(result.column_names),
    )


@parametrize_queries("ingest_audit")
def test_ingest_audit_covers_all_captures(spark, result, sql, dissected):
    labelled_source_files = sql("label_packets")["source_file"].to_pylist()
    expected = []
    for name, (rows, is_corrupt) in sorted(dissected.items()):
        status = (
            "bad" if is_corrupt else "ok" if name in labelled_source_files else "empty"
        )
        expected.append(
            (
                name,
                status,
                len(rows),
                sum("ip_src" in row for row in rows),
                labelled_source_files.count(name),
                is_corrupt,
            )
        )
    assert (
        collect_sorted_rows(
            spark.createDataFrame(result), "* EXCEPT (reason)", "reason IS NOT NULL"
        )
        == expected
    )


@parametrize_queries("export_capture_flows")
def test_flow_export_matches_reference(result, sql):
    assert_same_rows(
        result.rename_columns({"source_pcap": "source_file"}), sql("packet_flows")
    )


@parametrize_queries("incremental_capture_ingest")
def test_incremental_ingest_loads_each_capture_in_first_batch_after_arrival(
    spark, result, files, dissected
):
    expected = []
    for file in files:
        rows, is_corrupt = dissected[file["source_file"]]
        load_no = 1 if file["arrived_at"] < datetime(2026, 3, 16, tzinfo=UTC) else 2
        expected.append(
            (
                file["source_file"],
                load_no,
                sum("ip_src" in row for row in rows),
                is_corrupt,
            )
        )
    assert collect_sorted_rows(spark.createDataFrame(result)) == sorted(expected)


def test_export_applies_custom_filter(spark, tree, tmp_path):
    result = export.export_packets_from_path(
        spark, tree, str(tmp_path / "out"), wanted="tcp_srcport = 53 OR ip_proto = 17"
    )
    assert (result.audit.rows, result.audit.empty_captures) == (2, 1)
    assert collect_sorted_rows(
        result.rows, "frame_time_delta", "frame_time_delta_displayed"
    ) == [(0.0, 0.0), (1.0, 0.0)]


def test_manifest_includes_empty_and_underscore_prefixed_captures(spark, tree):
    assert collect_sorted_rows(
        build_manifest(find_captures(spark, tree)),
        "file_position",
        "source_file",
        "size_bytes > 0",
    ) == [
        (1, "_hidden/.deep/er/still/_x.pcapng", True),
        (2, "cut.pcap", True),
        (3, "empty.pcap", False),
        (4, "site 1/load 50%+küche.pcap", True),
    ]


def test_exports_directory_with_dotted_column_names(spark, tree, tmp_path):
    audit = export.export_packets_from_path(spark, tree, str(tmp_path / "out")).audit
    assert (audit.captures, audit.empty_captures, audit.bad_captures, audit.rows) == (
        4,
        1,
        1,
        4,
    )
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in (tmp_path / "out/packets").glob("*.csv")
    ]
    assert {tuple(lines[0]) for lines in parts} == {(*FRAME_KEY, *EXPORT_FIELDS)}
    assert sum(len(lines) - 1 for lines in parts) == 4


def test_exports_single_file_with_labels_from_csv_inventory(spark, tree, tmp_path):
    inventory_path = tmp_path / "devices.csv"
    inventory_path.write_text(
        f'Klasa_urzadzenia, MAC Address\nplug,{CAMERA}\n" the ""big"",\ncamera ",{CAMERA.upper()}\n'
    )
    result = export.export_packets_from_path(
        spark,
        f"{tree}/site 1/load 50%+küche.pcap",
        str(tmp_path / "out"),
        str(inventory_path),
    )
    assert (
        collect_sorted_rows(result.rows, "source_file", "label")
        == [("load 50%+küche.pcap", ' the "big",\ncamera ')] * 2
    )


@pytest.mark.parametrize(
    ("below", "strict", "error"),
    [
        ("missing", False, InputError),
        ("upper.PCAP", False, InputError),
        ("empty.pcap", False, InputError),
        ("", True, DamagedCaptureError),
    ],
)
def test_export_fails_without_packets_or_on_corruption_in_strict_mode(
    spark, tree, tmp_path, below, strict, error
):
    with pytest.raises(error):
        export.export_packets_from_path(
            spark, str(Path(tree, below)), str(tmp_path / "out"), strict=strict
        )
    assert not (tmp_path / "out/packets").exists()


@pytest.mark.parametrize("as_cells", [False, True], ids=["files", "cells"])
def test_byte_range_reads_match_whole_file_reads(spark, tmp_path, as_cells):
    payloads = [ethernet(ipv4(17, udp(bytes(n % 90)))) for n in range(400)]
    first_half = wire.pcapng(payloads[:200])
    packets = b"".join(map(wire.packet, payloads))
    big_endian = (
        wire.section_header_block(">")
        + wire.interface_block(order=">")
        + b"".join(wire.packet(p, order=">") for p in payloads)
    )
    # Synthetic adversarial inputs: captures nested in frame payloads, multiple sections, and mid-file corruption.
    contents = {
        "plain.pcap": wire.pcap(payloads, order=">"),
        "plain.pcapng": first_half
        + wire.pcapng_block(5, bytes(12))
        + b"".join(map(wire.packet, payloads[200:])),
        "nested.pcap": wire.pcap([wire.pcap(payloads[:30])[24:]] * 12),
        "sections.pcapng": first_half
        + wire.section_header_block()
        + wire.interface_block(101, 9)
        + packets,
        "orders.pcapng": first_half + big_endian + first_half,
        "undeclared.pcapng": first_half + wire.packet(b"x", on=1) + first_half,
        "untimely.pcapng": first_half
        + wire.interface_block(1, 0)
        + packets
        + wire.packet(b"x", on=1)
        + packets,
        "damaged.pcap": wire.pcap(payloads[:200])
        + b"\xff" * 16
        + wire.pcap(payloads)[24:],
        "junk.pcap": b"JUNK" * 9000,
        "small.pcap": wire.pcap(payloads[:3]),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    captures = find_captures(spark, str(tmp_path))
    binary_df = table(
        spark,
        "capture_files",
        [{"source_file": n, "file_bytes": c} for n, c in contents.items()],
    )
    records = read_records(binary_df if as_cells else captures, range_bytes=4096)
    records = records.withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(records.drop_columns("task"), read_records(captures))
    partitions_per_file = records.to_pandas().groupby("source_file").task.nunique()
    assert (
        min(partitions_per_file["plain.pcap"], partitions_per_file["plain.pcapng"]) >= 5
    )
    partitions_after_first_section = (
        records.to_pandas()
        .query("frame_number > 200")
        .groupby("source_file")
        .task.nunique()
    )
    assert (
        min(
            partitions_after_first_section["sections.pcapng"],
            partitions_after_first_section["orders.pcapng"],
        )
        >= 4
    )


def test_reads_stay_parallel_after_misdetected_boundaries(spark, tmp_path):
    payloads = [ethernet(ipv4(17, udp(bytes(n % 90)))) for n in range(1000)]
    # Synthetic adversarial inputs: captures nested in early frames, and empty frames that defeat boundary detection.
    nested_pcap = wire.pcap(
        [*payloads[:50], *[wire.pcap(payloads[:100])] * 2, *payloads]
    )
    contents = {
        "nested.pcap": nested_pcap,
        "nested.pcapng": wire.pcapng(
            [*payloads[:50], wire.pcapng(payloads[:100]), *payloads]
        ),
        "blank.pcap": wire.pcap([b""] * 9000 + payloads),
        "damaged.pcap": nested_pcap + b"\xff" * 16 + nested_pcap[24:],
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    captures = find_captures(spark, str(tmp_path))
    records = (
        read_records(captures, range_bytes=4096)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert_same_rows(records.drop_columns("task"), read_records(captures))
    last_frames = (
        records.to_pandas().sort_values("frame_number").groupby("source_file").tail(500)
    )
    assert last_frames.groupby("source_file").task.nunique().min() >= 5


def test_largest_trunk_capture_is_parsed_across_multiple_partitions(spark, data_root):
    captures_df = read_table(spark, str(data_root / "sf0.1"), "trunk_captures")
    name, _, content = captures_df.orderBy(F.octet_length("file_bytes").desc()).first()
    frames = (
        read_records(captures_df)
        .where(F.col("source_file") == name)
        .where("frame_number IS NOT NULL")
    )
    actual = (
        frames.drop("frame_bytes", "damage")
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert len(actual["task"].unique()) > 1
    assert_same_rows(
        actual.drop_columns("task"),
        to_arrow_table(dissect(name, content)[0], actual.drop_columns("task").schema),
    )
