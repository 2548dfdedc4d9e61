"""Builders for small input tables. All addresses and traffic are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wirekind.sources.tables import SCHEMAS, create_small_df

CAMERA = "02:00:00:00:00:0a"
PLUG = "02:00:00:00:00:0b"
STRANGER = "02:00:00:00:00:0c"
START_EPOCH = 1_772_409_600


def timestamp_at(seconds: float) -> datetime:
    return datetime.fromtimestamp(START_EPOCH, UTC) + timedelta(seconds=float(seconds))


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema, filling missing columns with null."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    return create_small_df(
        spark,
        [[row.get(column) for column in columns] for row in rows],
        SCHEMAS[table_name],
    )


def make_mapping_df(spark: SparkSession) -> DataFrame:
    return create_small_df(
        spark, [(CAMERA, "camera"), (PLUG, "plug")], "mac string, label string"
    )


def frame(number: int, seconds: float | str = 0, **fields) -> dict:
    """Build a ``frames`` row. Defaults to a TCP packet from the camera with no arrival delay."""
    return {
        "source_file": "a.pcap",
        "frame_number": number,
        "frame_time_epoch": START_EPOCH + Decimal(str(seconds)),
        "frame_len": 100,
        "eth_src": CAMERA,
        "ip_src": "10.0.0.2",
        "ip_dst": "10.0.0.1",
        "ip_proto": 6,
        "ip_len": 86,
        "ip_ttl": 64,
        "tcp_srcport": 40000,
        "tcp_dstport": 443,
        "tcp_len": 46,
        "tcp_hdr_len": 20,
        "tcp_flags": "0x0018",
        "tcp_window_size_value": 1000,
        "frame_protocols": "eth:ethertype:ip:tcp",
        "arrived_at": timestamp_at(float(seconds)),
    } | fields


def reply(number: int, seconds: float | str = 0, **fields) -> dict:
    reversed_endpoints = {
        "eth_src": PLUG,
        "ip_src": "10.0.0.1",
        "ip_dst": "10.0.0.2",
        "tcp_srcport": 443,
        "tcp_dstport": 40000,
    }
    return frame(number, seconds, **reversed_endpoints | fields)


def arp(number: int, seconds: float | str = 0, **fields) -> dict:
    null_header_fields = {
        name: None for name in frame(0) if name.startswith(("ip_", "tcp_"))
    }
    return frame(
        number,
        seconds,
        **null_header_fields | {"frame_protocols": "eth:ethertype:arp"} | fields,
    )


def make_out_of_order_frames(seed: int, frames_per_capture: int = 150) -> list[dict]:
    """Generate two captures with frame number gaps, forward and backward clock jumps, late arrivals and duplicates."""
    rng = random.Random(seed)
    rows = []
    for source_file in ("a.pcap", "b.pcap"):
        frame_number, seconds = 0, Decimal(0)
        for _ in range(frames_per_capture):
            frame_number += rng.choice([1] * 12 + [2, 9])
            seconds += Decimal(
                rng.choice(
                    ["0", "0.01", "0.2", "0.7", "3", "45", "120", "121", "-50", "900"]
                )
            )
            rows.append(
                rng.choice([frame, frame, reply, arp])(
                    frame_number,
                    seconds,
                    source_file=source_file,
                    frame_len=rng.randrange(60, 1500),
                    eth_src=rng.choice([CAMERA, CAMERA.upper(), PLUG, STRANGER, None]),
                    arrived_at=timestamp_at(
                        seconds + rng.choice([1, 1, 1, 1, 2000, 3600, 3601])
                    ),
                )
            )
    return rows + rng.choices(rows, k=frames_per_capture // 5)
