"""TCP stream analysis: segment positions, and retransmitted, out-of-order and missing data.

A single connection can account for any fraction of all frames, so to avoid skew no window spans a whole connection.
Capture-order windows are partitioned by blocks of frame numbers, and sequence-order windows by blocks of positions.
"""

from pyspark.sql import DataFrame

from wirekind.functions.addresses import format_ip_address
from wirekind.functions.sql import exprs
from wirekind.operators.network_layer import decode_network_packets
from wirekind.operators.ordering import (
    block_id_column,
    with_preceding_aggregates,
    with_frame_block,
    with_previous_values,
)
from wirekind.scratch import stage

# Keys identifying one direction of a connection, and a single stream within that direction.
DIRECTION_KEY = ("source_file", "ip_src", "ip_dst", "src_port", "dst_port")
STREAM_KEY = ("source_file", "first_frame")

# A larger jump in sequence numbers means that a new connection has reused the ports.
MAX_STEP_BYTES = 16 << 20

# A TLS record starts with one of these content types, followed by the major version.
IS_TLS_TYPE = "substring(first_bytes, 1, 1) BETWEEN X'14' AND X'17'"
TLS_MAJOR_VERSION = "X'03'"


def with_stream_positions(segments: DataFrame) -> DataFrame:
    """Add each segment's ``position`` and the ``first_frame`` that identifies its stream.

    Requires the ``DIRECTION_KEY`` columns, ``frame_number``, ``tcp_seq`` and ``is_syn``. The position is the unwrapped
    sequence number, accumulated from the shortest signed delta (modulo 2**32) to the previous segment in the same
    direction. A new stream starts at a jump larger than ``MAX_STEP_BYTES``, or at a SYN with a nonzero delta.
    """
    capture_window = (DIRECTION_KEY, "frame_block", ["frame_number"])
    seq_deltas = (
        with_previous_values(
            with_frame_block(segments), *capture_window, {"previous": "tcp_seq"}
        )
        .selectExpr(
            "*", f"pmod(tcp_seq - previous + {2**31}, {2**32}) - {2**31} AS step"
        )
        .selectExpr(
            "*",
            f"coalesce(abs(step) > {MAX_STEP_BYTES} OR (is_syn AND step != 0), true) AS opens",
        )
    )
    running_aggregates = {
        "steps": ("sum", "step"),
        "opened": ("max", "if(opens, frame_number, NULL)"),
    }
    return with_preceding_aggregates(
        seq_deltas, *capture_window, **running_aggregates
    ).selectExpr(
        *segments.columns,
        "steps + coalesce(step, 0) AS position",
        "if(opens, frame_number, opened) AS first_frame",
    )


def with_position_block(rows: DataFrame, position_column: str) -> DataFrame:
    """Add ``position_block``. Positions are byte offsets, so these blocks span a wider range than frame blocks."""
    return rows.selectExpr(
        "*", f"shiftright({position_column}, 6) AS position_block"
    ).withColumn("position_block", block_id_column("position_block"))


def summarize_streams(records: DataFrame) -> DataFrame:
    """Aggregate the unfragmented TCP segments in the capture records into one row per stream.

    ``segments`` and ``payload_bytes`` include retransmissions. ``distinct_bytes`` counts positions covered by at least
    one payload, and ``missing_bytes`` counts the gaps between them. A payload is late (out of order) if it starts at a
    lower position than one captured earlier. It counts as TLS if it starts at or after a record header, which may be
    split across two adjacent payloads.
    """
    segments = decode_network_packets(records).where(
        "tcp_seq IS NOT NULL AND NOT is_fragment"
    )
    required_columns = (
        "frame_number",
        "tcp_seq",
        "is_syn",
        "payload_len",
        "substring(payload, 1, 2) AS first_bytes",
    )
    positioned = stage(
        with_stream_positions(
            stage(segments.selectExpr(*DIRECTION_KEY, *required_columns))
        )
    )
    totals = exprs("count(*) AS segments", "sum(payload_len) AS payload_bytes")
    streams = positioned.groupBy(*DIRECTION_KEY, "first_frame").agg(*totals)
    coverage = _compute_byte_coverage(
        positioned.where("payload_len > 0").selectExpr(
            "*", "position + int(is_syn) AS start"
        )
    )
    return streams.join(coverage, list(STREAM_KEY), "left").select(
        *STREAM_KEY,
        format_ip_address("ip_src").alias("src_ip"),
        format_ip_address("ip_dst").alias("dst_ip"),
        *exprs("src_port", "dst_port", "segments", "payload_bytes"),
        *exprs(
            *[
                f"coalesce({name}, 0L) AS {name}"
                for name in coverage.drop(*STREAM_KEY).columns
            ]
        ),
    )


def _compute_byte_coverage(payloads: DataFrame) -> DataFrame:
    """Count distinct bytes, missing bytes, late payloads and TLS payloads per stream.

    Payloads are first aggregated to one row per start position, regardless of how often they were retransmitted.
    """
    payloads_by_start = (
        with_preceding_aggregates(
            with_frame_block(payloads),
            STREAM_KEY,
            "frame_block",
            ["frame_number"],
            furthest=("max", "start"),
        )
        .groupBy(*STREAM_KEY, "start")
        .agg(
            *exprs(
                "count(*) AS payloads",
                "count_if(start < furthest) AS late",
                "max(start + payload_len) AS stop",
                f"bool_or({IS_TLS_TYPE} AND substring(first_bytes, 2, 1) = {TLS_MAJOR_VERSION}) AS has_header",
                f"bool_or({IS_TLS_TYPE} AND payload_len = 1) AS has_lone_type",
                f"bool_or(substring(first_bytes, 1, 1) = {TLS_MAJOR_VERSION}) AS has_version",
            )
        )
    )
    running_aggregates = {
        "covered": ("max", "stop"),
        "payloads_before": ("sum", "payloads"),
        "lone_type": ("max", "if(has_lone_type, struct(start, payloads), NULL)"),
    }
    pre_tls_count_sql = """
        CASE WHEN has_version AND lone_type.start = start - 1 THEN payloads_before - lone_type.payloads
             WHEN has_header THEN payloads_before END"""
    return (
        with_preceding_aggregates(
            with_position_block(payloads_by_start, "start"),
            STREAM_KEY,
            "position_block",
            ["start"],
            **running_aggregates,
        )
        .groupBy(*STREAM_KEY)
        .agg(
            *exprs(
                "sum(greatest(stop - greatest(start, covered), 0)) AS distinct_bytes",
                "sum(greatest(start - covered, 0)) AS missing_bytes",
                "sum(late) AS late_payloads",
                f"sum(payloads) - min({pre_tls_count_sql}) AS tls_payloads",
            )
        )
    )
