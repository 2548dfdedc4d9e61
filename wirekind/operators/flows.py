"""Bidirectional flows: the packets of one conversation in one capture, sessionized by an idle timeout.

Conversations can be heavily skewed, so no window runs over all of a conversation's packets. Instead, time is bucketed
into slices no longer than the idle timeout. A conversation's packets within one slice must then belong to the same
flow, so a plain aggregation reduces them to a *span*. Only the spans, at most a few thousand per day,
are sorted per conversation and merged. The same merge applies across streaming micro-batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wirekind.functions.protocols import TCP_FLAG_BITS, parse_tcp_flags
from wirekind.functions.sql import exprs
from wirekind.functions.times import truncate_epoch
from wirekind.operators.repeats import deduplicate_frames
from wirekind.schema import TCP, UDP

IDLE_TIMEOUT_SECONDS = 120
SLICE_SECONDS = 20

# The two (address, port) endpoints are sorted so that both directions share one key.
CONVERSATION_KEY = (
    "source_file",
    "ip_proto",
    "low_ip",
    "low_port",
    "high_ip",
    "high_port",
)
FLOW_KEY = ("source_file", "first_frame")

# A span's ``opening`` is its first packet. Its other metrics are merged with the functions in ``SPAN_AGGREGATES``.
SPAN_SCHEMA = """
    source_file string, ip_proto int, low_ip string, low_port int, high_ip string, high_port int,
    opening struct<frame_time_epoch decimal(19,9), frame_number bigint, from_low boolean, eth_src string>,
    end_epoch decimal(19,9), low_packets bigint, high_packets bigint, low_bytes bigint, high_bytes bigint,
    low_min_header int, high_min_header int"""
SPAN_AGGREGATES = {
    "end_epoch": "max",
    **dict.fromkeys(("low_packets", "high_packets", "low_bytes", "high_bytes"), "sum"),
    **dict.fromkeys(("low_min_header", "high_min_header"), "min"),
}

_CONVERSATION_PARTITION_SQL = f"PARTITION BY {', '.join(CONVERSATION_KEY)}"


def with_conversation_key(frames: DataFrame) -> DataFrame:
    """Filter to TCP and UDP packets with non-null endpoints, and add the ``CONVERSATION_KEY`` columns and ``from_low``."""
    return (
        frames.where(f"ip_proto IN ({TCP}, {UDP})")
        .selectExpr(
            "*",
            f"if(ip_proto = {TCP}, tcp_srcport, udp_srcport) AS src_port",
            f"if(ip_proto = {TCP}, tcp_dstport, udp_dstport) AS dst_port",
        )
        .where(
            "ip_src IS NOT NULL AND ip_dst IS NOT NULL AND src_port IS NOT NULL AND dst_port IS NOT NULL"
        )
        .selectExpr(
            "*",
            "ip_src < ip_dst OR (ip_src = ip_dst AND src_port <= dst_port) AS from_low",
        )
        .selectExpr(
            "*",
            "if(from_low, ip_src, ip_dst) AS low_ip",
            "if(from_low, src_port, dst_port) AS low_port",
            "if(from_low, ip_dst, ip_src) AS high_ip",
            "if(from_low, dst_port, src_port) AS high_port",
        )
    )


def assign_time_slices(
    frames: DataFrame,
    idle_seconds: int = IDLE_TIMEOUT_SECONDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the packet columns needed to build flows, plus those in ``keep``, and add ``time_slice``."""
    if idle_seconds < 1:
        raise ValueError("The idle gap must be at least one second.")
    payload_len = f"if(ip_proto = {TCP}, tcp_len, try_subtract(udp_length, 8))"
    packets = with_conversation_key(frames).selectExpr(
        *CONVERSATION_KEY,
        "from_low",
        "frame_number",
        "frame_time_epoch",
        "frame_len",
        "eth_src",
        f"{payload_len} AS payload_len",
        f"try_subtract(ip_len, {payload_len}) AS header_len",
        *keep,
    )
    return packets.withColumn(
        "time_slice",
        truncate_epoch("frame_time_epoch", min(idle_seconds, SLICE_SECONDS)),
    )


def aggregate_packet_spans(packets: DataFrame) -> DataFrame:
    """Aggregate the output of ``assign_time_slices`` into one span per conversation and time slice."""
    return packets.groupBy(*CONVERSATION_KEY, "time_slice").agg(
        *exprs(
            "min(struct(frame_time_epoch, frame_number, from_low, eth_src)) AS opening",
            "max(frame_time_epoch) AS end_epoch",
            "count_if(from_low) AS low_packets",
            "count_if(NOT from_low) AS high_packets",
            "sum(if(from_low, frame_len, 0)) AS low_bytes",
            "sum(if(from_low, 0, frame_len)) AS high_bytes",
            "min(if(from_low, header_len, NULL)) AS low_min_header",
            "min(if(from_low, NULL, header_len)) AS high_min_header",
        )
    )


def merge_spans(
    spans: DataFrame, idle_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Merge spans that overlap or are at most ``idle_seconds`` apart. Each resulting span is one flow."""
    aggregates = [
        f"{function}({name}) AS {name}"
        for name, function in ({"opening": "min"} | SPAN_AGGREGATES).items()
    ]
    by_flow = _with_flow_number(spans, idle_seconds).groupBy(
        *CONVERSATION_KEY, "flow_no"
    )
    return by_flow.agg(*exprs(*aggregates)).drop("flow_no")


def spans_to_flows(spans: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert merged spans to flow records. The first packet's sender is the source and defines the forward direction."""

    def src_sql(field: str) -> str:
        return f"if(opening.from_low, low_{field}, high_{field})"

    def dst_sql(field: str) -> str:
        return f"if(opening.from_low, high_{field}, low_{field})"

    return spans.selectExpr(
        "*", "double(end_epoch - opening.frame_time_epoch) AS flow_duration"
    ).selectExpr(
        "source_file",
        "opening.frame_number AS first_frame",
        "opening.eth_src AS src_mac",
        f"{src_sql('ip')} AS src_ip",
        f"{dst_sql('ip')} AS dst_ip",
        f"{src_sql('port')} AS src_port",
        f"{dst_sql('port')} AS dst_port",
        "ip_proto",
        "opening.frame_time_epoch AS start_epoch",
        "flow_duration",
        f"{src_sql('packets')} AS fwd_packets",
        f"{dst_sql('packets')} AS bwd_packets",
        f"{src_sql('bytes')} AS fwd_bytes",
        f"{dst_sql('bytes')} AS bwd_bytes",
        f"coalesce(try_divide({src_sql('bytes')}, flow_duration), 0D) AS fwd_byte_rate",
        f"coalesce(try_divide({dst_sql('bytes')}, flow_duration), 0D) AS bwd_byte_rate",
        f"coalesce({src_sql('min_header')}, 0) AS fwd_min_header",
        *keep,
    )


def packet_flows(
    frames: DataFrame,
    idle_seconds: int = IDLE_TIMEOUT_SECONDS,
    drop_repeats: bool = True,
) -> DataFrame:
    """Return one row per flow with its endpoints, duration, and per-direction packet count, bytes and byte rate.

    If the input has no duplicate frames, pass ``drop_repeats=False`` to skip the only packet-level shuffle.
    """
    packets = assign_time_slices(
        deduplicate_frames(frames) if drop_repeats else frames, idle_seconds
    )
    return spans_to_flows(merge_spans(aggregate_packet_spans(packets), idle_seconds))


def with_flow_columns(
    packets: DataFrame, idle_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Add ``is_forward``, ``gap``, and the flow's ``first_frame`` and ``src_mac`` to the output of ``assign_time_slices``.

    ``gap`` is the seconds since the flow's previous packet, or null for its first. Packets are deduplicated.
    """
    flow_window = f"OVER ({_CONVERSATION_PARTITION_SQL}, flow_no ORDER BY time_slice)"
    slices = _with_flow_number(
        aggregate_packet_spans(packets), idle_seconds
    ).selectExpr(
        *CONVERSATION_KEY,
        "time_slice",
        f"first(opening) {flow_window} AS opening",
        f"lag(end_epoch) {flow_window} AS previous_slice_end",
    )
    slice_window = f"OVER ({_CONVERSATION_PARTITION_SQL}, time_slice ORDER BY frame_time_epoch, frame_number)"
    return (
        packets.selectExpr(
            "*",
            f"lag(frame_time_epoch) {slice_window} AS previous_epoch",
            f"lag(frame_number) {slice_window} AS previous",
        )
        .where("frame_number IS DISTINCT FROM previous")
        .join(slices, [*CONVERSATION_KEY, "time_slice"])
        .selectExpr(
            *packets.columns,
            "opening.frame_number AS first_frame",
            "opening.eth_src AS src_mac",
            "from_low = opening.from_low AS is_forward",
            "double(frame_time_epoch - coalesce(previous_epoch, previous_slice_end)) AS gap",
        )
    )


def with_flag_bits(frames: DataFrame) -> DataFrame:
    """Add ``flag_bits``, the TCP flags as an integer bitmask."""
    return frames.withColumn("flag_bits", parse_tcp_flags("tcp_flags"))


def flag_count_sql(flag: str, condition: str = "true") -> str:
    """Return SQL that counts TCP packets matching ``condition`` with ``flag`` (e.g. ``syn``) set. Requires ``flag_bits``."""
    return f"count_if({condition} AND ip_proto = {TCP} AND (flag_bits & {TCP_FLAG_BITS[f'tcp_{flag}']}) != 0)"


def flow_statistics(
    frames: DataFrame, idle_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Return each flow's source MAC and its packet size, inter-arrival time and TCP flag statistics over both directions."""
    packets = assign_time_slices(frames, idle_seconds, keep=["tcp_flags"])
    return (
        with_flag_bits(with_flow_columns(packets, idle_seconds))
        .groupBy(*FLOW_KEY, "src_mac")
        .agg(
            *exprs(
                "count(*) AS packets",
                "min(frame_len) AS len_min",
                "max(frame_len) AS len_max",
                "avg(frame_len) AS len_mean",
                "stddev_pop(frame_len) AS len_std",
                "coalesce(avg(gap), 0D) AS gap_mean",
                "coalesce(stddev_pop(gap), 0D) AS gap_std",
                "coalesce(max(gap), 0D) AS gap_max",
                *[
                    f"{flag_count_sql(flag)} AS {flag}_packets"
                    for flag in ("syn", "fin", "rst")
                ],
            )
        )
    )


def _with_flow_number(spans: DataFrame, idle_seconds: int) -> DataFrame:
    window_prefix = f"{_CONVERSATION_PARTITION_SQL} ORDER BY opening ROWS BETWEEN UNBOUNDED PRECEDING"
    idle_time = f"opening.frame_time_epoch - max(end_epoch) OVER ({window_prefix} AND 1 PRECEDING)"
    return spans.selectExpr(
        "*", f"{idle_time} > {idle_seconds:d} AS after_idle"
    ).selectExpr(
        *spans.columns,
        f"count_if(after_idle) OVER ({window_prefix} AND CURRENT ROW) AS flow_no",
    )
