"""Resolve full protocol stacks using other packets of the same TCP connection or IP datagram.

A single frame is often ambiguous: the middle of a long TLS record has no signature, and only the first
fragment of a datagram has ports. Payloads are not concatenated. Each frame is matched individually, and only
the protocol name is propagated between frames. For TCP it is propagated in sequence number order, so the
result is unaffected by reordered or retransmitted segments.
"""

from pyspark.sql import DataFrame

from wirekind.functions.sql import exprs, named_exprs
from wirekind.operators.network_layer import lookup_name_sql, decode_network_packets
from wirekind.operators.ordering import with_frame_block, with_previous_values
from wirekind.operators.tcp_streams import (
    DIRECTION_KEY,
    IS_TLS_TYPE,
    MAX_STEP_BYTES,
    TLS_MAJOR_VERSION,
    with_position_block,
    with_stream_positions,
)
from wirekind.schema import FRAME_KEY, ICMP, TCP, UDP
from wirekind.scratch import stage

# Protocol names by IP protocol number and well-known port.
IP_PROTOCOL_NAMES = {
    1: "icmp",
    2: "igmp",
    6: "tcp",
    17: "udp",
    47: "gre",
    50: "esp",
    58: "icmpv6",
    132: "sctp",
}
TCP_PORT_NAMES = {
    23: "telnet",
    53: "dns",
    80: "http",
    554: "rtsp",
    1883: "mqtt",
    8554: "rtsp",
}
UDP_PORT_NAMES = {
    53: "dns",
    67: "dhcp",
    123: "ntp",
    137: "nbns",
    161: "snmp",
    547: "dhcpv6",
    1900: "ssdp",
    3478: "stun",
    5353: "mdns",
    5355: "llmnr",
    5683: "coap",
}

# Regexes matching the start of each protocol's messages. A segment may end two bytes into a TLS record header.
TCP_SIGNATURES = {
    "tls": r"[\x14-\x17]\x03(?:[\x00-\x04]|\z)",
    "rtsp": r"RTSP/1\.|[A-Z_]+ rtsp://",
    "http": r"HTTP/1\.|(?:GET|POST|PUT|HEAD|DELETE|OPTIONS|PATCH|CONNECT) ",
    "ssh": r"SSH-[12]\.",
    "mqtt": r"\x10.{1,4}\x00\x04MQTT",
}
UDP_SIGNATURES = {
    "dtls": r"[\x14-\x19]\xfe[\xfd\xff]",
    "stun": r"[\x00\x01].{3}\x21\x12\xa4\x42",
}

_DATAGRAM_KEY = ("source_file", "ip_src", "ip_dst", "ip_proto", "ip_id")


def reassemble_protocol_stacks(records: DataFrame) -> DataFrame:
    """Return ``frame_protocols`` for each frame.

    ``named_by`` records the source of the top layer: ``frame``, ``stream`` or ``datagram``.
    """
    frames = stage(
        with_frame_block(_detect_frame_protocols(decode_network_packets(records)))
    )
    unfragmented = frames.where("NOT is_fragment")
    inherited = _propagate_stream_protocols(
        unfragmented.where(
            "tcp_seq IS NOT NULL AND (is_syn OR application IS NOT NULL)"
        )
    )
    resolved = unfragmented.join(inherited, list(FRAME_KEY), "left").selectExpr(
        *FRAME_KEY,
        "concat_ws(':', network_stack, transport_stack, coalesce(inherited, application)) AS frame_protocols",
        "if(inherited IS NULL, 'frame', 'stream') AS named_by",
    )
    return resolved.union(_propagate_fragment_protocols(frames.where("is_fragment")))


def _propagate_stream_protocols(segments: DataFrame) -> DataFrame:
    """Return the ``inherited`` protocol, if any, of each payload without a signature.

    A payload inherits the last preceding signature in its own direction, falling back to the protocol of the bytes it
    acknowledges. The fallback is looked up by inserting an ``is_answer`` row at the acknowledged position in the
    reverse direction. A SYN or a sequence gap larger than ``MAX_STEP_BYTES`` resets the protocol.
    """
    marker_columns = ("is_syn", "signature", "is_lone_type", "starts_with_version")
    forward_rows = segments.selectExpr(
        *DIRECTION_KEY, "frame_number", "tcp_seq", *marker_columns, "false AS is_answer"
    )
    ack_rows = segments.where(
        "signature IS NULL AND application IS NOT NULL AND tcp_ack IS NOT NULL"
    ).selectExpr(
        *(
            "source_file",
            "ip_dst",
            "ip_src",
            "dst_port",
            "src_port",
            "frame_number",
            f"pmod(tcp_ack - 1, {2**32})",
        ),
        *("false", "NULL", "false", "false", "true"),
    )
    positioned = stage(
        with_position_block(
            with_stream_positions(forward_rows.union(ack_rows)), "position"
        )
    )
    sequence_window = (
        DIRECTION_KEY,
        "position_block",
        ["position", "is_answer", "frame_number"],
    )

    # A one-byte payload only counts as a TLS header if the next payload in sequence starts with the major version.
    tls_continuations = (
        positioned.where("starts_with_version")
        .selectExpr(*DIRECTION_KEY, "position - 1 AS position")
        .distinct()
    )
    tls_continuations = tls_continuations.selectExpr(
        "*", "true AS is_lone_type", "'tls' AS completed"
    )
    partial_headers = positioned.where("is_lone_type").join(
        tls_continuations, tls_continuations.columns[:-1], "left"
    )
    marked = positioned.where("NOT is_lone_type").unionByName(
        partial_headers, allowMissingColumns=True
    )
    marked = with_previous_values(marked, *sequence_window, {"previous": "position"})
    reset_sql = f"if(is_syn OR position - previous > {MAX_STEP_BYTES}, '', NULL)"
    marked = stage(
        marked.withColumns(
            named_exprs(mark=f"coalesce(signature, completed, {reset_sql})")
        )
    )
    return (
        with_previous_values(marked, *sequence_window, {"earlier_mark": "mark"})
        .selectExpr("*", "coalesce(mark, earlier_mark) AS name")
        .where("signature IS NULL AND name != ''")
        .groupBy(*FRAME_KEY)
        .agg(*exprs("min_by(name, is_answer) AS inherited"))
    )


def _propagate_fragment_protocols(fragments: DataFrame) -> DataFrame:
    """Copy upper layers to each non-initial fragment from the nearest first fragment, captured before or after it."""
    first_fragment_sql = "if(fragment_offset = 0, struct(frame_number, concat_ws(':', transport_stack, application) AS layers), NULL)"
    candidates = fragments.selectExpr(
        "*",
        f"{first_fragment_sql} AS own",
        "-frame_block AS reverse_block",
        "-frame_number AS reverse_number",
    )
    candidates = with_previous_values(
        candidates, _DATAGRAM_KEY, "frame_block", ["frame_number"], {"earlier": "own"}
    )
    candidates = with_previous_values(
        candidates, _DATAGRAM_KEY, "reverse_block", ["reverse_number"], {"later": "own"}
    )
    later_is_nearer = (
        "later.frame_number - frame_number < frame_number - earlier.frame_number"
    )
    nearest_sql = f"coalesce(own, if({later_is_nearer}, later, earlier), later)"
    return candidates.selectExpr(
        *FRAME_KEY,
        f"concat_ws(':', network_stack, coalesce({nearest_sql}.layers, 'data')) AS frame_protocols",
        f"if(own IS NULL AND {nearest_sql} IS NOT NULL, 'datagram', 'frame') AS named_by",
    )


def _detect_frame_protocols(frames: DataFrame) -> DataFrame:
    """Detect the transport and application protocols of each frame from its own contents."""
    embedded_udp_sql = f"if(carried = {ICMP} AND has_udp, ':ip:udp', '')"
    transport_sql = f"concat(coalesce({lookup_name_sql('carried', IP_PROTOCOL_NAMES)}, 'data'), {embedded_udp_sql})"

    def match_transport(tcp_sql: str, udp_sql: str = "NULL") -> str:
        return f"CASE carried WHEN {TCP} THEN {tcp_sql} WHEN {UDP} THEN {udp_sql} END"

    def match_signature(signatures: dict[str, str]) -> str:
        cases = [
            rf"WHEN text RLIKE r'(?s)\A(?:{pattern})' THEN '{name}'"
            for name, pattern in signatures.items()
        ]
        return f"CASE {' '.join(cases)} END"

    def match_port(port_names: dict[int, str]) -> str:
        return f"coalesce({lookup_name_sql('dst_port', port_names)}, {lookup_name_sql('src_port', port_names)})"

    application_sql = f"coalesce(signature, {match_transport(match_port(TCP_PORT_NAMES), match_port(UDP_PORT_NAMES))}, 'data')"
    return (
        frames.selectExpr(
            "*",
            "decode(payload, 'ISO-8859-1') AS text",
            "substring(payload, 1, 1) AS first_bytes",
        )
        .selectExpr(
            "*",
            f"{match_transport(match_signature(TCP_SIGNATURES), match_signature(UDP_SIGNATURES))} AS signature",
        )
        .selectExpr(
            *_DATAGRAM_KEY,
            *("frame_number", "is_fragment", "fragment_offset"),
            *("src_port", "dst_port", "tcp_seq", "tcp_ack", "is_syn", "signature"),
            f"payload_len = 1 AND {IS_TLS_TYPE} AS is_lone_type",
            f"first_bytes = {TLS_MAJOR_VERSION} AS starts_with_version",
            "network_stack",
            f"if(carried IS NULL, NULL, {transport_sql}) AS transport_stack",
            f"if(payload_len > 0, {application_sql}, NULL) AS application",
        )
    )
