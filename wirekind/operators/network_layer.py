"""Decode IPv4 and IPv6 packets on Ethernet or raw IP links and extract their TCP or UDP payload."""

from pyspark.sql import DataFrame

from wirekind.operators.execution import break_codegen_stage
from wirekind.operators.headers import (
    ETHERNET_LINK,
    decode_headers,
    header_at,
    number_at,
)
from wirekind.schema import FRAME_KEY, TCP, UDP

RAW_IP_LINK = 101

# Protocol names by link type, EtherType and IPv6 extension header.
LINK_TYPE_NAMES = {
    0: "null",
    101: "raw",
    105: "wlan",
    113: "sll",
    127: "radiotap",
    276: "sll",
}
ETHER_TYPE_NAMES = {"0806": "arp", "86DD": "ipv6", "888E": "eapol", "88CC": "lldp"}
IPV6_EXTENSION_NAMES = {
    0: "ipv6.hopopts",
    43: "ipv6.routing",
    44: "ipv6.fraghdr",
    60: "ipv6.dstopts",
}
_IPV6_FRAGMENT = 44


def decode_network_packets(records: DataFrame) -> DataFrame:
    """Decode each frame's ``network_stack``, addresses, fragment fields, ports, TCP seq/ack numbers and ``payload``.

    IPv6 addresses are 32 hex digits. ``payload_len`` comes from the IP lengths; ``payload`` holds only captured bytes.
    """
    decoded = break_codegen_stage(
        decode_headers(_wrap_in_ethernet(records.where("frame_number IS NOT NULL")))
    )
    header_len = f"CASE carried WHEN {TCP} THEN 4 * shiftright(tcp_length_and_flags, 12) WHEN {UDP} THEN 8 END"
    return (
        _with_network_layer(decoded)
        .selectExpr(
            "*", f"{header_at('carried_at', 20, f'carried = {TCP}')} AS tcp_header"
        )
        .selectExpr(
            "*",
            "more_fragments = 1 OR fragment_offset > 0 AS is_fragment",
            f"{number_at(header_at('carried_at', 4), 0, 2)} AS src_port",
            f"{number_at(header_at('carried_at', 4), 2, 2)} AS dst_port",
            f"{number_at('tcp_header', 4, 4)} AS tcp_seq",
            f"{number_at('tcp_header', 12, 2)} AS tcp_length_and_flags",
        )
        .selectExpr("*", f"carried_at + {header_len} AS payload_at")
        .selectExpr(
            "*",
            "(tcp_length_and_flags & 2) != 0 AS is_syn",
            f"if((tcp_length_and_flags & 16) != 0, {number_at('tcp_header', 8, 4)}, NULL) AS tcp_ack",
            "greatest(payload_end - payload_at, 0) AS payload_len",
        )
        .selectExpr(
            "*", "substring(frame_bytes, payload_at + 1, payload_len) AS payload"
        )
    )


def lookup_name_sql(code: str, names: dict) -> str:
    """Return SQL that maps a code to its name, or to null if the code is unknown."""
    return f"try_element_at(map({', '.join(f'{key!r}, {name!r}' for key, name in names.items())}), {code})"


def _wrap_in_ethernet(records: DataFrame) -> DataFrame:
    """Prepend an Ethernet header to raw IP packets to reuse one decoder. ``link`` keeps the original link type."""
    is_raw = f"link_type = {RAW_IP_LINK}"
    ether_type = (
        "if(substring(frame_bytes, 1, 1) BETWEEN X'60' AND X'6F', X'86DD', X'0800')"
    )
    return records.selectExpr(
        *FRAME_KEY,
        "link_type AS link",
        f"if({is_raw}, {ETHERNET_LINK}, link_type) AS link_type",
        f"if({is_raw}, concat(X'{'00' * 12}', {ether_type}, frame_bytes), frame_bytes) AS frame_bytes",
        f"captured_len + if({is_raw}, 14, 0) AS captured_len",
    )


def _with_network_layer(frames: DataFrame) -> DataFrame:
    """Extract IPv4 and IPv6 addresses, fragment fields, and the transport protocol (``carried``) and its offset."""

    def byte_at(offset: str) -> str:
        return f"int(conv(hex(substring(frame_bytes, {offset} + 1, 1)), 16, 10))"

    # Each extension header starts with the next header's type and, except for the fragment header, its own length.
    is_fragment = f"walk.next = {_IPV6_FRAGMENT}"
    next_state = f"""
        if(walk.next IN {tuple(IPV6_EXTENSION_NAMES)} AND walk.place + 8 <= captured_len, struct(
            {byte_at("walk.place")} AS next,
            walk.place + 8 + if({is_fragment}, 0, 8 * {byte_at("walk.place + 1")}) AS place,
            concat(walk.stack, ':', {lookup_name_sql("walk.next", IPV6_EXTENSION_NAMES)}) AS stack,
            if({is_fragment}, substring(frame_bytes, walk.place + 3, 6), walk.fragment) AS fragment), walk)"""
    initial_state = f"struct({byte_at('ip_at + 6')} AS next, ip_at + 40 AS place, 'ipv6' AS stack, binary(NULL) AS fragment)"
    max_headers = f"if({byte_at('ip_at + 6')} IN {tuple(IPV6_EXTENSION_NAMES)}, int((captured_len - ip_at) / 8), 0)"
    final_state = f"aggregate(array_repeat(0, {max_headers}), {initial_state}, (walk, n) -> {next_state})"
    network_layer = f"coalesce(if(ip_header IS NULL, ipv6.stack, 'ip'), {lookup_name_sql('ether_type', ETHER_TYPE_NAMES)}, 'data')"
    link_layer = f"if(link = {ETHERNET_LINK} AND eth_header IS NOT NULL, link_stack, {lookup_name_sql('link', LINK_TYPE_NAMES)})"
    return (
        frames.selectExpr(
            "*", header_at("ip_at", 40, "ether_type = '86DD'") + " AS ipv6_header"
        )
        .selectExpr("*", f"if(ipv6_header IS NULL, NULL, {final_state}) AS ipv6")
        .selectExpr(
            *FRAME_KEY,
            "frame_bytes",
            "captured_len",
            "udp_srcport IS NOT NULL AS has_udp",
            "coalesce(ip_src, hex(substring(ipv6_header, 9, 16))) AS ip_src",
            "coalesce(ip_dst, hex(substring(ipv6_header, 25, 16))) AS ip_dst",
            "coalesce(ip_proto, ipv6.next) AS ip_proto",
            f"coalesce(ip_id, {number_at('ipv6.fragment', 2, 4)}) AS ip_id",
            f"coalesce(more_fragments, {number_at('ipv6.fragment', 0, 2)} & 1, 0) AS more_fragments",
            f"coalesce(fragment_offset, {number_at('ipv6.fragment', 0, 2)} DIV 8, 0) AS fragment_offset",
            "coalesce(transport_at, ipv6.place) AS carried_at",
            f"ip_at + coalesce(ip_len, 40 + {number_at('ipv6_header', 4, 2)}) AS payload_end",
            f"concat_ws(':', coalesce({link_layer}, 'data'), if(eth_header IS NULL, NULL, {network_layer})) AS network_stack",
        )
        .selectExpr("*", "if(fragment_offset = 0, ip_proto, NULL) AS carried")
    )
