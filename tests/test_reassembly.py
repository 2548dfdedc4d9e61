import random

from tests.support import wire
from tests.support.compare import collect_sorted_rows
from tests.support.rows import table
from tests.support.wire import ethernet, ipv4, ipv6, tcp, udp
from wirekind.operators.reassembly import reassemble_protocol_stacks
from wirekind.plans import captures
from wirekind.plans.captures import (
    capture_protocol_stack,
    capture_records,
    reassembled_protocol_stack,
)
from wirekind.sources.captures import read_records


def test_protocol_stacks_propagate_across_tcp_streams_and_ip_fragments(
    spark, tiny_blocks
):
    reply_packet = ipv4(
        6,
        tcp(b"noise", (443, 40000), acknowledged=11),
        source="192.0.2.200",
        target="10.0.0.2",
    )
    cases = [
        (ethernet(ipv4(6, tcp(b"noise"))), "ip:tcp:data", "frame"),
        (
            ethernet(ipv4(6, tcp(b"\x17\x03\x03\x40\x00", sequence=6))),
            "ip:tcp:tls",
            "frame",
        ),
        (ethernet(ipv4(6, tcp())) + bytes(6), "ip:tcp", "frame"),
        (
            ethernet(ipv4(6, tcp(b"GET / HTTP/1.1", (40001, 8080)))),
            "ip:tcp:http",
            "frame",
        ),
        (ethernet(ipv4(6, tcp(b"noise", sequence=11))), "ip:tcp:tls", "stream"),
        (ethernet(reply_packet), "ip:tcp:tls", "stream"),
        (ethernet(ipv4(6, tcp(flags=0x02, sequence=900))), "ip:tcp", "frame"),
        (ethernet(ipv4(6, tcp(b"noise", sequence=901))), "ip:tcp:data", "frame"),
        (
            ethernet(ipv4(17, b"early tail", fragment=9, identifier=7)),
            "ip:udp:dns",
            "datagram",
        ),
        (
            ethernet(ipv4(17, udp(b"\x17\xfe\xfd", (1, 2))), tags=(0x8100,)),
            "vlan:ethertype:ip:udp:dtls",
            "frame",
        ),
        (ethernet(bytes(28), ether_type=0x0806), "arp", "frame"),
        (
            ethernet(ipv4(17, udp(), fragment=0x2000, identifier=7)),
            "ip:udp:dns",
            "frame",
        ),
        (
            ethernet(ipv4(17, b"middle", fragment=0x2005, identifier=7)),
            "ip:udp:dns",
            "datagram",
        ),
        (ethernet(ipv4(17, b"orphan", fragment=5, identifier=8)), "ip:data", "frame"),
        (
            ethernet(ipv4(1, b"\x03" + bytes(7) + ipv4(17, udp()))),
            "ip:icmp:ip:udp",
            "frame",
        ),
        (
            ethernet(ipv6(17, udp(ports=(5353, 5353))), ether_type=0x86DD),
            "ipv6:udp:mdns",
            "frame",
        ),
    ]
    pcap_bytes = wire.pcap([data for data, _, _ in cases])
    records_df = read_records(
        table(
            spark,
            "capture_files",
            [{"source_file": "a.pcap", "file_bytes": pcap_bytes}],
        )
    )
    expected = [
        (frame_number, f"eth:ethertype:{stack}", named_by)
        for frame_number, (_, stack, named_by) in enumerate(cases, 1)
    ]
    assert (
        collect_sorted_rows(reassemble_protocol_stacks(records_df).drop("source_file"))
        == expected
    )


def test_parses_raw_ip_and_ipv6_extension_headers(spark):
    def make_fragment_header(offset_and_flags: int) -> bytes:
        return bytes([17, 0]) + offset_and_flags.to_bytes(2) + (2**32 - 1).to_bytes(4)

    option_headers = bytes([60, 0, *bytes(6)]) + bytes([6, 1, *bytes(14)])
    cases = [
        (ipv4(17, udp()), "ip:udp:dns", "frame"),
        (ipv6(6, tcp(b"\x16\x03\x01\x02\x00")), "ipv6:tcp:tls", "frame"),
        (ipv6(6, tcp(b"noise")), "ipv6:tcp:tls", "stream"),
        (
            ipv6(0, option_headers + tcp(b"noise")),
            "ipv6:ipv6.hopopts:ipv6.dstopts:tcp:tls",
            "stream",
        ),
        (ipv6(6, tcp(b"noise"), source="2001:db8::3"), "ipv6:tcp:data", "frame"),
        (
            ipv6(44, make_fragment_header(16) + b"early tail"),
            "ipv6:ipv6.fraghdr:udp:dns",
            "datagram",
        ),
        (
            ipv6(44, make_fragment_header(1) + udp()),
            "ipv6:ipv6.fraghdr:udp:dns",
            "frame",
        ),
        (ipv4(6, tcp(b"\x16")), "ip:tcp:tls", "stream"),
        (ipv4(6, tcp(b"\x03\x01\x02\x00", sequence=2)), "ip:tcp:tls", "stream"),
        (ipv6(0, b"cut"), "ipv6:data", "frame"),
        (b"", "data", "frame"),
    ]
    pcap_bytes = wire.pcap([data for data, _, _ in cases], link=101)
    records_df = read_records(
        table(
            spark,
            "capture_files",
            [{"source_file": "a.pcap", "file_bytes": pcap_bytes}],
        )
    )
    expected = [
        (frame_number, f"raw:{stack}", named_by)
        for frame_number, (_, stack, named_by) in enumerate(cases, 1)
    ]
    assert (
        collect_sorted_rows(reassemble_protocol_stacks(records_df).drop("source_file"))
        == expected
    )


def test_protocol_detection_handles_reordering_retransmission_and_sequence_wraparound(
    spark, tiny_blocks
):
    connections = [
        (
            8080,
            7,
            [(b"GET / HTTP/1.1", "http"), (b"\x15", "http"), (b"more body", "http")],
        ),
        (
            25,
            2**32 - 10,
            [
                (b"STARTTLS", "data"),
                (b"\x16", "tls"),
                (b"\x03\x01", "tls"),
                *[(bytes(300), "tls")] * 3,
            ],
        ),
        (25, 2**30, [(b"the same ports again", "data"), (b"\x17", "data")]),
    ]
    segments = []
    for port, sequence, payloads in connections:
        segments.append(
            (tcp(ports=(1, port), flags=0x02, sequence=sequence), "raw:ip:tcp")
        )
        for payload, protocol in payloads:
            segments.append(
                (
                    tcp(payload, (1, port), sequence=sequence + 1),
                    f"raw:ip:tcp:{protocol}",
                )
            )
            sequence += len(payload)
    segments.append(
        (tcp(b"joined midway", (1, 8080), sequence=2**28), "raw:ip:tcp:data")
    )
    orders = [
        segments,
        segments[::-1],
        *(
            random.Random(seed).sample(segments * 2, 2 * len(segments))
            for seed in range(8)
        ),
    ]
    pcaps = [
        wire.pcap([ipv4(6, segment) for segment, _ in order], link=101)
        for order in orders
    ]
    files = [
        {"source_file": str(i), "file_bytes": pcap_bytes}
        for i, pcap_bytes in enumerate(pcaps)
    ]
    expected = [
        (str(i), frame_number, stack)
        for i, order in enumerate(orders)
        for frame_number, (_, stack) in enumerate(order, 1)
    ]
    assert (
        collect_sorted_rows(
            reassemble_protocol_stacks(
                read_records(table(spark, "capture_files", files))
            ).drop("named_by")
        )
        == expected
    )


def test_trunk_protocols_are_detected_above_network_layer(spark, tables):
    stacks = captures.trunk_protocol_stack(spark, tables).toPandas()
    assert not stacks.duplicated(["source_file", "frame_number"]).any()
    assert stacks.frame_protocols.str.contains("^raw$|ipv6:data$").mean() < 0.01
    assert (
        stacks[stacks.named_by == "stream"]
        .frame_protocols.str.contains("ipv6.*:tls$")
        .any()
    )


def test_reassembled_stack_extends_basic_stack_for_every_frame(spark, tables):
    rows = reassembled_protocol_stack(spark, tables).collect()
    stack_by_frame = {row[:2]: row.frame_protocols for row in rows}
    assert len(rows) == len(stack_by_frame) == capture_records(spark, tables).count()
    assert all(
        stack_by_frame[row[:2]].startswith(row.frame_protocols)
        for row in capture_protocol_stack(spark, tables).collect()
    )
    assert any(
        row.named_by == "stream" and row.frame_protocols.endswith(":tls")
        for row in rows
    )
