"""Test TCP stream summaries against hand-computed values and a byte-level reference. Generated traffic is synthetic."""

import random
from collections import defaultdict
from contextlib import suppress
from ipaddress import ip_address

import pyarrow.parquet as pq

from tests.support import wire
from tests.support.compare import collect_sorted_rows
from tests.support.dissect import is_capture_file
from tests.support.rows import table
from tests.support.wire import ethernet, ipv4, ipv6, tcp
from wirekind.errors import DamagedCaptureError
from wirekind.functions.addresses import format_ip_address
from wirekind.operators.tcp_streams import summarize_streams
from wirekind.plans.captures import follow_tcp_streams
from wirekind.sources.capture_format import CaptureReader
from wirekind.sources.captures import read_records
from wirekind.sources.tables import create_small_df


def parse_tcp_segment(link_type: int, data: bytes) -> tuple | None:
    """Return the endpoints, sequence number, SYN flag, payload length and captured payload of an unfragmented segment."""
    if link_type == 1:
        data = data[12:]
        while data[:2] in (b"\x81\x00", b"\x88\xa8"):
            data = data[4:]
        data = data[2:] if data[:2] in (b"\x08\x00", b"\x86\xdd") else b""
    if link_type not in (1, 101) or len(data) < 40:
        return None
    if data[0] >> 4 == 4:
        protocol, offset, ip_len, addresses = (
            data[9],
            4 * (data[0] & 15),
            int.from_bytes(data[2:4]),
            (data[12:16], data[16:20]),
        )
        fragment = int.from_bytes(data[6:8]) & 0x3FFF
    else:
        protocol, offset, ip_len, addresses, fragment = (
            data[6],
            40,
            40 + int.from_bytes(data[4:6]),
            (data[8:24], data[24:40]),
            0,
        )
        while protocol in (0, 43, 44, 60) and offset + 8 <= len(data):
            fragment |= (
                protocol == 44
                and int.from_bytes(data[offset + 2 : offset + 4]) & 0xFFF9
            )
            protocol, offset = (
                data[offset],
                offset + 8 + (protocol != 44) * 8 * data[offset + 1],
            )
    header = data[offset : offset + 20]
    if protocol != 6 or fragment or len(header) < 20:
        return None
    key = (
        *(str(ip_address(address)) for address in addresses),
        int.from_bytes(header[:2]),
        int.from_bytes(header[2:4]),
    )
    payload_start = offset + 4 * (header[12] >> 4)
    return (
        key,
        int.from_bytes(header[4:8]),
        bool(header[13] & 2),
        max(0, ip_len - payload_start),
        data[payload_start:ip_len],
    )


def reference_streams(source_file: str, content: bytes) -> list[tuple]:
    streams, stream_state = defaultdict(list), {}
    with suppress(DamagedCaptureError):
        for frame_number, (*_, link_type, data) in enumerate(
            CaptureReader.of(content).frames(), 1
        ):
            if segment := parse_tcp_segment(link_type, data):
                key, sequence, is_syn, size, payload = segment
                first_frame, prev_seq = stream_state.get(key, (frame_number, sequence))
                delta = (sequence - prev_seq + 2**31) % 2**32 - 2**31
                stream_state[key] = (
                    frame_number
                    if abs(delta) > 2**24 or (is_syn and delta)
                    else first_frame
                ), prev_seq + delta
                streams[stream_state[key][0], *key].append(
                    (prev_seq + delta + is_syn, size, payload)
                )
    rows = []
    for key, segments in streams.items():
        payloads = [segment for segment in segments if segment[1]]
        starts = [start for start, _, _ in payloads]
        covered = {
            offset
            for start, size, _ in payloads
            for offset in range(start, start + size)
        }
        version_starts = {start for start, _, data in payloads if data[:1] == b"\x03"}
        tls_candidates = [
            (start, size, data)
            for start, size, data in payloads
            if data and 20 <= data[0] <= 23
        ]
        tls_starts = [
            start
            for start, size, data in tls_candidates
            if data[1:2] == b"\x03" or size == 1 and start + 1 in version_starts
        ]
        missing_bytes = max(covered) + 1 - min(covered) - len(covered) if covered else 0
        out_of_order = sum(
            start < max(starts[: i + 1]) for i, start in enumerate(starts)
        )
        tls_segments = (
            sum(start >= min(tls_starts) for start in starts) if tls_starts else 0
        )
        sent_bytes = sum(size for _, size, _ in payloads)
        rows.append(
            (
                source_file,
                *key,
                len(segments),
                sent_bytes,
                len(covered),
                missing_bytes,
                out_of_order,
                tls_segments,
            )
        )
    return rows


def collect_streams(spark, content: bytes) -> list[tuple]:
    captures = table(
        spark, "capture_files", [{"source_file": "a.pcap", "file_bytes": content}]
    )
    return collect_sorted_rows(summarize_streams(read_records(captures)))


def test_streams_match_hand_computed_values(spark, tiny_blocks):
    initial_seq = 2**32 - 5
    segments = [
        tcp(flags=0x02, sequence=initial_seq),
        tcp(b"STARTTLS", sequence=initial_seq + 1),
        tcp(b"\x03\x01\x00\x20", sequence=initial_seq + 10),
        tcp(b"\x16", sequence=initial_seq + 9),
        tcp(b"\x16", sequence=initial_seq + 9),
        tcp(b"after a hole", sequence=initial_seq + 20),
        tcp(b"x", flags=0x02, sequence=100),
        tcp(flags=0x02, sequence=100),
        tcp(b"near", sequence=100 + 2**24),
        tcp(sequence=101 + 2**25),
    ]
    frames = [ethernet(ipv4(6, segment), tags=(0x88A8, 0x8100)) for segment in segments]
    frames += [
        ethernet(ipv4(6, tcp(b"fragment"), fragment=0x2000)),
        ethernet(ipv4(6, tcp(b"cut")))[:53],
    ]
    endpoints = ("10.0.0.2", "192.0.2.200", 40000, 443)
    assert collect_streams(spark, wire.pcap(frames)) == [
        ("a.pcap", 1, *endpoints, 6, 26, 25, 6, 2, 4),
        ("a.pcap", 7, *endpoints, 3, 5, 5, 2**24 - 2, 0, 0),
        ("a.pcap", 10, *endpoints, 1, 0, 0, 0, 0, 0),
    ]


def test_randomized_streams_across_blocks_match_reference(
    spark, tiny_blocks, no_broadcast
):
    rng = random.Random(0)
    sequences = defaultdict(lambda: 2**32 - 900)
    frames = []
    for _ in range(600):
        port = rng.choice([1, 1, 1, 2])
        sequences[port] += rng.choice(
            [0, 1, 1, -1, 2, 60, 300, -200] * 6 + [2**24 + 1, -(2**25)]
        )
        payload = rng.choice(
            [b"", b"\x03", b"\x17", b"x", bytes(60), bytes(400)] * 6 + [b"\x14\x03"]
        )
        segment = tcp(
            payload,
            (port, 9),
            0x02 if rng.random() < 0.02 else 0x18,
            sequence=sequences[port],
        )
        extension_headers = bytes([60, *bytes(7)] * 6 + [6, *bytes(7)])
        frames.append(
            ipv4(6, segment) if port == 1 else ipv6(60, extension_headers + segment)
        )
    content = wire.pcap(frames, link=101, snap=117)
    assert collect_streams(spark, content) == sorted(
        reference_streams("a.pcap", content)
    )


def test_trunk_captures_match_reference(spark, data_root):
    files = pq.read_table(
        data_root / "sf0.1/trunk_captures.parquet",
        columns=["source_file", "file_bytes"],
    ).to_pylist()
    expected = [
        row
        for file in files
        if is_capture_file(file["source_file"])
        for row in reference_streams(*file.values())
    ]
    assert collect_sorted_rows(
        follow_tcp_streams(spark, str(data_root / "sf0.1"))
    ) == sorted(expected)


def test_ip_addresses_are_formatted_in_canonical_form(spark):
    zero_patterns = [
        "".join("0a0b" if mask >> group & 1 else "0000" for group in range(8))
        for mask in range(256)
    ]
    hex_addresses = [
        *zero_patterns,
        "20010DB8000000100100100000010000",
        "0" * 20 + "FFFFC0000201",
    ]
    df = create_small_df(spark, [("10.0.0.2",), *zip(hex_addresses)], "address string")
    expected = [
        "10.0.0.2",
        *(str(ip_address(bytes.fromhex(address))) for address in hex_addresses[:-1]),
        "::ffff:192.0.2.1",
    ]
    assert [
        text for (text,) in df.select(format_ip_address("address")).collect()
    ] == expected
