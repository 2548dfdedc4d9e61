"""Tests for parsing record boundaries in capture files. Corrupt inputs are intentional."""

import io
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import wire
from tests.support.rows import START_EPOCH
from wirekind.errors import DamagedCaptureError
from wirekind.sources.capture_format import CaptureReader


def make_reader(content: bytes) -> CaptureReader:
    return CaptureReader(io.BytesIO(content), len(content))


def read(content: bytes) -> tuple[list, bool]:
    frames = []
    try:
        for frame in make_reader(content).frames():
            frames.append(frame)
    except DamagedCaptureError:
        return frames, True
    return frames, False


def test_parses_hand_encoded_pcap():
    content = bytes.fromhex(
        "d4c3b2a1 0200 0400 00000000 00000000 02000000 01000000"  # snapshot length 2, Ethernet
        "10000000 07000000 02000000 3c000000 beef"  # timestamp 16.000007 s, 2 of 60 bytes captured
    )
    assert read(content) == ([(16, 7000, 60, 1, b"\xbe\xef")], False)


@pytest.mark.parametrize("order", "<>")
@pytest.mark.parametrize(("nanos", "fraction"), [(False, 123_456_000), (True, 123_456)])
def test_parses_pcap_in_both_byte_orders_and_timestamp_resolutions(
    order, nanos, fraction
):
    content = wire.pcap([b"first", b""], order, nanos, snap=4, link=101)
    assert read(content) == (
        [
            (START_EPOCH, fraction, 5, 101, b"firs"),
            (START_EPOCH + 1, fraction, 0, 101, b""),
        ],
        False,
    )


def test_pcapng_byte_order_and_interfaces_are_scoped_per_section():
    little_endian = (
        wire.section_header_block()
        + wire.interface_block()
        + wire.interface_block(101, resolution=12)
        + wire.pcapng_block(5, bytes(12))
    )
    little_endian += (
        wire.packet(b"a", 1_500_000)
        + wire.packet(b"b", 2_000_000_001_999, on=1)
        + wire.pcapng_block(3, b"simple")
    )
    big_endian = (
        wire.section_header_block(">")
        + wire.interface_block(113, resolution=0x82, order=">")
        + wire.packet(b"c", 13, order=">")
    )
    expected = [
        (1, 500_000_000, 1, 1, b"a"),
        (2, 1, 1, 101, b"b"),
        (3, 250_000_000, 1, 113, b"c"),
    ]
    assert read(little_endian + big_endian) == (expected, False)
    assert read(little_endian + big_endian + wire.packet(b"d", on=1, order=">")) == (
        expected,
        True,
    )


@pytest.mark.parametrize(
    "content", [b"", wire.pcap([]), wire.section_header_block(), wire.pcapng([])]
)
def test_empty_capture_is_not_corrupt(content):
    assert read(content) == ([], False)


@pytest.mark.parametrize(
    "content", [b"JUNK" * 9, b"\n\r\r", wire.pcap([])[:23], b"\n\r\r\n" + bytes(24)]
)
def test_invalid_file_header_is_reported_as_corrupt(content):
    assert read(content) == ([], True)


@pytest.mark.parametrize(
    "content",
    [
        wire.pcap([b"ok"]) + struct.pack("<4I", 1, 10**6, 0, 0),
        wire.pcap([b"ok"]) + struct.pack("<4I", 1, 0, 1, 0) + b"x",
        wire.pcap([b"ok"]) + struct.pack("<4I", 1, 0, 0, 2**31),
        wire.pcap([b"ok"]) + struct.pack("<4I", 1, 0, 2**30, 2**30),
        wire.pcapng([b"ok"])
        + wire.packet(b"x", ticks=2**63)
        + wire.packet(b"never read"),
        wire.pcapng([b"ok"]) + wire.packet(b"x")[:-4] + bytes(4),
        wire.pcapng([b"ok"]) + wire.pcapng_block(6, bytes(8)),
        wire.pcapng([b"ok"]) + wire.pcapng_block(6, struct.pack("<5I", 0, 0, 0, 9, 9)),
        wire.pcapng([b"ok"]) + bytes(64),
    ],
)
def test_reader_stops_at_malformed_record(content):
    frames, is_corrupt = read(content)
    assert ([frame[-1] for frame in frames], is_corrupt) == ([b"ok"], True)


@settings(deadline=None)
@given(
    st.sampled_from([wire.pcap, wire.pcapng]),
    st.lists(st.binary(max_size=40), max_size=6),
    st.data(),
)
def test_truncated_capture_yields_complete_frames(write, payloads, data):
    content = write(payloads)
    truncated_size = data.draw(st.integers(len(write([])), len(content)))
    num_complete = max(
        count
        for count in range(len(payloads) + 1)
        if len(write(payloads[:count])) <= truncated_size
    )
    frames, is_corrupt = read(content[:truncated_size])
    assert [frame[-1] for frame in frames] == payloads[:num_complete]
    assert is_corrupt == (truncated_size != len(write(payloads[:num_complete])))


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from([wire.pcap, wire.pcapng]),
    st.integers(0, 150),
    st.binary(min_size=1, max_size=8),
)
def test_fuzzed_capture_raises_no_unexpected_errors(write, offset, noise):
    content = write([b"one", b"two", b"three"])
    read(content[:offset] + noise + content[offset + len(noise) :])


@pytest.mark.parametrize("write", [wire.pcap, wire.pcapng])
def test_candidate_boundary_is_validated_by_sequential_scan(write):
    payloads = [bytes([n]) * (30 + n % 17) for n in range(100)]
    reader = make_reader(write(payloads))
    boundary = reader.guess_boundary(2000)
    prefix_scan = reader.survey(0, boundary)
    declarations = CaptureReader.declarations_after(b"", prefix_scan)
    assert [
        frame[-1] for frame in reader.frames(boundary, None, declarations)
    ] == payloads[prefix_scan.frames :]
    assert reader.survey(0, boundary + 1) is None
