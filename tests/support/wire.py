"""Builders for raw frames and pcap/pcapng files. All traffic is synthetic."""

import struct
from ipaddress import ip_address

from tests.support.rows import CAMERA, START_EPOCH


def ethernet(
    payload: bytes,
    source: str = CAMERA,
    ether_type: int = 0x0800,
    tags: tuple[int, ...] = (),
) -> bytes:
    vlan = b"".join(struct.pack(">HH", tag, 7) for tag in tags)
    return (
        b"\xff" * 6
        + bytes.fromhex(source.replace(":", ""))
        + vlan
        + struct.pack(">H", ether_type)
        + payload
    )


def ipv4(
    protocol: int,
    payload: bytes,
    source: str = "10.0.0.2",
    target: str = "192.0.2.200",
    fragment: int = 0x4000,
    identifier: int = 1,
    options: bytes = b"",
) -> bytes:
    header_len = 20 + len(options)
    header = struct.pack(
        ">BBH", 0x40 | header_len // 4, 46 << 2, header_len + len(payload)
    )
    header += struct.pack(">HHBBH", identifier, fragment, 200, protocol, 0)
    return (
        header
        + ip_address(source).packed
        + ip_address(target).packed
        + options
        + payload
    )


def ipv6(
    next_header: int,
    payload: bytes,
    source: str = "2001:db8::2",
    target: str = "2001:db8::1",
) -> bytes:
    header = struct.pack(">IHBB", 6 << 28, len(payload), next_header, 64)
    return header + ip_address(source).packed + ip_address(target).packed + payload


def tcp(
    payload: bytes = b"",
    ports: tuple[int, int] = (40000, 443),
    flags: int = 0x18,
    options: bytes = b"",
    sequence: int = 1,
    acknowledged: int = 1,
) -> bytes:
    seq_and_ack = (sequence % 2**32, acknowledged % 2**32)
    offset_and_flags = (5 + len(options) // 4) << 12 | flags
    return (
        struct.pack(">HHIIHHI", *ports, *seq_and_ack, offset_and_flags, 65535, 0)
        + options
        + payload
    )


def udp(payload: bytes = b"data", ports: tuple[int, int] = (40000, 53)) -> bytes:
    return struct.pack(">4H", *ports, 8 + len(payload), 0) + payload


def pcap(
    frames: list[bytes],
    order: str = "<",
    nanos: bool = False,
    snap: int = 65535,
    link: int = 1,
) -> bytes:
    """Build a pcap file. Frame n (zero-based) is timestamped n seconds and 123,456 ticks after ``START_EPOCH``."""
    file_header = struct.pack(
        order + "IHHiIII", 0xA1B23C4D if nanos else 0xA1B2C3D4, 2, 4, 0, 0, snap, link
    )
    return file_header + b"".join(
        struct.pack(order + "4I", START_EPOCH + n, 123456, len(data[:snap]), len(data))
        + data[:snap]
        for n, data in enumerate(frames)
    )


def pcapng_block(block_type: int, body: bytes, order: str = "<") -> bytes:
    body += bytes(-len(body) % 4)
    length = struct.pack(order + "I", len(body) + 12)
    return struct.pack(order + "I", block_type) + length + body + length


def section_header_block(order: str = "<") -> bytes:
    return pcapng_block(
        0x0A0D0D0A, struct.pack(order + "IHHq", 0x1A2B3C4D, 1, 0, -1), order
    )


def interface_block(
    link: int = 1, resolution: int | None = None, order: str = "<"
) -> bytes:
    options = struct.pack(order + "HH", 2, 5) + b"wlan0\0\0\0"
    if resolution is not None:
        options += struct.pack(order + "HHB3x", 9, 1, resolution)
    return pcapng_block(
        1, struct.pack(order + "HHI", link, 0, 0) + options + bytes(4), order
    )


def packet(
    data: bytes, ticks: int = START_EPOCH * 10**6, on: int = 0, order: str = "<"
) -> bytes:
    return pcapng_block(
        6,
        struct.pack(order + "5I", on, *divmod(ticks, 2**32), len(data), len(data))
        + data,
        order,
    )


def pcapng(frames: list[bytes]) -> bytes:
    return (
        section_header_block()
        + interface_block()
        + b"".join(
            packet(data, (START_EPOCH + n) * 10**6) for n, data in enumerate(frames)
        )
    )
