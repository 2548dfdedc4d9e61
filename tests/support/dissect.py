"""Simple, unoptimized reference dissector for validating the decoder. Shares no code with the library."""

from collections.abc import Iterator
from decimal import Decimal
from pathlib import PurePosixPath


def is_capture_file(path: str) -> bool:
    return path.endswith((".pcap", ".pcapng")) and not PurePosixPath(
        path
    ).name.startswith("._")


def dissect(source_file: str, content: bytes) -> tuple[list[dict], bool]:
    """Parse a capture file and return one row per frame, plus a flag indicating whether the file is corrupt."""
    rows: list[dict] = []
    try:
        for epoch, frame_len, link_type, data in (
            _parse_pcapng(content)
            if content[:4] == b"\n\r\r\n"
            else _parse_pcap(content)
        ):
            record = {
                "frame_time_epoch": epoch,
                "frame_len": frame_len,
                "captured_len": len(data),
                "link_type": link_type,
            }
            rows.append(
                {
                    "source_file": source_file,
                    "frame_number": len(rows) + 1,
                    **record,
                    **_parse_headers(data, link_type),
                }
            )
    except (EOFError, LookupError):
        return rows, True
    return rows, False


def _read_bytes(content: bytes, start: int, size: int) -> bytes:
    if start + size > len(content):
        raise EOFError
    return content[start : start + size]


def _unpack_uint32s(data: bytes, byte_order: str) -> list[int]:
    return [
        int.from_bytes(data[start : start + 4], byte_order)
        for start in range(0, len(data), 4)
    ]


def _parse_pcap(content: bytes) -> Iterator[tuple]:
    if not content:
        return
    byte_order = "big" if content[0] == 0xA1 else "little"
    magic, *_, link_type = _unpack_uint32s(_read_bytes(content, 0, 24), byte_order)
    ts_precision = {0xA1B2C3D4: 6, 0xA1B23C4D: 9}[magic]
    offset = 24
    while offset < len(content):
        seconds, fraction, captured_len, frame_len = _unpack_uint32s(
            _read_bytes(content, offset, 16), byte_order
        )
        yield seconds + Decimal(fraction).scaleb(
            -ts_precision
        ), frame_len, link_type, _read_bytes(content, offset + 16, captured_len)
        offset += 16 + captured_len


def _parse_pcapng(content: bytes) -> Iterator[tuple]:
    while content:
        if _read_bytes(content, 0, 12)[:4] == b"\n\r\r\n":
            byte_order = "big" if content[8] == 0x1A else "little"
            interfaces = []
        block_type, block_len = _unpack_uint32s(content[:8], byte_order)
        body = _read_bytes(content, 0, block_len)[8:-4]
        content = content[block_len:]
        if block_type == 1:
            _, tsresol_header, tsresol_value = body[8:].partition(
                (9).to_bytes(2, byte_order) + (1).to_bytes(2, byte_order)
            )
            interfaces.append(
                (
                    int.from_bytes(body[:2], byte_order),
                    tsresol_value[0] if tsresol_header else 6,
                )
            )
        elif block_type == 6:
            interface_id, ts_high, ts_low, captured_len, frame_len = _unpack_uint32s(
                body[:20], byte_order
            )
            link_type, ts_precision = interfaces[interface_id]
            yield Decimal(ts_high * 2**32 + ts_low).scaleb(
                -ts_precision
            ), frame_len, link_type, body[20 : 20 + captured_len]


def _parse_headers(data: bytes, link_type: int) -> dict:
    if link_type != 1 or len(data) < 14:
        return {}
    to_int = int.from_bytes
    row = {"eth_src": data[6:12].hex(":")}
    protocols = ["eth", "ethertype"]
    remaining = data[12:]
    while to_int(remaining[:2]) in (0x8100, 0x88A8, 0x9100):
        protocols = [*protocols, "vlan", "ethertype"]
        remaining = remaining[4:]
    ip = remaining[2:]
    if to_int(remaining[:2]) != 0x0800 or len(ip) < 20:
        return row
    ip_header_len, protocol = ip[0] % 16 * 4, ip[9]
    row |= {
        "ip_src": ".".join(map(str, ip[12:16])),
        "ip_dst": ".".join(map(str, ip[16:20])),
        "ip_proto": protocol,
    }
    row |= {
        "ip_len": to_int(ip[2:4]),
        "ip_ttl": ip[8],
        "ip_flags_df": ip[6] // 64 % 2,
        "ip_dsfield_dscp": ip[1] // 4,
    }
    protocols.append("ip")
    ip_payload = ip[ip_header_len:]
    if to_int(ip[6:8]) % 8192 == 0 and protocol in (1, 2, 6, 17):
        protocols.append({1: "icmp", 2: "igmp", 6: "tcp", 17: "udp"}[protocol])
        ports = to_int(ip_payload[:2]), to_int(ip_payload[2:4])
        if protocol == 6 and len(ip_payload) >= 20:
            tcp_header_len = ip_payload[12] // 16 * 4
            row |= {
                "tcp_srcport": ports[0],
                "tcp_dstport": ports[1],
                "tcp_len": row["ip_len"] - ip_header_len - tcp_header_len,
            }
            row |= {
                "tcp_hdr_len": tcp_header_len,
                "tcp_flags": f"{to_int(ip_payload[12:14]) % 4096:#06x}",
            }
            row["tcp_window_size_value"] = to_int(ip_payload[14:16])
            tcp_payload = ip_payload[tcp_header_len : tcp_header_len + row["tcp_len"]]
            is_tls = (
                len(tcp_payload) >= 2
                and 20 <= tcp_payload[0] <= 23
                and tcp_payload[1] == 3
            )
            protocols += ["dns"] if 53 in ports else ["tls"] if is_tls else []
        elif protocol == 17 and len(ip_payload) >= 8:
            row |= _parse_udp_fields(ip_payload)
            protocols += ["dns"] if 53 in ports else ["ssdp"] if 1900 in ports else []
        elif (
            protocol == 1
            and len(ip_payload) >= 28
            and ip_payload[0] in (3, 11)
            and ip_payload[17] == 17
        ):
            row |= _parse_udp_fields(ip_payload[8 + ip_payload[8] % 16 * 4 :])
    return row | {"frame_protocols": ":".join(protocols)}


def _parse_udp_fields(data: bytes) -> dict:
    values = [int.from_bytes(data[start : start + 2]) for start in (0, 2, 4)]
    return (
        dict(zip(("udp_srcport", "udp_dstport", "udp_length"), values, strict=True))
        if len(data) >= 8
        else {}
    )
