"""Record-level parsing of pcap and pcapng files. Frame contents are decoded in Spark, not here."""

import io
import struct
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice, product
from typing import BinaryIO, NamedTuple

from wirekind.errors import DamagedCaptureError

# Epoch seconds, nanoseconds, length on the wire, link type and the captured bytes.
Frame = tuple[int, int, int, int, bytes]

# Maps each pcap magic number (the file's first four bytes) to its byte order and ticks per second.
PCAP_MAGIC = {
    b"\xa1\xb2\xc3\xd4": (">", 10**6),
    b"\xd4\xc3\xb2\xa1": ("<", 10**6),
    b"\xa1\xb2\x3c\x4d": (">", 10**9),
    b"\x4d\x3c\xb2\xa1": ("<", 10**9),
}
PCAP_HEADER_BYTES = 24

# pcapng: section header magic, byte order marks, block types with their minimum lengths, and the if_tsresol option code.
SECTION_MAGIC = b"\x0a\x0d\x0d\x0a"
BYTE_ORDER_MARKS = {b"\x1a\x2b\x3c\x4d": ">", b"\x4d\x3c\x2b\x1a": "<"}
SECTION_BLOCK = 0x0A0D0D0A
INTERFACE_BLOCK = 1
PACKET_BLOCK = 6
MIN_BLOCK_LENGTH = {SECTION_BLOCK: 28, INTERFACE_BLOCK: 20, PACKET_BLOCK: 32}
TIME_RESOLUTION_OPTION = 9

# A candidate boundary must be followed by this many valid records, within this many bytes.
_GUESS_FRAMES, GUESS_BYTES = 8, 1 << 20


class RangeScan(NamedTuple):
    """The result of scanning a byte range of a capture independently of the preceding data.

    For pcapng, ``byte_order`` is the byte order assumed at the start of the range. ``outline`` holds the blocks
    whose validity or effect depends on earlier blocks: all section and interface blocks and, between them, the
    latest packet per interface.
    """

    frames: int
    byte_order: str | None = None
    outline: bytes = b""


class CaptureReader:
    """Reads frames from a single capture of ``size`` bytes."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream = stream
        self._size = size
        self._position = 0
        self._order: str | None = None
        self._interfaces: list[tuple[int, int]] = []
        self._declarations = b""

    @classmethod
    def of(cls, content: bytes) -> "CaptureReader":
        return cls(io.BytesIO(content), len(content))

    def frames(
        self, start: int = 0, stop: int | None = None, declarations: bytes = b""
    ) -> Iterator[Frame]:
        """Iterate over the frames between two record boundaries. Raises ``DamagedCaptureError`` at the first corrupt record.

        For pcapng, ``declarations`` are the section and interface blocks in effect at ``start``.
        """
        stop = self._size if stop is None else stop
        magic = self._magic()
        if magic in PCAP_MAGIC:
            return self._pcap_frames(*PCAP_MAGIC[magic], start, stop)
        if magic not in (SECTION_MAGIC, b""):
            raise DamagedCaptureError("starts as neither pcap nor pcapng")
        if declarations:
            header_reader = self.of(declarations)._read_through()
            self._order, self._interfaces = (
                header_reader._order,
                header_reader._interfaces,
            )
        return self._pcapng_frames(start, stop)

    def guess_boundary(self, offset: int) -> int | None:
        """Return a candidate record boundary shortly after ``offset``, or None. It must be confirmed with ``survey``."""
        is_pcap = self._magic() in PCAP_MAGIC
        self._seek(0)
        header = self._take(min(PCAP_HEADER_BYTES, self._size))
        self._seek(offset)
        probe = self.of(header + self._take(min(GUESS_BYTES, self._size - offset)))
        candidate_starts = range(
            len(header), min(probe._size, GUESS_BYTES // _GUESS_FRAMES)
        )
        # pcapng blocks are 4-byte aligned, and a section may use either byte order.
        for start, byte_order in (
            product(candidate_starts, [None])
            if is_pcap
            else product(candidate_starts[-offset % 4 :: 4], "<>")
        ):
            probe._order = byte_order
            records = (
                probe.frames(start)
                if is_pcap
                else probe._pcapng_blocks(start, probe._size)
            )
            with suppress(DamagedCaptureError):
                end_offsets = [
                    probe._position
                    for record in islice(records, _GUESS_FRAMES)
                    if record[-1]
                ]
                if len(end_offsets) == _GUESS_FRAMES:
                    return offset + end_offsets[0] - len(header)
        return None

    def survey(self, start: int, stop: int) -> RangeScan | None:
        """Scan from ``start`` to ``stop``. Return None if ``stop`` is not a record boundary or a record is corrupt."""
        for byte_order in "<>" if self._magic() == SECTION_MAGIC else [None]:
            with suppress(DamagedCaptureError):
                scan = (
                    self._outline(start, stop, byte_order)
                    if byte_order
                    else RangeScan(sum(1 for _ in self.frames(start, stop)))
                )
                if self._position == stop:
                    return scan
        return None

    @classmethod
    def declarations_after(cls, declarations: bytes, scan: RangeScan) -> bytes | None:
        """Return the declarations in effect after a scanned range, or None if it is invalid given the preceding ones."""
        header_reader = cls.of(declarations)._read_through()
        if scan.byte_order not in (None, header_reader._order):
            return None
        try:
            return cls.of(declarations + scan.outline)._read_through()._declarations
        except DamagedCaptureError:
            return None

    def _outline(self, start: int, stop: int, byte_order: str) -> RangeScan:
        self._seek(start)
        assumed_order = None if self._take(4) == SECTION_MAGIC else byte_order
        frame_count, outline, latest_packets, self._order = 0, [], {}, byte_order
        for block_type, block in self._pcapng_blocks(start, stop):
            if block_type == PACKET_BLOCK:
                interface_id, ticks, _, _ = self._packet_fields(block)
                frame_count += 1
                if (
                    interface_id not in latest_packets
                    or ticks > latest_packets[interface_id][0]
                ):
                    latest_packets[interface_id] = ticks, block
            elif block_type in (SECTION_BLOCK, INTERFACE_BLOCK):
                outline += [*(packet for _, packet in latest_packets.values()), block]
                latest_packets = {}
        return RangeScan(
            frame_count,
            assumed_order,
            b"".join([*outline, *(packet for _, packet in latest_packets.values())]),
        )

    def _read_through(self) -> "CaptureReader":
        deque(self.frames(), maxlen=0)
        return self

    def _magic(self) -> bytes:
        self._seek(0)
        return self._take(min(4, self._size))

    def _seek(self, position: int) -> None:
        self._position = self._stream.seek(position)

    def _take(self, num_bytes: int) -> bytes:
        if self._position + num_bytes > self._size:
            raise DamagedCaptureError(
                f"cut short: {num_bytes} bytes are needed at offset {self._position}"
            )
        self._position += num_bytes
        return self._stream.read(num_bytes)

    def _damage(self, reason: str) -> DamagedCaptureError:
        return DamagedCaptureError(f"{reason} before offset {self._position}")

    def _pcap_frames(
        self, byte_order: str, ticks_per_second: int, start: int, stop: int
    ) -> Iterator[Frame]:
        link_type = struct.unpack(byte_order + "16xI", self._take(20))[0] & 0xFFFF
        self._seek(max(start, PCAP_HEADER_BYTES))
        record_header = struct.Struct(byte_order + "4I")
        nanos_per_tick = 10**9 // ticks_per_second
        while self._position < stop:
            seconds, ticks, captured_len, wire_len = record_header.unpack(
                self._take(16)
            )
            if ticks >= ticks_per_second or not captured_len <= wire_len < 2**31:
                raise self._damage("impossible time or length")
            yield seconds, ticks * nanos_per_tick, wire_len, link_type, self._take(
                captured_len
            )

    def _pcapng_frames(self, start: int, stop: int) -> Iterator[Frame]:
        for block_type, block in self._pcapng_blocks(start, stop):
            if block_type == PACKET_BLOCK:
                interface_id, ticks, captured_len, wire_len = self._packet_fields(block)
                if interface_id >= len(self._interfaces):
                    raise self._damage("undeclared interface")
                link_type, ticks_per_second = self._interfaces[interface_id]
                seconds, ticks = divmod(ticks, ticks_per_second)
                if seconds >= 10**10:
                    raise self._damage("impossible time")
                yield seconds, ticks * 10**9 // ticks_per_second, wire_len, link_type, block[
                    28 : 28 + captured_len
                ]
            elif block_type == INTERFACE_BLOCK:
                link_type = struct.unpack_from(self._order + "H", block, 8)[0]
                self._interfaces.append(
                    (link_type, _parse_time_resolution(self._order, block[16:-4]))
                )
                self._declarations += block
            elif block_type == SECTION_BLOCK:
                self._interfaces, self._declarations = [], block

    def _packet_fields(self, block: bytes) -> tuple[int, int, int, int]:
        interface_id, ts_high, ts_low, captured_len, wire_len = struct.unpack_from(
            self._order + "5I", block, 8
        )
        if captured_len > len(block) - 32 or not captured_len <= wire_len < 2**31:
            raise self._damage("impossible length")
        return interface_id, ts_high << 32 | ts_low, captured_len, wire_len

    def _pcapng_blocks(self, start: int, stop: int) -> Iterator[tuple[int, bytes]]:
        self._seek(start)
        while self._position < stop:
            header = self._take(12)
            if header[:4] == SECTION_MAGIC:
                self._order = BYTE_ORDER_MARKS.get(header[8:])
            if self._order is None:
                raise self._damage("unknown byte order")
            block_type, length = struct.unpack_from(self._order + "2I", header)
            if length % 4 or length < MIN_BLOCK_LENGTH.get(block_type, 12):
                raise self._damage("impossible block length")
            # Check bounds before reading: a length decoded with the wrong byte order can be gigabytes.
            if self._position + length - 12 > stop:
                raise DamagedCaptureError(
                    f"cut short: {length} bytes are needed at offset {self._position - 12}"
                )
            block = header + self._take(length - 12)
            if block[-4:] != header[4:8]:
                raise self._damage("block lengths that disagree")
            yield block_type, block


def _parse_time_resolution(byte_order: str, options: bytes) -> int:
    """Return an interface's ticks per second: a power of ten, or of two if the option's most significant bit is set."""
    while len(options) > 4:
        code, length = struct.unpack_from(byte_order + "2H", options)
        if code == TIME_RESOLUTION_OPTION and length:
            return 2 ** (options[4] - 128) if options[4] >= 128 else 10 ** options[4]
        options = options[4 + (length + 3) // 4 * 4 :] if code else b""
    return 10**6
