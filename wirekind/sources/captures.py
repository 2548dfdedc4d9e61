"""Read packet captures into a DataFrame of frames.

A captures DataFrame has ``source_file`` and either inline content (``file_bytes``) or a file location
(``root_uri`` and ``size_bytes``). Files are opened on the executors. Large captures are read as parallel byte ranges.
"""

import io
from collections.abc import Iterator
from contextlib import closing, contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from wirekind.errors import DamagedCaptureError, InputError
from wirekind.functions.sql import exprs
from wirekind.operators.execution import estimate_size_bytes, repartition_if_small
from wirekind.operators.joins import join_lookup
from wirekind.operators.ordering import block_id_column, with_range_partitioned_total
from wirekind.scratch import stage
from wirekind.sources.capture_format import (
    GUESS_BYTES,
    PCAP_HEADER_BYTES,
    CaptureReader,
    RangeScan,
)
from wirekind.sources.files import list_files, resolve_filesystem

# Match .pcap and .pcapng files, excluding "._" sidecar files.
IS_CAPTURE = r"source_file RLIKE r'\.pcap(ng)?\z' AND NOT startswith(substring_index(source_file, '/', -1), '._')"

# Target number of bytes of a capture to read per task.
RANGE_BYTES = 128 << 20

# Ranges of inline captures are shuffled as rows, so they are smaller: table size per core, clamped to these bounds.
_MIN_CELL_RANGE = 64 << 10
_MAX_CELL_RANGE = 16 << 20

_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 << 20
_READ_BUFFER_BYTES = 4 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "frame_number": pa.int64(),
        "seconds": pa.int64(),
        "nanos": pa.int32(),
        "frame_len": pa.int32(),
        "link_type": pa.int32(),
        "frame_bytes": pa.binary(),
        "damage": pa.string(),
    }
)
_LOCATION_COLUMNS = ("source_file", "root_uri", "size_bytes")
_SPAN_FIELDS = dict.fromkeys(_LOCATION_COLUMNS[:2], pa.string()) | dict.fromkeys(
    ("size_bytes", "start", "stop"), pa.int64()
)
_RANGE_SCHEMA = pa.schema(
    _SPAN_FIELDS | {"frames_before": pa.int64(), "declarations": pa.binary()}
)
_RANGE_SCAN_SCHEMA = pa.schema(
    _SPAN_FIELDS
    | {
        "range_no": pa.int64(),
        "frames": pa.int64(),
        "byte_order": pa.string(),
        "outline": pa.binary(),
    }
)


def find_captures(spark: SparkSession, path: str) -> DataFrame:
    """List the captures at ``path``, a file or directory tree. Raise ``InputError`` if there are none."""
    return require_captures(
        list_files(spark, path).withColumnRenamed("relative_path", "source_file")
    )


def require_captures(files: DataFrame) -> DataFrame:
    """Filter ``files`` to capture files. Raise ``InputError`` if there are none."""
    captures = files.where(IS_CAPTURE)
    if captures.isEmpty():
        raise InputError("No .pcap or .pcapng file was found.")
    return captures


def build_manifest(captures: DataFrame) -> DataFrame:
    """Return each capture's extension, size and 1-based position in path order."""
    size_expr = (
        "bigint(octet_length(file_bytes))"
        if "file_bytes" in captures.columns
        else "size_bytes"
    )
    metadata = captures.selectExpr(
        "source_file",
        "substring_index(source_file, '.', -1) AS extension",
        f"{size_expr} AS size_bytes",
    )
    # Stage first so that range partitioning does not read the captures a second time for sampling.
    numbered = with_range_partitioned_total(
        stage(metadata), [], ["source_file"], "1", "earlier"
    )
    return numbered.selectExpr(*metadata.columns, "earlier + 1 AS file_position")


def read_records(captures: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return one row per complete frame, with its timestamp, lengths, link type and ``frame_bytes``.

    Each capture also gets one trailer row with a null ``frame_number``. Its ``damage`` column holds the error
    if reading stopped early, and is null otherwise. Frames read before the error are kept.
    """
    if "file_bytes" in captures.columns:
        records = _read_inline_captures(
            captures.select("source_file", "file_bytes"), range_bytes
        )
    else:
        records = _plan_ranges(captures, range_bytes).mapInArrow(
            _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
        )
    return records.selectExpr(
        "source_file",
        "frame_number",
        "CAST(seconds + nanos * 0.000000001BD AS decimal(19,9)) AS frame_time_epoch",
        "frame_len",
        "octet_length(frame_bytes) AS captured_len",
        "link_type",
        "frame_bytes",
        "damage",
    )


def _read_inline_captures(captures: DataFrame, range_bytes: int) -> DataFrame:
    """Read inline captures, splitting large ones into one row per byte range to parse and decode them in parallel."""

    def parse_records(df: DataFrame) -> DataFrame:
        return df.mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA))

    def extract_range_bytes(ranges: DataFrame, lookahead_bytes: int) -> DataFrame:
        length = f"int(least(stop + {lookahead_bytes}, size_bytes) - start)"
        header = f"left(file_bytes, {PCAP_HEADER_BYTES})"
        excerpt = f"substring(file_bytes, int(start + 1), {length})"
        sliced = ranges.selectExpr(
            "* EXCEPT (file_bytes)", f"{header} AS head", f"{excerpt} AS excerpt"
        )
        return sliced.repartition(num_partitions, "source_file", "start")

    cores = captures.sparkSession.sparkContext.defaultParallelism
    total_bytes = estimate_size_bytes(captures)
    range_bytes = min(
        range_bytes, _MAX_CELL_RANGE, max(_MIN_CELL_RANGE, total_bytes // cores)
    )
    max_partitions = 8 * int(
        captures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(cores, min(max_partitions, total_bytes // range_bytes))
    is_large = f"octet_length(file_bytes) >= {2 * range_bytes}"
    small_file_records = parse_records(captures.where(f"NOT {is_large}"))
    small_file_records = repartition_if_small(
        small_file_records, captures, "source_file", block_id_column("frame_number")
    )
    large_captures = captures.where(is_large).selectExpr(
        "*", "bigint(octet_length(file_bytes)) AS size_bytes"
    )
    if large_captures.isEmpty():
        return small_file_records
    ranges_by_file = _align_to_frame_boundaries(
        extract_range_bytes(_split_into_spans(large_captures, range_bytes), GUESS_BYTES)
    ).groupBy("source_file")
    plans = ranges_by_file.agg(
        *exprs("collect_list(struct(start, stop, frames_before, declarations)) AS plan")
    )
    ranges = join_lookup(large_captures, plans, ["source_file"]).selectExpr(
        *large_captures.columns, "inline(plan)"
    )
    return small_file_records.union(parse_records(extract_range_bytes(ranges, 0)))


def _plan_ranges(captures: DataFrame, range_bytes: int) -> DataFrame:
    """Plan one byte range per small file and several per large file."""
    total_bytes = captures.selectExpr("coalesce(sum(size_bytes), 0)").first()[0]
    num_partitions = max(
        captures.sparkSession.sparkContext.defaultParallelism,
        2 * total_bytes // range_bytes,
    )
    is_large = f"size_bytes >= {2 * range_bytes}"
    small_file_ranges = captures.where(f"NOT {is_large}").selectExpr(
        *_LOCATION_COLUMNS,
        "0L AS start",
        "bigint(NULL) AS stop",
        "0L AS frames_before",
        "X'' AS declarations",
    )
    if total_bytes < 2 * range_bytes:
        return small_file_ranges.repartition(num_partitions, "source_file")
    spans = _split_into_spans(
        captures.where(is_large).select(*_LOCATION_COLUMNS), range_bytes
    ).repartition(num_partitions, "source_file", "start")
    return small_file_ranges.unionByName(_align_to_frame_boundaries(spans)).repartition(
        num_partitions, "source_file", "start"
    )


def _split_into_spans(captures: DataFrame, range_bytes: int) -> DataFrame:
    """Split each capture into one row per ``range_bytes``. The last span has a null ``stop``."""
    starts = captures.selectExpr(
        "*",
        f"explode(sequence(0L, size_bytes - {range_bytes}, {range_bytes}L)) AS start",
    )
    stop_expr = f"if(start + {2 * range_bytes} <= size_bytes, start + {range_bytes}, NULL) AS stop"
    return starts.selectExpr("*", stop_expr, "start AS range_no")


def _align_to_frame_boundaries(spans: DataFrame) -> DataFrame:
    """Align spans to frame boundaries and add the number of frames preceding each.

    The formats have no sync markers, so boundaries are guessed in parallel and then validated: a range is valid if
    scanning it ends exactly where the next one starts. In a file, an invalid range is merged with subsequent ranges
    until it is valid. For inline or corrupt captures, one task reads the remainder. A wrong guess costs time but
    never loses a frame.
    """
    scans = spans.mapInArrow(_scan_ranges, from_arrow_schema(_RANGE_SCAN_SCHEMA))
    return scans.groupBy("source_file").applyInArrow(
        _propagate_range_state, from_arrow_schema(_RANGE_SCHEMA)
    )


class _PartialFile:
    """A file-like view of a file's header and one byte range, addressed by their original offsets."""

    def __init__(self, header: bytes, excerpt: bytes, start: int):
        self._head = header
        self._excerpt = excerpt
        self._start = start
        self._position = 0

    def seek(self, position: int) -> int:
        self._position = position
        return position

    def read(self, size: int) -> bytes:
        content, start = (
            (self._excerpt, self._start)
            if self._position >= self._start
            else (self._head, 0)
        )
        self._position += size
        return content[self._position - size - start : self._position - start]


def _open_captures(batch: pa.RecordBatch) -> Iterator[tuple[dict, CaptureReader]]:
    if "file_bytes" in batch.column_names:
        for source_file, content in zip(
            batch["source_file"].to_pylist(), batch["file_bytes"], strict=True
        ):
            yield {"source_file": source_file}, CaptureReader.of(content.as_py())
    elif "excerpt" in batch.column_names:
        for piece in batch.to_pylist():
            yield piece, CaptureReader(
                _PartialFile(piece["head"], piece["excerpt"], piece["start"]),
                piece["size_bytes"],
            )
    else:
        roots = {
            uri: resolve_filesystem(uri)
            for uri in batch["root_uri"].unique().to_pylist()
        }
        for piece in batch.to_pylist():
            with _open_file_reader(piece, *roots[piece["root_uri"]]) as reader:
                yield piece, reader


@contextmanager
def _open_file_reader(
    piece: dict, files: FileSystem, root: str
) -> Iterator[CaptureReader]:
    with closing(files.open_input_file(f"{root}/{piece['source_file']}")) as raw:
        yield CaptureReader(
            io.BufferedReader(raw, _READ_BUFFER_BYTES), piece["size_bytes"]
        )


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece, reader in _open_captures(batch):
            start = piece["start"] and reader.guess_boundary(piece["start"])
            stop = piece["stop"] and reader.guess_boundary(piece["stop"])
            scan = None if None in (start, stop) else reader.survey(start, stop)
            scan_fields = scan._asdict() if scan else {}
            yield pa.RecordBatch.from_pylist(
                [piece | scan_fields | {"start": start, "stop": stop}],
                _RANGE_SCAN_SCHEMA,
            )


def _propagate_range_state(surveys: pa.Table) -> pa.Table:
    """Propagate one capture's frame count and interface declarations from each valid range to the next."""
    ranges, frames_before, declarations = [], 0, b""
    for piece in _repair_range_boundaries(surveys.sort_by("range_no").to_pylist()):
        ranges.append(
            piece | {"frames_before": frames_before, "declarations": declarations}
        )
        scan = RangeScan(piece["frames"], piece["byte_order"], piece["outline"])
        if (
            scan.frames is None
            or (declarations := CaptureReader.declarations_after(declarations, scan))
            is None
        ):
            break
        frames_before += scan.frames
    ranges[-1]["stop"] = None
    return pa.Table.from_pylist(ranges, _RANGE_SCHEMA)


def _repair_range_boundaries(ranges: list[dict]) -> Iterator[dict]:
    """Extend each misaligned file range over the next 1, 2, 4, ... ranges until it ends at a frame boundary.

    Frames whose payload is itself a capture cause false boundaries. Only that region is then scanned by a single task.
    """
    index = 0
    while index < len(ranges):
        piece, num_merged = ranges[index], 0
        while (
            piece["frames"] is None
            and piece["root_uri"]
            and index + (num_merged := 2 * num_merged or 1) < len(ranges)
        ):
            piece = _try_extend_range(piece, ranges[index + num_merged]["stop"])
        yield piece
        index += 1 + num_merged


def _try_extend_range(piece: dict, stop: int | None) -> dict:
    """Extend the range to ``stop`` if a scan from its start ends exactly there; otherwise return it unchanged."""
    with _open_file_reader(piece, *resolve_filesystem(piece["root_uri"])) as reader:
        scan = stop and reader.survey(piece["start"], stop)
    return piece | scan._asdict() | {"stop": stop} if scan else piece


def _iter_range_rows(piece: dict, reader: CaptureReader) -> Iterator[tuple]:
    source_file = piece["source_file"]
    stop = piece.get("stop")
    error_message = None
    try:
        frames = reader.frames(
            piece.get("start", 0), stop, piece.get("declarations", b"")
        )
        for frame_number, frame in enumerate(frames, piece.get("frames_before", 0) + 1):
            yield source_file, frame_number, *frame, None
    except DamagedCaptureError as error:
        error_message = str(error)
    if stop is None:
        yield source_file, None, None, None, None, None, b"", error_message


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for piece, reader in _open_captures(batch):
            for row in _iter_range_rows(piece, reader):
                rows.append(row)
                buffered_bytes += len(row[-2])
                if len(rows) == _BATCH_ROWS or buffered_bytes > _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
