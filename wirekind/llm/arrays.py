"""Arrow and NumPy helpers for vectorized text processing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time, which bounds its memory usage.
CHUNK_BYTES = 4 << 20

# Maximum size of each worker's word encoding cache.
CACHE_BYTES = 48 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. ``texts`` must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(word_lists.flatten())
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def encode_words(
    words: TokenizedTexts,
    encode: Callable[[pa.Array], pa.Array],
    cache: list[pa.RecordBatch],
) -> pa.Array:
    """Return the concatenated binary word encodings of each text. ``encode`` receives only the cache misses.

    Each call appends one segment to ``cache``, which is never copied. Frequent words tend to be cached early, so the
    newest segments are evicted first.
    """
    hit_indices, encodings = [], []
    if cache:
        vocab_indices = pc.index_in(
            pa.chunked_array([segment["word"] for segment in cache]), words.vocabulary
        )
        hits = (
            pa.Table.from_batches(cache)
            .select(["encoding"])
            .append_column("place", vocab_indices)
            .drop_null()
        )
        hit_indices = [hits["place"].to_numpy()]
        encodings = hits["encoding"].chunks
    miss_indices = np.delete(np.arange(len(words.vocabulary)), hit_indices)
    new_words = words.vocabulary.take(miss_indices)
    new_segment = pa.record_batch({"word": new_words, "encoding": encode(new_words)})
    while (
        cache and sum(segment.nbytes for segment in [*cache, new_segment]) > CACHE_BYTES
    ):
        cache.pop()
    cache.append(new_segment)

    code_to_row = np.argsort(np.concatenate([*hit_indices, miss_indices])).astype(
        np.int32
    )
    data, offsets = unpack_segments(
        pa.concat_arrays([*encodings, new_segment["encoding"]]).take(
            code_to_row[words.codes]
        ),
        np.uint8,
    )
    pa.default_memory_pool().release_unused()
    return pack_segments(data, offsets[words.offsets])


def slice_by_bytes(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``max_bytes`` each over a string or binary array. Individual values are never split."""
    starts = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    return [
        slice(start, stop)
        for start, stop in pairwise(run_offsets(starts // max_bytes).tolist())
    ]


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``max_bytes`` of data in ``column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the prefix sums modulo 2**64, with a leading zero."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=sums[1:])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit tabulation hash of each string."""
    data, offsets = unpack_segments(strings, np.uint8)
    return mix64(
        np.diff(prefix_sums(mix64(segment_positions(offsets) << 8 | data))[offsets])
    )


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, which Spark transfers much faster than its elements."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_segments(
    cells: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the segment offsets. This is the inverse of ``pack_segments``."""
    cells = cells.cast(pa.large_binary())
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    if not len(cells):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = cells.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(cells) + 1, cells.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_varints(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack segments of mostly small integers as varints: 7 bits per byte, high bit set on each value's last byte."""
    byte_lengths = 1 + np.searchsorted(1 << np.arange(7, 63, 7), counts, "right")
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = (
        np.repeat(counts, byte_lengths) >> 7 * segment_positions(byte_offsets) & 127
    ).astype(np.uint8)
    data[byte_offsets[1:] - 1] |= 128
    return pack_segments(data, byte_offsets[offsets])


def unpack_varints(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data, _ = unpack_segments(cells, np.uint8)
    byte_offsets = np.append(0, np.flatnonzero(data >= 128) + 1)
    return np.add.reduceat(
        (data & 127).astype(np.int64) << 7 * segment_positions(byte_offsets),
        byte_offsets[:-1],
    )
