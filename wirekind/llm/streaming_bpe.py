"""Streaming byte pair encoding (BPE) and decoding, implemented as transducers.

The encoder reads a stream of texts in blocks with arbitrary boundaries and emits each token as soon as the merge
list's sufficient lookahead guarantees that it is final. It buffers a few hundred bytes between blocks, regardless of
text or pre-token length. The decoder is a state machine that buffers at most the first three bytes of an incomplete
UTF-8 character. Both run within a partition, so neither requires a shuffle.
"""

import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirekind.llm import arrays
from wirekind.llm.documents import id_and_text_columns
from wirekind.llm.merge_list import MergeList
from wirekind.llm.pre_tokens import BYTES_AHEAD, BYTES_BEHIND, PreTokenizer
from wirekind.operators.execution import repartition_if_small

# Number of bytes or token ids fed to a transducer per call. Does not affect the result.
BLOCK_SIZE = 1 << 20

# Encoder cache limits: maximum number of entries and maximum pre-token length in bytes.
_MEMO_ENTRIES, _MEMO_LENGTH = 300_000, 16

_REPLACEMENT_CHAR_BYTES = "\ufffd".encode()

# UTF-8 lead bytes that restrict the range of the next continuation byte (Unicode, table 3-7).
_UTF8_SECOND_BYTE_RANGES = {
    b"\xe0": (0xA0, 0xBF),
    b"\xed": (0x80, 0x9F),
    b"\xf0": (0x90, 0xBF),
    b"\xf4": (0x80, 0x8F),
}


class StreamEncoder:
    """Encode a stream of UTF-8 texts to token ids. Encoders with the same merge list may share a ``cache``."""

    def __init__(self, merges: MergeList, cache: dict[bytes, bytes] | None = None):
        self._merges = merges
        self._memo = {} if cache is None else cache
        self._pre_tokenizer = PreTokenizer()
        longest_first = sorted(merges.added, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._margin = BYTES_AHEAD + max(map(len, merges.added), default=0)
        # Buffered tail of the input. The first ``_done`` bytes are already emitted and only serve as context.
        self.held, self._done = b"", 0

    def feed(
        self, block: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume bytes with text end offsets ``ends``. Return the newly finalized ids and their text end offsets."""
        buffer = self.held + block.tobytes()
        start = self._done
        ends = ends + len(self.held)
        text_spans = pairwise([start, *ends.tolist(), len(buffer)])
        added_bounds = [
            bound
            for span in text_spans
            for match in self._added.finditer(buffer, *span)
            for bound in match.span()
        ]
        hard_breaks = np.append(ends, np.array(added_bounds, np.int64))
        stable_end = max(len(buffer) - self._margin, ends.max(initial=start))
        starts = self._pre_tokenizer.starts(buffer, hard_breaks)
        if added_bounds:
            starts = starts[
                (np.searchsorted(added_bounds, starts, "right") % 2 == 0)
                | np.isin(starts, added_bounds)
            ]
        splits = np.append(start, starts[(starts > start) & (starts <= stable_end)])

        pre_tokens = pc.dictionary_encode(
            arrays.pack_segments(np.frombuffer(buffer, np.uint8), splits)
        )
        get_cached = self._memo.get
        encodings = [
            get_cached(piece) or self._encode(piece)
            for piece in pre_tokens.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, offsets = arrays.unpack_segments(
            pa.array(encodings, pa.binary()).take(pre_tokens.indices), np.int32
        )
        stable_ids, stable_length = self._merges.stable_ids(
            buffer[splits[-1] : stable_end]
        )

        consumed = int(splits[-1]) + stable_length
        tail_start = max(
            consumed - BYTES_BEHIND, hard_breaks[hard_breaks <= consumed].max(initial=0)
        )
        while tail_start < len(buffer) and buffer[tail_start] & 0xC0 == 0x80:
            tail_start -= 1
        self.held, self._done = buffer[tail_start:], consumed - tail_start
        return (
            np.append(ids, np.array(stable_ids, np.int32)),
            offsets[np.searchsorted(splits, ends)],
        )

    def _encode(self, pre_token: bytes) -> bytes:
        ids = array("i", self._merges.encode(pre_token)).tobytes()
        # Frequent pre-tokens appear early, so a full cache stops growing instead of evicting entries.
        if len(pre_token) <= _MEMO_LENGTH and len(self._memo) < _MEMO_ENTRIES:
            self._memo[pre_token] = ids
        return ids


class StreamDecoder:
    """Decode a stream of token ids to valid UTF-8. The only state is ``pending``, an incomplete character's bytes.

    Tokens made of complete characters start and end in the empty state, so they are copied in bulk. Only the
    remaining tokens are processed byte by byte.
    """

    def __init__(self, merges: MergeList):
        self._tokens = [*merges.tokens, b""]
        self._table = pa.array(self._tokens, pa.binary())
        self._is_whole = np.array(
            [
                b"" != token == token.decode(errors="ignore").encode()
                for token in self._tokens
            ]
        )
        self.pending = b""

    def feed(
        self, block: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume ids with text end offsets ``ends``. Return the decoded bytes and their text end offsets."""
        empty_id = len(self._tokens) - 1
        # Prepend an empty token to hold the replacement character if this block does not complete a pending one.
        ids = np.append(
            empty_id, np.where((block >= 0) & (block < empty_id), block, empty_id)
        )
        is_complete = self._is_whole[ids]
        must_flush = np.append(is_complete[1:], False)
        must_flush[ends] = True
        partial_positions = np.flatnonzero(~is_complete)
        decoded_partials = [
            self._read(self._tokens[ids[pos]], must_flush[pos])
            for pos in partial_positions.tolist()
        ]
        ids[partial_positions] = len(self._tokens) + np.arange(len(partial_positions))
        segments = pa.concat_arrays(
            [self._table, pa.array(decoded_partials, pa.binary())]
        ).take(ids)
        content, offsets = arrays.unpack_segments(segments, np.uint8)
        return content, offsets[ends + 1]

    def _read(self, token: bytes, flush: bool) -> bytes:
        text = b"".join(map(self._step, token))
        if flush and self.pending:
            text, self.pending = text + _REPLACEMENT_CHAR_BYTES, b""
        return text

    def _step(self, byte: int) -> bytes:
        sequence, self.pending = self.pending, b""
        low, high = _UTF8_SECOND_BYTE_RANGES.get(sequence, (0x80, 0xBF))
        if sequence and not low <= byte <= high:
            return _REPLACEMENT_CHAR_BYTES + self._step(byte)
        if not sequence and byte >= 0x80 and not 0xC2 <= byte <= 0xF4:
            return _REPLACEMENT_CHAR_BYTES
        sequence += bytes([byte])
        if len(sequence) == 1 + sum(sequence[0] >= lead for lead in (0xC2, 0xE0, 0xF0)):
            return sequence
        self.pending = sequence
        return b""


def transduce(
    transducer: StreamEncoder | StreamDecoder,
    values: np.ndarray,
    offsets: np.ndarray,
    block_size: int = BLOCK_SIZE,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a transducer over the texts in ``values`` delimited by ``offsets``. Return the output and its offsets."""
    outputs = []
    ends = [np.zeros(1, np.int64)]
    output_length = 0
    for start in range(0, len(values) + 1, block_size):
        block_ends = offsets[1:][
            slice(*np.searchsorted(offsets[1:], [start, start + block_size]))
        ]
        output, output_ends = transducer.feed(
            values[start : start + block_size], block_ends - start
        )
        outputs.append(output)
        ends.append(output_ends + output_length)
        output_length += len(output)
    return np.concatenate(outputs), np.concatenate(ends)


def encode(
    docs: DataFrame, merges: MergeList, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, matching ``tokenizers`` with ``add_special_tokens=False``.

    Added tokens in the text map to their ids. Null or empty texts produce no ids, and long texts are not truncated.
    Null document ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    # A broadcast value lives as long as the Python worker, so all tasks on that worker share the cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((merges, {}))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = StreamEncoder(*broadcast_state.value)
        for chunk in arrays.chunks(batches, "text"):
            ids, offsets = transduce(
                encoder, *arrays.unpack_segments(chunk["text"], np.uint8), block_size
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "token_ids": pa.ListArray.from_arrays(offsets, ids),
                }
            )

    texts_df = repartition_if_small(docs.select(*id_and_text_columns()), docs, "doc_id")
    return texts_df.mapInArrow(encode_batches, "doc_id long, token_ids array<int>")


def decode(
    encoded_df: DataFrame, merges: MergeList, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Replace ``token_ids`` with the ``decoded`` text, including special tokens.

    Invalid UTF-8 becomes U+FFFD. Null and unknown ids are skipped, and a null or empty list decodes to an empty
    string. An existing ``decoded`` column is overwritten, other columns are kept, and empty input gives empty output.
    """
    broadcast_merges = encoded_df.sparkSession.sparkContext.broadcast(merges)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = StreamDecoder(broadcast_merges.value)
        for batch in batches:
            lengths = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            for start, stop in pairwise(
                arrays.run_offsets(np.cumsum(lengths) // BLOCK_SIZE).tolist()
            ):
                chunk = batch[start:stop]
                ids = chunk["token_ids"].flatten().fill_null(-1).to_numpy()
                texts = arrays.pack_segments(
                    *transduce(
                        decoder,
                        ids,
                        arrays.lengths_to_offsets(lengths[start:stop]),
                        block_size,
                    )
                )
                yield chunk.append_column(
                    "decoded", texts.view(pa.string())
                ).drop_columns("token_ids")

    input_df = encoded_df.drop("decoded").withColumn("token_ids", F.col("token_ids"))
    return input_df.mapInArrow(
        decode_batches,
        input_df.selectExpr("*", "string(NULL) AS decoded").drop("token_ids").schema,
    )
