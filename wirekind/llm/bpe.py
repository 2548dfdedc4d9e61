"""Byte-level byte pair encoding (BPE) and decoding, using a hierarchical-bitmap priority queue.

The tokens of a pre-token form a linked list. Each mergeable pair of adjacent tokens is queued in the bucket for
its rank, and find-first-set on a two-level bitmap selects the lowest non-empty bucket. Entries invalidated by a
merge are deleted lazily: they stay in the queue and are skipped when popped. A merge therefore never scans the
pre-token, so a million-byte pre-token costs about as much per byte as a short word.

Token ids are packed into one binary value as little-endian unsigned 32-bit integers, the layout used for training.
"""

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from wirekind.llm.arrays import (
    TokenizedTexts,
    chunks,
    encode_words,
    unpack_segments,
    pack_segments,
)
from wirekind.llm.documents import id_and_text_columns
from wirekind.operators.execution import repartition_if_small

# GPT-2 pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = "<u4"

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)


class RankQueue:
    """Priority queue of positions keyed by rank. ``pop`` returns the lowest rank and its leftmost position.

    Bit ``r % 256`` of ``_leaves[r // 256]`` is set when rank ``r`` has entries. Bit ``i`` of ``occupied`` is set
    when ``_leaves[i]`` is nonzero.
    """

    def __init__(self, ranks: int):
        self.occupied = 0
        self._leaves = [0] * (ranks // 256 + 1)
        self._buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
        else:
            self._buckets[rank] = [position]
            self._leaves[rank >> 8] |= 1 << (rank & 255)
            self.occupied |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, int]:
        top_bit = self.occupied & -self.occupied
        leaf_index = top_bit.bit_length() - 1
        leaf = self._leaves[leaf_index]
        leaf_bit = leaf & -leaf
        rank = leaf_index << 8 | leaf_bit.bit_length() - 1
        bucket = self._buckets[rank]
        if len(bucket) == 1:
            del self._buckets[rank]
            self._leaves[leaf_index] = leaf ^ leaf_bit
            if leaf == leaf_bit:
                self.occupied ^= top_bit
        return rank, heappop(bucket)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` vocabulary file, which has one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some single bytes have no rank."
        )
    return ranks


def byte_pair_encode(
    piece: bytes, ranks: dict[bytes, int], queue: RankQueue
) -> list[int]:
    """Encode one pre-token as token ids. ``queue`` must be empty on entry and is left empty on return."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    get_rank = ranks.get
    push = queue.push
    pop = queue.pop
    # Tokens are indexed by start offset. ``pair_ranks`` holds the rank of merging each token with the next one.
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    pair_ranks = [get_rank(piece[start : start + 2]) for start in range(size - 1)] + [
        None
    ]
    for start, rank in enumerate(pair_ranks):
        if rank is not None:
            push(rank, start)

    while queue.occupied:
        rank, start = pop()
        if pair_ranks[start] != rank:
            continue
        right_start = next_start[start]
        end = next_start[start] = next_start[right_start]
        prev_start[end], pair_ranks[right_start] = start, None
        rank = pair_ranks[start] = (
            get_rank(piece[start : next_start[end]]) if end < size else None
        )
        if rank is not None:
            push(rank, start)
        if start:
            left_start = prev_start[start]
            rank = pair_ranks[left_start] = get_rank(piece[left_start:end])
            if rank is not None:
                push(rank, left_start)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def encode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each input row and return its ``doc_id`` and ``token_ids``.

    Null or empty text produces no tokens, and special tokens are not recognised. Rows with null ids and duplicate
    rows are preserved. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    # A broadcast value lives as long as the Python worker, so its cache is reused across that worker's tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((ranks, []))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_ranks, cache = broadcast_state.value
        split = regex.compile(pattern).findall
        queue = RankQueue(max(worker_ranks.values()))
        encode_spans = partial(
            _encode_spans, split=split, ranks=worker_ranks, queue=queue
        )
        for chunk in chunks(batches, "text"):
            if pattern == SPLIT_PATTERN:
                ids = encode_words(
                    _split_independent_spans(chunk["text"]), encode_spans, cache
                )
            else:
                ids = encode_spans(chunk["text"])
            yield pa.record_batch({"doc_id": chunk["doc_id"], "token_ids": ids})

    texts = repartition_if_small(docs.select(*id_and_text_columns()), docs, "doc_id")
    return texts.mapInArrow(encode_batches, "doc_id long, token_ids binary")


def decode(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    Null ``token_ids`` decode to empty bytes, and an unknown id raises an error. An existing ``decoded`` column is
    replaced and all other columns are preserved. Empty input returns an empty DataFrame.
    """
    token_by_rank = {rank: token for token, rank in ranks.items()}
    vocabulary = pa.array(
        [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)] + [None],
        pa.binary(),
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "token_ids"):
            ids, offsets = unpack_segments(chunk["token_ids"].fill_null(b""), ID_TYPE)
            tokens = vocabulary.take(np.minimum(ids, len(vocabulary) - 1))
            if tokens.null_count:
                raise ValueError("Some token ids are not in the vocabulary.")
            content, token_offsets = unpack_segments(tokens, np.uint8)
            yield chunk.append_column(
                "decoded", pack_segments(content, token_offsets[offsets])
            )

    df = encoded_df.drop("decoded")
    return df.mapInArrow(
        decode_batches, df.selectExpr("*", "CAST(NULL AS binary) AS decoded").schema
    )


def _split_independent_spans(texts: pa.Array) -> TokenizedTexts:
    """Split texts at guaranteed ``SPLIT_PATTERN`` boundaries so the regex only has to run on distinct spans.

    Boundaries fall before a space that follows non-whitespace, and between a lowercase letter and a period or comma.
    """
    content, offsets = unpack_segments(texts, np.uint8)
    second_prev = content[:-2]
    prev = content[1:-1]
    current = content[2:]
    after_non_space = (prev > ord(" ")) & ~np.isin(second_prev, _UNICODE_SPACE_BYTES)
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[2:-1] = (current == ord(" ")) & after_non_space | (
        (current == ord(".")) | (current == ord(","))
    ) & after_letter
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    dict_encoded = pc.dictionary_encode(
        pack_segments(content, boundaries).view(pa.string())
    )
    return TokenizedTexts(
        dict_encoded.dictionary,
        dict_encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _encode_spans(
    spans: pa.Array, split: Callable, ranks: dict[bytes, int], queue: RankQueue
) -> pa.Array:
    ids, offsets = array("I"), [0]
    for span in spans.to_numpy(zero_copy_only=False):
        for piece in split(span):
            ids.extend(byte_pair_encode(piece.encode(), ranks, queue))
        offsets.append(len(ids))
    return pack_segments(np.asarray(ids, ID_TYPE), offsets)
