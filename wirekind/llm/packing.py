"""Pack documents into training sequences along a space-filling curve.

Each document's tokens are feature-hashed into a vector, which is projected to a few dimensions and mapped to a
Hilbert curve key. Documents are range-sorted by that key, concatenated, and split at every multiple of the
sequence length. Similar documents therefore share sequences, and only the last sequence needs padding.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wirekind.llm import arrays
from wirekind.llm.documents import id_and_text_columns
from wirekind.llm.hilbert import hilbert_keys
from wirekind.llm.staging import stage_bulk
from wirekind.llm.tokenizing import BulkTokenizer
from wirekind.operators.execution import repartition_if_small
from wirekind.operators.ordering import with_range_partitioned_total

SEQUENCE_LENGTH = 2048

HASHED_DIMENSIONS = 256
CURVE_DIMENSIONS = 6
CURVE_BITS = 10

_TOKENIZED_SCHEMA = "doc_id long, doc_tokens long, curve_key long, ids binary"
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


def pack_into_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and split them into chunks assigned to sequences.

    A chunk has ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, ``sequence_id``,
    its ``offset`` in that sequence, and ``token_ids`` as little-endian unsigned 32-bit integers. A null or empty text
    yields only ``end_id``. Rows with null or duplicate ids are packed too. Ties on the curve key are broken by id, so
    the result does not depend on input partitioning. ``tokenizer_path`` points to a file in the ``tokenizers``
    format; no special tokens are added. Other columns are ignored, and empty input produces no chunks.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive.")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    # A broadcast value lives as long as the Python worker, so a tokenizer cached in it is reused across tasks.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast((tokenizer_json, []))

    texts = repartition_if_small(docs.select(*id_and_text_columns()), docs, "doc_id")
    tokenized = texts.mapInArrow(
        partial(
            _tokenize_batches,
            shared=tokenizer_broadcast,
            end_id=end_id,
            id_type=id_type,
        ),
        _TOKENIZED_SCHEMA,
    )
    tokenized = stage_bulk(
        tokenized.selectExpr(
            "*", "xxhash64(ids) AS digest", "monotonically_increasing_id() AS row"
        )
    )
    positions = with_range_partitioned_total(
        tokenized.drop("ids"),
        [],
        ["curve_key", "doc_id", "digest"],
        "doc_tokens",
        "position",
    )
    positioned_docs = tokenized.select("row", "doc_id", "ids").join(
        positions.select("row", "position").hint("shuffle_hash"), "row"
    )
    return positioned_docs.mapInArrow(
        partial(_split_into_chunks, sequence_length=sequence_length, id_type=id_type),
        _CHUNK_SCHEMA,
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence: padded ``token_ids``, ``n_tokens`` before padding, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids,
                4 * sequence_length,
                F.lit(pad_id.to_bytes(4, "little")),
            ).alias("token_ids"),
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def compute_curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert curve key from the concatenated token ids and the document offsets."""
    num_docs = len(offsets) - 1
    buckets = (arrays.mix64(np.arange(int(ids.max()) + 1)) % HASHED_DIMENSIONS).astype(
        np.int32
    )
    flat_idx = arrays.segment_ids(offsets) * HASHED_DIMENSIONS + buckets[ids]
    vectors = np.bincount(flat_idx, minlength=num_docs * HASHED_DIMENSIONS).reshape(
        num_docs, -1
    )
    # Subtract the mean, which only reflects document length. Integer arithmetic gives identical texts identical keys.
    vectors = (vectors * HASHED_DIMENSIONS - np.diff(offsets)[:, None]).astype(
        np.float64
    )
    signs = (
        arrays.mix64(np.arange(HASHED_DIMENSIONS * CURVE_DIMENSIONS) << 32) & 2
    ) - 1.0
    points = (
        vectors
        @ signs.reshape(HASHED_DIMENSIONS, -1)
        / np.maximum(np.linalg.norm(vectors, axis=1), 1)[:, None]
    )
    # The coordinates are roughly standard normal, and this approximates their CDF.
    cdf_values = (1 + np.tanh(0.85 * points)) / 2
    return hilbert_keys(
        np.minimum(cdf_values * 2**CURVE_BITS, 2**CURVE_BITS - 1), CURVE_BITS
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, end_id: int, id_type: str
) -> Iterator[pa.RecordBatch]:
    tokenizer_json, tokenizer_cache = shared.value
    if not tokenizer_cache:
        tokenizer_cache.append(BulkTokenizer(tokenizer_json, id_type))
    for batch in arrays.chunks(batches, "text", 2 * arrays.CHUNK_BYTES):
        ids, offsets = tokenizer_cache[0].encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "doc_tokens": np.diff(offsets),
                "curve_key": compute_curve_keys(ids, offsets),
                "ids": arrays.pack_segments(ids, offsets),
            }
        )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], sequence_length: int, id_type: str
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunks(batches, "ids"):
        ids, offsets = arrays.unpack_segments(batch["ids"], id_type)
        doc_starts = batch["position"].to_numpy()
        doc_lengths = np.diff(offsets)
        chunk_offsets = arrays.lengths_to_offsets(
            (doc_starts + doc_lengths - 1) // sequence_length
            - doc_starts // sequence_length
            + 1
        )
        doc_idx = arrays.segment_ids(chunk_offsets)
        doc_starts = doc_starts[doc_idx]
        doc_lengths = doc_lengths[doc_idx]
        sequence_ids = doc_starts // sequence_length + arrays.segment_positions(
            chunk_offsets
        )
        chunk_starts = np.maximum(doc_starts, sequence_ids * sequence_length)
        chunk_lengths = (
            np.minimum(doc_starts + doc_lengths, (sequence_ids + 1) * sequence_length)
            - chunk_starts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": chunk_starts - doc_starts,
                "length": chunk_lengths,
                "doc_tokens": doc_lengths,
                "sequence_id": sequence_ids,
                "offset": chunk_starts % sequence_length,
                "token_ids": arrays.pack_segments(
                    ids.astype("<u4"), arrays.lengths_to_offsets(chunk_lengths)
                ),
            }
        )
