"""Near-duplicate document detection using SimHash fingerprints and pivot distance tables.

Each fingerprint gets a table row with its Hamming distances to fixed pivots. By the triangle inequality, the largest
difference between two rows is a lower bound on the distance between their fingerprints, so pairs whose bound exceeds
the threshold are pruned. The remaining candidates are verified with the exact Hamming distance.

The tables are built per bucket. If the bits are split into ``m`` bands, two fingerprints within distance ``d`` agree
on at least ``m - d`` of them. Each combination of that many bands defines a bucket key, so every near-duplicate pair
shares at least one bucket. Oversized buckets are split recursively on their remaining bits. No pair is missed, and
no task holds more than a few thousand fingerprints from one bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirekind.llm.arrays import mix64, run_offsets
from wirekind.llm.components import (
    EDGES_SCHEMA,
    merge_labels,
    star_edges,
    with_connected_components,
)
from wirekind.llm.documents import id_and_text_columns, unique_column_name
from wirekind.operators.execution import repartition_if_small
from wirekind.operators.joins import salted_join
from wirekind.scratch import stage, stage_result

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
NUM_PIVOTS = 32
MAX_BUCKET_SIZE = 2048

_UINT64_MASK = 2**64 - 1
_SHINGLE_BATCH_SIZE = 1 << 16
_BUCKET_SCHEMA = "node long, fixed long"


def fingerprint(text: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer.

    Text is split on ASCII whitespace and A-Z are lowercased. A bit is set if it is set in the XXH64 hash of more than
    half of the shingles. Text with fewer than ``shingle_size`` words forms one shingle; text with no words returns zero.
    """
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows are preserved.
    Rows with a null id still connect other rows; a component with only null ids gets a null ``component_id``.
    Long texts are hashed in full, other columns are ignored, and empty input produces an empty DataFrame.
    """
    columns = ["doc_id", F.col("node").alias("fingerprint"), "component_id"]
    return stage_result(
        lambda: _assign_components(docs, shingle_size, max_distance).select(*columns)
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns."""

    def select_representative_keys() -> DataFrame:
        min_id_rows = _assign_components(docs, shingle_size, max_distance).where(
            "doc_id <=> component_id"
        )
        return (
            min_id_rows.groupBy("root")
            .agg(F.min("row_key").alias(key_col))
            .select(key_col)
        )

    key_col = unique_column_name(docs, "row_key")
    row_num_col = unique_column_name(docs, "copy")
    keyed = docs.withColumn(key_col, _row_key()).withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        keyed.where(F.col(row_num_col) == 1)
        .join(stage_result(select_representative_keys), key_col, "left_semi")
        .drop(key_col, row_num_col)
    )


def build_fingerprint_edges(
    nodes: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Build edges between the distinct fingerprints in ``node``.

    The edges produce the same connected components as linking every pair within ``max_distance``.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            "max_distance must not be negative, and a bucket must hold 2 ** max_distance fingerprints."
        )
    num_bands = max_distance + _num_key_bands(nodes.count(), max_distance)
    pending = nodes.select("node", F.lit(0).cast("long").alias("fixed"))
    finalized = None
    while pending is not None:
        rows = pending.mapInArrow(
            partial(_split_buckets, parts=num_bands, max_distance=max_distance),
            _BUCKET_SCHEMA,
        )
        # Deduplicate, since different oversized buckets can split into the same sub-bucket.
        rows = stage(rows if finalized is None else rows.distinct()).selectExpr(
            "*", "node & fixed AS bucket"
        )
        oversized_buckets = stage(
            rows.groupBy("fixed", "bucket")
            .count()
            .where(F.col("count") > max_bucket_size)
        )
        pending, num_bands = None, max_distance + 1
        if not oversized_buckets.isEmpty():
            rows_with_counts = salted_join(
                rows, oversized_buckets, ["fixed", "bucket"], "left"
            )
            pending = rows_with_counts.where("count IS NOT NULL").select(
                "node", "fixed"
            )
            rows = rows_with_counts.where("count IS NULL").drop("count")
        finalized = rows if finalized is None else finalized.unionByName(rows)
    buckets = finalized.repartition("fixed", "bucket").sortWithinPartitions(
        "fixed", "bucket"
    )
    return buckets.mapInArrow(
        partial(_build_bucket_edges, max_distance=max_distance), EDGES_SCHEMA
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each unsigned fingerprint to each pivot."""
    return np.bitwise_count(
        fingerprints[:, None] ^ mix64(np.arange(NUM_PIVOTS))
    ).astype(np.int8)


def _row_key() -> Column:
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")
    )


def _assign_components(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_size)
                for text in batch["text"].cast(pa.large_binary())
            ]
            yield batch.select(["doc_id", "row_key"]).append_column(
                "node", pa.array(fingerprints, pa.int64())
            )

    texts = repartition_if_small(
        docs.select(*id_and_text_columns(), _row_key().alias("row_key")), docs, "doc_id"
    )
    rows = stage(
        texts.mapInArrow(compute_fingerprints, "doc_id long, row_key string, node long")
    )
    nodes = stage(rows.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    return salted_join(
        rows,
        with_connected_components(nodes, build_fingerprint_edges(nodes, max_distance)),
        ["node"],
    )


def _num_key_bands(num_fingerprints: int, max_distance: int) -> int:
    """Return the number of bands per bucket key that limits buckets to about 64 unrelated fingerprints."""
    key_bands = 2
    while num_fingerprints >> (64 * key_bands // (key_bands + max_distance)) > 64:
        key_bands += 1
    return key_bands


def _split_buckets(
    batches: Iterator[pa.RecordBatch], parts: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Split each row's free bits into ``parts`` bands and emit one row per mask that fixes all but ``max_distance``."""
    for batch in batches:
        masks, mask_idx = np.unique(
            batch["fixed"].to_numpy().view(np.uint64), return_inverse=True
        )
        child_masks = []
        for mask in masks.tolist():
            free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
            band_masks = [sum(free_bits[band::parts]) for band in range(parts)]
            child_masks.append(
                [
                    _UINT64_MASK - sum(excluded)
                    for excluded in combinations(band_masks, max_distance)
                ]
            )
        fixed = np.array(child_masks, np.uint64).view(np.int64)[mask_idx]
        yield pa.record_batch(
            {
                "node": np.repeat(batch["node"].to_numpy(), fixed.shape[1]),
                "fixed": fixed.ravel(),
            }
        )


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Build edges within each bucket of sorted rows, buffering a batch's last bucket as it may continue in the next."""
    rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [rows, [batch[name].to_numpy() for name in ("node", "fixed", "bucket")]]
        )
        bucket_ids = np.cumsum(np.diff(rows[1:], prepend=0).any(axis=0))
        last_bucket_start = run_offsets(bucket_ids)[-2]
        yield _build_edge_batch(
            rows[0, :last_bucket_start], bucket_ids[:last_bucket_start], max_distance
        )
        rows = rows[:, last_bucket_start:]
    yield _build_edge_batch(rows[0], np.zeros(rows.shape[1], np.int64), max_distance)


def _build_edge_batch(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    unsigned = nodes.view(np.uint64)
    pivot_distances = compute_pivot_distances(unsigned)
    labels = np.arange(len(nodes))

    # Sort by bucket and distance to the first pivot, so each row can only match a short window of following rows.
    sort_keys = bucket_ids * 256 + pivot_distances[node_idx, 0]
    order = np.argsort(sort_keys)
    node_idx = node_idx[order]
    sort_keys = sort_keys[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
    rows, offset = np.arange(len(node_idx)), 1
    while len(rows := rows[rows + offset < window_ends[rows]]):
        left = node_idx[rows]
        right = node_idx[rows + offset]
        is_candidate = (
            np.abs(pivot_distances[left] - pivot_distances[right]).max(axis=1)
            <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance
        merge_labels(labels, left[is_match], right[is_match])
        offset += 1
    return star_edges(nodes, labels)
