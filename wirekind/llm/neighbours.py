"""Maximum inner product search using randomly rotated one-bit codes (Gao and Long, "RaBitQ", 2024).

Each vector is centred, randomly rotated and quantized to the signs of its coordinates. Together with two correction
scalars, these bits give an unbiased estimate of its inner product with any query, and an error bound for that
estimate. A search computes exact products only for vectors whose upper bound reaches the k-th best exact product so
far. The number of candidates is not fixed, so more of them are reranked in dense regions.

The index is scanned in place by bounded batches of queries. Each query's score threshold carries over between tiles
and between waves of shards, so progressively fewer vectors are reranked and the index is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirekind.llm import arrays
from wirekind.llm.scanning import iter_query_batches, iter_shard_waves
from wirekind.llm.vectors import (
    split_by_dimension,
    validate_vectors,
    normalize_rows,
    to_matrix,
    sample_matrix,
)
from wirekind.scratch import stage, stage_result
from wirekind.sources.tables import create_small_df

# Lower-dimensional vectors are rotated into this many dimensions, since more bits reduce the estimation error.
MIN_CODE_BITS = 256

# The error bound in standard deviations. A true neighbour exceeds it with a probability of about one percent.
CONFIDENCE = 2.3

# Approximate number of code bits per index tile, with one bit per rotated coordinate. The shard size and the maximum
# query batch size are expressed in tiles.
TILE_BITS = 1 << 21
_SHARD_TILES, _BATCH_TILES = 16, 4

_ENCODED_SCHEMA = "code binary, scale double, error double"
_RESULTS_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_CHUNK_SIZE = 128
_PRODUCT_CHUNK_SIZE = 1 << 20


class Quantizer(NamedTuple):
    """A one-bit quantizer. ``rotation`` has one orthonormal row per dimension and one column per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 0) -> "Quantizer":
        """Fit a quantizer centred on the median of ``sample``, which is robust to outliers."""
        dimension = sample.shape[1]
        num_bits = max(MIN_CODE_BITS, 64 * math.ceil(dimension / 64))
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, dimension))
        )
        return cls(
            np.median(sample, axis=0) if len(sample) else np.zeros(dimension),
            rotation.T.astype(np.float32),
        )

    @property
    def tile_rows(self) -> int:
        return max(1, TILE_BITS // self.rotation.shape[1])

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, bias-correcting scale factor and standard error."""
        unit_vectors, norms = normalize_rows(vectors - self.centre)
        rotated = unit_vectors @ self.rotation
        num_bits = self.rotation.shape[1]
        # Cosine similarity between each unit vector and its code. The minimum is attained on a coordinate axis.
        cosines = np.clip(
            np.abs(rotated).sum(axis=1), 1, math.sqrt(num_bits)
        ) / math.sqrt(num_bits)
        errors = norms * np.sqrt((1 / cosines**2 - 1) / (num_bits - 1))
        return (
            np.packbits(rotated > 0, axis=1),
            norms / (cosines * math.sqrt(num_bits)),
            errors,
        )

    def estimate(
        self, unit_queries: np.ndarray, signs: np.ndarray, scales: np.ndarray
    ) -> np.ndarray:
        """Estimate the inner products between unit queries and centred vectors from the vectors' codes."""
        return unit_queries.astype(np.float32) @ self.rotation @ signs.T * scales


@dataclass(frozen=True)
class OneBitIndex:
    """Maps each dimension to its quantizer, encoded rows (``vec_id``, ``vector``, ``shard``, codes) and shard count."""

    parts: dict[int, tuple[Quantizer, DataFrame, int]]

    @classmethod
    def build(cls, embeddings: DataFrame, seed: int = 0) -> "OneBitIndex":
        """Index all distinct rows that have an id and a valid vector (see ``validate_vectors``).

        Only the centre is estimated from a sample, which has at most ``vectors.MAX_SAMPLE_VALUES`` components.
        """
        vectors_by_dimension = split_by_dimension(validate_vectors(embeddings).dropna())
        return cls(
            {
                dimension: _encode(vectors, dimension, seed)
                for dimension, vectors in vectors_by_dimension.items()
            }
        )

    def search(
        self, queries: DataFrame, k: int, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` of each query (vec_id, embedding).

        ``score`` is the exact inner product in double precision, and ties are broken by the smaller id. A query never
        matches its own id or a vector of another dimension, and invalid queries return no rows. Different vectors
        with the same id are separate candidates; as queries they share one result list. Other columns are ignored,
        and the result is empty if either input is empty.
        """
        if k < 1:
            raise ValueError("k must be positive.")
        valid_queries = stage(
            validate_vectors(queries)
            .dropna()
            .distinct()
            .withColumn("lot", F.monotonically_increasing_id())
        )
        batch_results = (
            stage_result(
                partial(_search_batch, batch, *self.parts[dimension], k, confidence)
            )
            for dimension, dimension_queries in split_by_dimension(
                valid_queries
            ).items()
            if dimension in self.parts
            for batch in iter_query_batches(
                dimension_queries,
                "lot",
                _BATCH_TILES * self.parts[dimension][0].tile_rows,
            )
        )
        results = reduce(
            DataFrame.union,
            batch_results,
            create_small_df(queries.sparkSession, [], _RESULTS_SCHEMA),
        )
        return results.select(
            "query_id", _rank_by_score("query_id"), "vec_id", "score"
        ).where(F.col("rank") <= k)


def unpack_signs(codes: np.ndarray) -> np.ndarray:
    """Unpack codes into rows of -1 and 1, so that one matrix product estimates scores for a whole chunk of queries."""
    return np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1


def _encode(
    vectors: DataFrame, dimension: int, seed: int
) -> tuple[Quantizer, DataFrame, int]:
    quantizer = Quantizer.fit(sample_matrix(vectors, dimension), seed)

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, scales, errors = quantizer.encode(
                to_matrix(batch["vector"], dimension)
            )
            code_column = arrays.pack_segments(
                codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
            )
            column_names = [*batch.schema.names, "code", "scale", "error"]
            yield pa.record_batch(
                [*batch.columns, code_column, scales, errors], column_names
            )

    num_shards = math.ceil(vectors.count() / (_SHARD_TILES * quantizer.tile_rows))
    num_shards = max(num_shards, vectors.sparkSession.sparkContext.defaultParallelism)
    deduplicated = vectors.distinct().repartition(num_shards, "vec_id", "vector")
    encoded = deduplicated.mapInArrow(
        add_codes, f"{vectors.schema.toDDL()}, {_ENCODED_SCHEMA}"
    )
    return (
        quantizer,
        stage(encoded.withColumn("shard", F.spark_partition_id())),
        num_shards,
    )


def _rank_by_score(partition_column: str) -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy(partition_column).orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )


def _search_batch(
    queries: pa.Table,
    quantizer: Quantizer,
    coded: DataFrame,
    shards: int,
    k: int,
    confidence: float,
) -> DataFrame:
    """Return the top ``k`` matches for each query in a batch, among the vectors of the same dimension."""
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = to_matrix(queries["vector"], len(quantizer.centre))
    thresholds = np.full(len(query_ids), -np.inf)
    top_k = None
    for wave in iter_shard_waves(coded, shards):
        if top_k is not None:
            kth_scores = (
                top_k.where(F.col("rank") == k).select("asker", "score").toArrow()
            )
            thresholds[kth_scores["asker"].to_numpy()] = kth_scores["score"].to_numpy()
        query_broadcast = coded.sparkSession.sparkContext.broadcast(
            (query_ids, query_vectors, thresholds)
        )
        candidates = wave.mapInArrow(
            partial(_search_tiles, query_broadcast, quantizer, k, confidence),
            f"asker long, {_RESULTS_SCHEMA}",
        )
        candidates = (
            candidates if top_k is None else candidates.union(top_k.drop("rank"))
        )
        top_k = stage(
            candidates.select("*", _rank_by_score("asker")).where(F.col("rank") <= k)
        )
        query_broadcast.unpersist()
    return top_k.drop("asker", "rank")


def _search_tiles(
    shared: Broadcast,
    quantizer: Quantizer,
    k: int,
    confidence: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    query_ids, queries, thresholds = shared.value
    thresholds = thresholds.copy()
    top_k = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    for tile in (
        tile
        for batch in batches
        for tile in pa.table(batch).to_batches(quantizer.tile_rows)
    ):
        candidates = [
            top_k,
            *_search_tile(
                tile, query_ids, queries, thresholds, quantizer, k, confidence
            ),
        ]
        *top_k, ranks = _top_k_per_query(
            *map(np.concatenate, zip(*candidates, strict=True)), k
        )
        thresholds[top_k[0][ranks == k - 1]] = top_k[2][ranks == k - 1]
    query_idx, ids, scores = top_k
    yield pa.record_batch(
        {
            "asker": query_idx,
            "query_id": query_ids[query_idx],
            "vec_id": ids,
            "score": scores,
        }
    )


def _search_tile(
    tile: pa.RecordBatch,
    query_ids: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    quantizer: Quantizer,
    k: int,
    confidence: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the query indices, vector ids and exact scores of the tile's top matches that meet the ``thresholds``."""
    ids = tile["vec_id"].to_numpy()
    vectors = to_matrix(tile["vector"], queries.shape[1])
    signs = unpack_signs(
        arrays.unpack_segments(tile["code"], np.uint8)[0].reshape(len(ids), -1)
    )
    scales = tile["scale"].to_numpy()
    error_bounds = confidence * tile["error"].to_numpy()
    shortlist_size = min(2 * k, len(ids))

    for start in range(0, len(queries), _QUERY_CHUNK_SIZE):
        chunk = slice(start, start + _QUERY_CHUNK_SIZE)
        (unit_queries, norms), not_self = (
            normalize_rows(queries[chunk]),
            query_ids[chunk, None] != ids,
        )
        upper_bounds = np.where(
            not_self,
            quantizer.estimate(unit_queries, signs, scales) + error_bounds,
            -np.inf,
        )
        # Bounds apply to unit queries and centred vectors. Thresholds include a rounding tolerance so that ties pass.
        centre_scores = unit_queries @ quantizer.centre
        unit_thresholds = thresholds[chunk] / norms
        rerank_mask = (
            upper_bounds
            >= (
                unit_thresholds
                - centre_scores
                - 1e-12 * (np.abs(unit_thresholds) + np.abs(centre_scores))
            )[:, None]
        )
        for query_idx in np.flatnonzero(unit_thresholds == -np.inf):
            # No threshold yet: derive one from the exact scores of the vectors with the highest upper bounds.
            shortlist = np.argpartition(upper_bounds[query_idx], -shortlist_size)[
                -shortlist_size:
            ]
            exact_scores = np.where(
                not_self[query_idx, shortlist],
                (vectors[shortlist] - quantizer.centre) @ unit_queries[query_idx],
                -np.inf,
            )
            rerank_mask[query_idx] = (
                upper_bounds[query_idx]
                >= np.sort(exact_scores)[-min(k, shortlist_size)]
            )
            rerank_mask[query_idx, shortlist] = True

        query_idx, candidate_idx = np.nonzero(rerank_mask & not_self)
        query_idx, scores = start + query_idx, _paired_inner_products(
            queries[chunk], query_idx, vectors, candidate_idx
        )
        meets_threshold = scores >= thresholds[query_idx]
        yield _top_k_per_query(
            query_idx[meets_threshold],
            ids[candidate_idx[meets_threshold]],
            scores[meets_threshold],
            k,
        )[:3]


def _top_k_per_query(
    asker: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` rows for each query index in ``asker``, with their zero-based ranks."""
    order = np.lexsort((ids, -scores, asker))
    ranks = arrays.segment_positions(arrays.run_offsets(asker[order]))
    top_rows = order[ranks < k]
    return asker[top_rows], ids[top_rows], scores[top_rows], ranks[ranks < k]


def _paired_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner products of paired rows. The summation order is fixed, so equal vectors tie exactly."""
    products = np.empty(len(left_rows))
    chunk_size = max(1, _PRODUCT_CHUNK_SIZE // left.shape[1])
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = (left[left_rows[chunk]] * right[right_rows[chunk]]).sum(
            axis=1
        )
    return products
