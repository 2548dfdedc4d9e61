"""Hard negative mining for contrastive training: find rows of other labels that score nearly as high as a positive.

Rows are hash-partitioned by id into shards of bounded size, regardless of label skew or duplicate vectors, and each
shard is stored once as a packed R-tree. Anchors are broadcast in bounded batches, so the indexed vectors are never
reshuffled. Shards are searched in waves of increasing size, each using the k-th best scores so far as lower bounds.
This prunes bounding boxes across shards and leaves only a few candidates per query to shuffle. The result is exact.
"""

import math
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirekind.llm.integer_vectors import filter_finite_vectors, to_integer_matrix
from wirekind.llm.rtree import (
    LEAF_ROWS,
    NO_CEILING,
    NO_FLOOR,
    Hits,
    RTree,
    SearchRequests,
    sort_tile_recursive_order,
)
from wirekind.llm.scanning import iter_query_batches, iter_shard_waves
from wirekind.llm.staging import stage_bulk
from wirekind.scratch import stage, stage_result
from wirekind.sources.tables import create_small_df

TRIPLES_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

_HITS_SCHEMA = "search long, score long, vec_id long"
_RANK_EXPR = (
    "row_number() OVER (PARTITION BY search ORDER BY score DESC, vec_id) AS rank"
)


@dataclass(frozen=True)
class Mining:
    """Configuration for hard negative mining.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score, inclusive. Each vector
    component x is quantized to ``floor(scale * x)``. The last three settings do not affect the result: a shard holds
    about ``shard_values`` components, and the queries for one batch of anchors hold at most ``batch_values``.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: float = 256
    shard_values: int = 1 << 21
    batch_values: int = 1 << 22
    leaf_rows: int = LEAF_ROWS

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_percent <= self.high_percent <= 100
        ):
            raise ValueError(
                "Mining needs a positive, a negative, and percentages that rise from 0 to at most 100."
            )


def mine_hard_negatives(
    embeddings: DataFrame, anchors: DataFrame, config: Mining = Mining()
) -> DataFrame:
    """Return (anchor, positive, negative) triples for each anchor, in ``TRIPLES_SCHEMA``.

    Both inputs must have ``vec_id``, ``embedding`` and an integer ``label``. Rows are ranked by their integer inner
    product with the anchor, descending, with ties broken by the smaller id. An anchor's positives are the top rows
    with the same label, excluding the anchor itself. For each positive, the top rows with other labels within the
    score range are ranked from 1. A positive with no such rows, such as one with a negative score, produces no output.

    Rows are dropped if the id, label or vector is null, or if any component is null or non-finite. Zero vectors are
    kept, and only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the smallest
    (label, vector). Other columns are ignored, and empty input returns an empty DataFrame.
    """
    spark = embeddings.sparkSession
    rows = _prepare_labelled_vectors(embeddings)
    anchors = stage(_prepare_labelled_vectors(anchors))
    triples = [create_small_df(spark, [], TRIPLES_SCHEMA)]
    for (dimension,) in anchors.select(F.size("vector")).distinct().collect():
        matches_dimension = F.size("vector") == dimension
        count = embeddings.where(F.size("embedding") == dimension).count()
        index = _ShardedTrees(rows.where(matches_dimension), count, dimension, config)
        batch_size = max(
            1,
            config.batch_values
            // (max(dimension, config.negatives) * config.positives),
        )
        for batch in iter_query_batches(
            anchors.where(matches_dimension), "vec_id", batch_size
        ):
            triples.append(stage_result(partial(index.mine, batch)))
    return reduce(DataFrame.union, triples)


def _prepare_labelled_vectors(embeddings: DataFrame) -> DataFrame:
    valid_df = filter_finite_vectors(
        embeddings, F.col("label").cast("long").alias("label")
    ).dropna(subset=["vec_id", "label"])
    return (
        valid_df.groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("vec_id", "row.*")
    )


class _ShardedTrees:
    """Sharded R-tree index over at most ``count`` vectors of one dimension, staged as one row per shard."""

    def __init__(self, rows: DataFrame, count: int, dimension: int, config: Mining):
        self._spark = rows.sparkSession
        self._dimension = dimension
        self._mining = config
        min_shards = min(
            self._spark.sparkContext.defaultParallelism, count // config.leaf_rows + 1
        )
        self._count = max(
            min_shards, math.ceil(count * (dimension + 2) / config.shard_values)
        )
        sharded_df = rows.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(self._count)).cast("int")
        )
        shards = sharded_df.repartitionById(self._count, "shard").groupBy("shard")
        packed_df = shards.applyInArrow(
            lambda shard: _pack_shard(shard, dimension, config),
            "shard int, rows binary",
        )
        self._shards = stage_bulk(packed_df)

    def mine(self, anchors: pa.Table) -> DataFrame:
        config = self._mining
        ids = anchors["vec_id"].to_numpy()
        labels = anchors["label"].to_numpy()
        points = to_integer_matrix(anchors["vector"], self._dimension, config.scale)
        unbounded_range = np.full(len(ids), NO_FLOOR), np.full(len(ids), NO_CEILING)
        positives = self._search(
            SearchRequests(
                ids, labels, points, *unbounded_range, config.positives, same_label=True
            )
        )
        anchor_idx, positive_scores, positive_ids = _collect_hits(positives)

        score_range = (
            -(-config.low_percent * positive_scores // 100),
            config.high_percent * positive_scores // 100,
        )
        queries = SearchRequests(
            ids[anchor_idx],
            labels[anchor_idx],
            points[anchor_idx],
            *score_range,
            config.negatives,
            same_label=False,
        )
        pairs = {
            "search": np.arange(len(anchor_idx)),
            "anchor_id": ids[anchor_idx],
            "positive_id": positive_ids,
        }
        pairs = self._spark.createDataFrame(
            pa.table(pairs | {"positive_score": positive_scores})
        )
        triples = self._search(queries).join(F.broadcast(pairs), "search")
        return triples.selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )

    def _search(self, queries: SearchRequests) -> DataFrame:
        """Return the ranked top-k hits for each query across all shards."""
        top_hits = None
        for wave in iter_shard_waves(self._shards, self._count):
            if top_hits is not None:
                queries.raise_floors(
                    _collect_hits(top_hits.where(f"rank = {queries.k}"))
                )
            broadcast_queries = self._spark.sparkContext.broadcast(queries)
            hits = wave.mapInArrow(
                partial(_search_shards, broadcast_queries, self._mining.leaf_rows),
                _HITS_SCHEMA,
            )
            hits = hits if top_hits is None else hits.union(top_hits.drop("rank"))
            top_hits = stage(
                hits.selectExpr("*", _RANK_EXPR).where(f"rank <= {queries.k}")
            )
            broadcast_queries.unpersist()
        return top_hits


def _collect_hits(hits: DataFrame) -> Hits:
    """Collect one batch's hits to the driver. The size is bounded: at most one hit per query in the next step."""
    return Hits(
        *(column.to_numpy() for column in hits.select(*Hits._fields).toArrow().columns)
    )


def _pack_shard(rows: pa.Table, dimension: int, config: Mining) -> pa.Table:
    """Serialize each row's id, label and vector components into a single binary value, in R-tree leaf order."""
    labels = rows["label"].to_numpy()
    points = to_integer_matrix(rows["vector"], dimension, config.scale)
    packed = np.column_stack([rows["vec_id"], labels, points])[
        sort_tile_recursive_order(labels, points, config.leaf_rows)
    ]
    return pa.table(
        {"shard": rows["shard"][:1], "rows": [packed.astype("<i8").tobytes()]}
    )


def _search_shards(
    shared: Broadcast, leaf_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Searching raises the score lower bounds in place. Copy the queries so later tasks on this worker are unaffected.
    queries = deepcopy(shared.value)
    top_hits = Hits.joined([])
    for batch in batches:
        for packed_shard in batch["rows"]:
            rows = np.frombuffer(packed_shard.as_buffer(), "<i8").reshape(
                -1, queries.points.shape[1] + 2
            )
            top_hits = RTree(rows[:, 0], rows[:, 1], rows[:, 2:], leaf_rows).search(
                queries, top_hits
            )
    yield pa.record_batch(top_hits._asdict())
