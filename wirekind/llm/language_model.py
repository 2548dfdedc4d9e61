"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    p[0] = 1 / (distinct tokens + 1)
    p[n] = weight * count(context, token) / count(context) + (1 - weight) * p[n - 1]

The weight depends on the order and on the bucket of ``count(context)``. To fit it, a subset of the training
documents is held out ("deleted") from the counts, and expectation-maximisation finds the weights that maximise
the held-out likelihood. The final counts include all training documents.

No n-grams are pruned and the counts stay distributed. The corpus is split into blocks. For each order, a block
sends its distinct n-grams, as 64-bit hashes, to the shards that own them, and receives their totals in the same
order. A block sends each n-gram once regardless of frequency, and a shard holds about a million distinct n-grams.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirekind.llm import arrays
from wirekind.llm.documents import id_and_text_columns
from wirekind.llm.staging import releasing_shuffles, stage_bulk
from wirekind.operators.execution import repartition_if_small
from wirekind.scratch import stage_result

ORDER = 3

# One in this many training documents is held out to fit the weights.
HOLDOUT_ONE_IN = 10

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

# Context counts are bucketed on a log scale, with two buckets per power of two.
NUM_BUCKETS = 128

BLOCK_BYTES = 6 << 20
SHARD_TOKENS = 1 << 20

# Held-out events are grouped by likelihood ratio, quantized to this many steps per power of two. This bounds
# the input to expectation-maximisation regardless of corpus size.
_RATIO_STEPS = 32

# Block roles: always counted, held out while fitting the weights, or scored only.
_KEPT, _DELETED, _SCORED = range(3)

# Block ids come from ``monotonically_increasing_id``: the task index, then this many bits for the position in the task.
_POSITION_BITS = 33

# Sentinel hashes for the start and end of a text.
_BEGIN, _END = np.uint64(1), np.uint64(2)

_BLOCKS_SCHEMA = "role int, n_tokens long, doc_ids array<long>, lengths binary, vocabulary binary, codes binary"
_REQUESTS_SCHEMA = "block long, role int, shard int, grams binary, counts binary"
_RESPONSES_SCHEMA = "block long, role int, shard int, totals binary, kept_totals binary, types long, kept_types long"
_SCORES_SCHEMA = "doc_id long, trained_on boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class ScoredCorpus:
    """``scores`` has one row per document. ``weights[n - 1][bucket]`` is the interpolation weight for order ``n``."""

    scores: DataFrame
    weights: list[np.ndarray]


class _CorpusSize(NamedTuple):
    documents: int
    tokens: int
    types: int


class _RoundRobinPartitioner(NamedTuple):
    """Distributes the blocks produced by ``tasks`` tasks round-robin across ``partitions`` partitions.

    Blocks are few and large, so hash partitioning would skew some partitions and leave others empty. Blocks are
    assigned in groups of three, since splitting a chunk by role yields one large block and two small ones.
    """

    tasks: int
    partitions: int

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add a ``turn`` column with the target partition id of each row's ``block``, and repartition by it."""
        task = F.shiftright("block", _POSITION_BITS)
        position = F.col("block") % (1 << _POSITION_BITS)
        partition_id = (task + F.floor(position / 3) * self.tasks) % self.partitions
        return rows.withColumn("turn", partition_id.cast("int")).repartitionById(
            self.partitions, "turn"
        )

    def apply(
        self, func: Callable, blocks: DataFrame, responses: list[DataFrame], schema: str
    ) -> DataFrame:
        """Cogroup each block with its responses and apply ``func`` to the pair."""
        responses_by_block = self.deal(
            reduce(DataFrame.unionByName, responses)
        ).groupBy("turn", "block")
        return (
            self.deal(blocks)
            .groupBy("turn", "block")
            .cogroup(responses_by_block)
            .applyInArrow(func, schema)
        )


def score_corpus(
    docs: DataFrame, is_training: Column, order: int = ORDER
) -> ScoredCorpus:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or empty text has
    only the end token. Rows with a null or duplicate id are counted and scored like any other. The output has
    ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
    log10 probabilities per text: ``score`` from the model and ``base_score`` from additively smoothed unigrams.
    All out-of-vocabulary words map to one token, so both scores are 0 if there is no training data. Other columns
    are ignored, and empty input yields no scores.
    """
    if order < 1:
        raise ValueError("order must be at least 1.")
    weights: list[np.ndarray] = []

    def train_and_score() -> DataFrame:
        blocks = _blocks(docs, is_training)
        role_stats = (
            blocks.groupBy("role")
            .agg(F.sum(F.size("doc_ids")), F.sum("n_tokens"), F.max("block"))
            .collect()
        )
        sizes, num_tasks = np.zeros((3, 2), np.int64), 1
        for role, *size, max_block_id in role_stats:
            sizes[role], num_tasks = size, max(
                num_tasks, (max_block_id >> _POSITION_BITS) + 1
            )
        partitioner = _RoundRobinPartitioner(
            num_tasks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        shards = _shard_count(int(sizes[:, 1].sum()), partitioner.partitions)

        # Process one order at a time so that only one n-gram shuffle is on disk at once.
        responses = [
            _exchange_ngram_counts(blocks, n, shards) for n in range(1, order + 1)
        ]
        vocab_size, kept_vocab_size = (
            responses[0].agg(F.sum("types"), F.sum("kept_types")).first()
        )
        kept_size = _CorpusSize(*sizes[_KEPT].tolist(), kept_vocab_size or 0)
        train_size = _CorpusSize(
            *(sizes[_KEPT] + sizes[_DELETED]).tolist(), vocab_size or 0
        )
        for n in range(1, order + 1):
            weights.append(
                fit_interpolation_weights(
                    *_held_out_counts(
                        partitioner, blocks, responses[:n], kept_size, weights
                    )
                )
            )

        responses = [df.drop("kept_totals") for df in responses]
        scores = partitioner.apply(
            lambda block, totals: _score_block(block, totals, train_size, weights),
            blocks,
            responses,
            _SCORES_SCHEMA,
        )
        return scores.withColumn("train_tokens", F.lit(train_size.tokens).cast("long"))

    return ScoredCorpus(stage_result(train_and_score), weights)


def context_buckets(counts: np.ndarray) -> np.ndarray:
    """Map context counts to log-scale buckets. Unseen contexts map to bucket 0."""
    return np.floor(2 * np.log2(counts + 1.0)).astype(np.int64)


def fit_interpolation_weights(
    buckets: np.ndarray, ratios: np.ndarray, events: np.ndarray
) -> np.ndarray:
    """Fit one interpolation weight per bucket by expectation-maximisation.

    ``events[i]`` is the number of held-out tokens in ``buckets[i]`` whose likelihood ratio between this order and
    the lower orders is ``ratios[i]``. A pseudocount of 0.5 on each side keeps weights strictly between 0 and 1.
    Buckets with no events are forward-filled from the next lower bucket.
    """
    totals = np.bincount(buckets, events, NUM_BUCKETS)
    weights = np.full(NUM_BUCKETS, 0.5)
    max_delta = 1.0
    while max_delta > 1e-7:
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            events * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            NUM_BUCKETS,
        )
        new_weights = (expected_counts + 0.5) / (totals + 1)
        weights, max_delta = new_weights, np.abs(new_weights - weights).max()
    return weights[
        np.maximum.accumulate(np.where(totals > 0, np.arange(NUM_BUCKETS), 0))
    ]


def _blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    is_held_out = (
        F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(HOLDOUT_ONE_IN)) == 0
    )
    role = F.when(
        is_training, F.when(is_held_out, _DELETED).otherwise(_KEPT)
    ).otherwise(_SCORED)
    texts = repartition_if_small(
        docs.select(*id_and_text_columns(), role.alias("role")), docs, "doc_id"
    )
    return stage_bulk(
        texts.mapInArrow(_build_blocks, _BLOCKS_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


def _shard_count(num_tokens: int, num_partitions: int) -> int:
    """Use a few shards per partition to balance tasks, but avoid tiny shards since each adds a row per block."""
    return 1 + max(
        num_tokens // SHARD_TOKENS,
        min(4 * num_partitions, 16 * num_tokens // SHARD_TOKENS),
    )


def _exchange_ngram_counts(blocks: DataFrame, n: int, shards: int) -> DataFrame:
    requests = blocks.drop("doc_ids").mapInArrow(
        partial(_build_count_requests, n=n, shards=shards), _REQUESTS_SCHEMA
    )
    # A shard with a frequent n-gram receives requests from every block. Stream them in two passes to avoid buffering.
    two_pass_requests = requests.repartition("shard").selectExpr(
        "*", "explode(array(2L * shard, 2L * shard + 1)) AS reading"
    )
    responses = two_pass_requests.sortWithinPartitions("reading").mapInArrow(
        _serve_shards, _RESPONSES_SCHEMA
    )
    return stage_bulk(responses).withColumn("n", F.lit(n))


def _held_out_counts(
    partitioner: _RoundRobinPartitioner,
    blocks: DataFrame,
    responses: list[DataFrame],
    kept_size: _CorpusSize,
    lower_weights: list[np.ndarray],
) -> list[np.ndarray]:
    """Count held-out tokens by context bucket and likelihood ratio for the next order to fit."""

    def count_events(block: pa.Table, totals: pa.Table) -> pa.Table:
        *lower_estimates, (estimate, buckets) = _compute_mle_estimates(
            *_totals_by_position(block, totals, "kept_totals"), kept_size
        )
        ratios = estimate / _interpolate(lower_estimates, lower_weights, kept_size)
        with np.errstate(divide="ignore"):
            ratios = np.exp2(np.round(np.log2(ratios) * _RATIO_STEPS) / _RATIO_STEPS)
        events = pa.table({"bucket": buckets, "ratio": ratios}).filter(buckets > 0)
        return events.group_by(["bucket", "ratio"], use_threads=False).aggregate(
            [([], "count_all")]
        )

    is_held_out = F.col("role") == _DELETED
    responses = [df.where(is_held_out).drop("totals") for df in responses]
    counts = partitioner.apply(
        count_events,
        blocks.where(is_held_out),
        responses,
        "bucket long, ratio double, count_all long",
    )
    with releasing_shuffles(blocks.sparkSession):
        return [
            column.to_numpy()
            for column in counts.groupBy("bucket", "ratio")
            .sum("count_all")
            .toArrow()
            .columns
        ]


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches, "text", BLOCK_BYTES):
        for role in pc.unique(chunk["role"]):
            rows = chunk.filter(pc.equal(chunk["role"], role))
            words = arrays.split_words(pc.ascii_lower(rows["text"]))
            codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
            yield pa.record_batch(
                {
                    "role": [role],
                    "n_tokens": [len(codes)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                    "lengths": [(np.diff(words.offsets) + 1).tobytes()],
                    "vocabulary": [
                        np.append(arrays.hash_strings(words.vocabulary), _END).tobytes()
                    ],
                    # Byte stream split (all first bytes, then all second bytes, etc.) compresses much better.
                    "codes": [codes.view(np.uint8).reshape(-1, 4).T.tobytes()],
                }
            )


def _hash_ngrams(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash of the n-gram ending at each token for each order, and the start offset of each text."""
    vocabulary, _ = arrays.unpack_segments(block["vocabulary"], np.uint64)
    codes = (
        np.column_stack(
            arrays.unpack_segments(block["codes"], np.uint8)[0].reshape(4, -1)
        )
        .view(np.int32)
        .ravel()
    )
    lengths, _ = arrays.unpack_segments(block["lengths"], np.int64)
    grams = [vocabulary[codes]]
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    while len(grams) < order:
        grams.append(arrays.mix64(_lag(grams[-1], starts, _BEGIN)) + grams[0])
    return grams, starts


def _lag(values: np.ndarray, starts: np.ndarray, fill_value: int) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[starts] = fill_value
    return shifted


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], n: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit one request per block and shard. Hashes are range-partitioned, so each is a slice of the sorted n-grams."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        grams, counts = np.unique(_hash_ngrams(block, n)[0][-1], return_counts=True)
        shard_ids = (grams >> 32) * np.uint64(shards) >> 32
        offsets = arrays.run_offsets(shard_ids)
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "role": pa.repeat(block["role"][0], len(offsets) - 1),
                "shard": shard_ids[offsets[:-1]].astype(np.int32),
                "grams": arrays.pack_segments(grams, offsets),
                "counts": arrays.pack_varints(counts, offsets),
            }
        )


def _serve_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each shard's requests in the first pass and emit its responses in the second."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            arrays.run_offsets(batch["reading"].to_numpy()).tolist()
        )
    )
    passes = (requests for _, requests in groupby(runs, lambda run: run["reading"][0]))
    for first_pass in passes:
        grams, totals, kept_totals = _aggregate_requests(first_pass)
        yield from _build_responses(
            next(passes), grams, totals.astype(np.int64), kept_totals.astype(np.int64)
        )


def _aggregate_requests(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct n-grams with their training counts, including and excluding held-out blocks."""

    def merge_counts(partials: list[tuple]) -> tuple[np.ndarray, ...]:
        grams, *counts = map(np.concatenate, zip(*partials))
        distinct_grams, inverse = np.unique(grams, return_inverse=True)
        return distinct_grams, *(np.bincount(inverse, values) for values in counts)

    partials = []
    for requests in batches:
        if sum(len(part[0]) for part in partials[1:]) > SHARD_TOKENS:
            partials = [merge_counts(partials)]
        grams, offsets = arrays.unpack_segments(requests["grams"], np.uint64)
        roles = np.repeat(requests["role"].to_numpy(), np.diff(offsets))
        counts = arrays.unpack_varints(requests["counts"])
        partials.append((grams, counts * (roles != _SCORED), counts * (roles == _KEPT)))
    return merge_counts(partials)


def _build_responses(
    batches: Iterable[pa.RecordBatch],
    grams: np.ndarray,
    totals: np.ndarray,
    kept_totals: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Look up the totals for each request.

    Only held-out blocks receive ``kept_totals``, and only a shard's first response carries its distinct n-gram counts.
    """
    for batch_index, requests in enumerate(batches):
        requested_grams, offsets = arrays.unpack_segments(requests["grams"], np.uint64)
        indices = np.searchsorted(grams, requested_grams)
        sizes = np.diff(offsets)
        is_held_out = requests["role"].to_numpy() == _DELETED
        is_first = np.arange(len(requests)) + batch_index == 0
        requested_kept_totals = kept_totals[indices[np.repeat(is_held_out, sizes)]]
        yield pa.record_batch(
            {
                **{name: requests[name] for name in ("block", "role", "shard")},
                "totals": arrays.pack_varints(totals[indices], offsets),
                "kept_totals": arrays.pack_varints(
                    requested_kept_totals,
                    arrays.lengths_to_offsets(sizes * is_held_out),
                ),
                "types": is_first * np.count_nonzero(totals),
                "kept_types": is_first * np.count_nonzero(kept_totals),
            }
        )


def _totals_by_position(
    block: pa.Table, responses: pa.Table, column: str
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the corpus count of the n-gram ending at each token for each order, and the start offset of each text."""
    grams, starts = _hash_ngrams(block, pc.max(responses["n"]).as_py())
    counts = []
    for n, hashes in enumerate(grams, 1):
        totals = arrays.unpack_varints(
            responses.filter(pc.equal(responses["n"], n)).sort_by("shard")[column]
        )
        counts.append(totals[np.unique(hashes, return_inverse=True)[1]])
    return counts, starts


def _compute_mle_estimates(
    counts: list[np.ndarray], starts: np.ndarray, size: _CorpusSize
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each token's maximum-likelihood estimate and context bucket for each order.

    The context count is the count of the (n - 1)-gram ending at the previous token. Unigrams use a single bucket.
    """
    estimates = [
        (counts[0] / max(size.tokens, 1), np.full(len(counts[0]), min(size.tokens, 1)))
    ]
    for lower_counts, ngram_counts in zip(counts, counts[1:]):
        context_counts = _lag(lower_counts, starts, size.documents)
        estimates.append(
            (
                ngram_counts / np.maximum(context_counts, 1),
                context_buckets(context_counts),
            )
        )
    return estimates


def _interpolate(
    estimates: list[tuple[np.ndarray, np.ndarray]],
    weights: list[np.ndarray],
    size: _CorpusSize,
) -> np.ndarray:
    probability = 1 / (size.types + 1)
    for (estimate, buckets), bucket_weights in zip(estimates, weights, strict=True):
        weight = np.where(buckets > 0, bucket_weights[buckets], 0)
        probability = weight * estimate + (1 - weight) * probability
    return probability


def _score_block(
    block: pa.Table, responses: pa.Table, size: _CorpusSize, weights: list[np.ndarray]
) -> pa.Table:
    counts, starts = _totals_by_position(block, responses, "totals")
    base_probability = (counts[0] + BASE_SMOOTHING) / (
        size.tokens + BASE_SMOOTHING * (size.types + 1)
    )
    probability = _interpolate(
        _compute_mle_estimates(counts, starts, size), weights, size
    )
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "trained_on": np.full(len(starts), block["role"][0].as_py() != _SCORED),
            "n_tokens": np.diff(starts, append=len(base_probability)),
            "n_known": np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(base_probability), starts),
            "score": np.add.reduceat(np.log10(probability), starts),
        }
    )
