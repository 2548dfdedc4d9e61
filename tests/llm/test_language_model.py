import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import VOCABULARY, documents, edge_case_rows
from tests.support.compare import collect_sorted_rows
from wirekind.llm import language_model, queries
from wirekind.llm.language_model import (
    context_buckets,
    fit_interpolation_weights,
    score_corpus,
)


def extract_ngrams(text: str | None, n: int) -> list[tuple]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = [" begin"] * (n - 1) + re.findall(r"[^ \t-\r]+", lowercased) + [" end"]
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


class ReferenceModel:
    def __init__(self, texts: list[str | None], weights: list[np.ndarray]):
        self.weights = weights
        self.counts = Counter(
            ngram
            for text in texts
            for n in (1, 2, 3)
            for ngram in extract_ngrams(text, n)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.types = sum(len(ngram) == 1 for ngram in self.counts)

    def probability(self, ngram: tuple) -> float:
        interpolated = 1 / (self.types + 1)
        for n, weights in enumerate(self.weights, 1):
            if context_count := self.contexts[ngram[-n:-1]]:
                weight = weights[
                    1 if n == 1 else context_buckets(np.array(context_count))
                ]
                interpolated = (
                    weight * self.counts[ngram[-n:]] / context_count
                    + (1 - weight) * interpolated
                )
        return interpolated

    def row(self, text: str | None) -> tuple:
        counts = [self.counts[ngram] for ngram in extract_ngrams(text, 1)]
        train_tokens = self.contexts[()]
        base_score = sum(
            math.log10((count + 0.1) / (train_tokens + 0.1 * (self.types + 1)))
            for count in counts
        )
        score = sum(
            math.log10(self.probability(ngram)) for ngram in extract_ngrams(text, 3)
        )
        return len(counts), np.count_nonzero(counts), train_tokens, base_score, score


def markov_chain_text(seed: int) -> str:
    """Generate text from a second-order Markov chain with two possible next words per state."""
    rng = random.Random(seed)
    word_ids = [0, seed % 12]
    for _ in range(60):
        word_ids.append((5 * word_ids[-2] + word_ids[-1] ** 2 + rng.randrange(2)) % 12)
    return " ".join(VOCABULARY[word_id] for word_id in word_ids)


def test_scores_match_reference_model_across_blocks(spark, monkeypatch, small_batches):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    rows = edge_case_rows() + [
        (doc_id, markov_chain_text(doc_id)) for doc_id in range(150)
    ]
    result = score_corpus(documents(spark, rows), F.col("doc_id") % 5 != 0)
    train_mask = [doc_id is not None and doc_id % 5 != 0 for doc_id, _ in rows]
    model = ReferenceModel(
        [text for (_, text), is_training in zip(rows, train_mask) if is_training],
        result.weights,
    )

    expected = [
        (doc_id, is_training, *model.row(text))
        for (doc_id, text), is_training in zip(rows, train_mask)
    ]
    expected.sort(key=lambda row: [(value is not None, value) for value in row])
    actual = collect_sorted_rows(
        result.scores,
        "doc_id",
        "trained_on",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-10
    )

    next_tokens = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["unknown"]
    for context in [
        (" begin", " begin"),
        tuple(markov_chain_text(1).split()[5:7]),
        ("unknown", VOCABULARY[0]),
    ]:
        assert sum(
            model.probability((*context, token)) for token in next_tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("tasks", [1, 4, 24])
def test_round_robin_balances_each_role_across_partitions(spark, tasks):
    blocks_df = spark.range(72, numPartitions=tasks).selectExpr(
        "monotonically_increasing_id() AS block", "id % 3 AS role"
    )
    partitioned_df = language_model._RoundRobinPartitioner(tasks, 8).deal(blocks_df)
    expected = [
        (partition, role)
        for partition in range(8)
        for role in range(3)
        for _ in range(3)
    ]
    assert (
        collect_sorted_rows(partitioned_df, "spark_partition_id()", "role") == expected
    )


def test_model_learns_word_order_without_leaking_held_out_rows(spark):
    rows = [(doc_id, markov_chain_text(doc_id)) for doc_id in range(300)]
    result = score_corpus(documents(spark, rows), F.col("doc_id") < 250)
    base_score, score = (
        result.scores.where("NOT trained_on")
        .agg(F.sum("base_score"), F.sum("score"))
        .first()
    )
    assert base_score / 2 < score < 50 * 60 * math.log10(0.5)
    train_only_result = score_corpus(documents(spark, rows[:250]), F.lit(True))
    np.testing.assert_allclose(train_only_result.weights, result.weights)


def test_expectation_maximisation_recovers_known_mixture_weights():
    higher_order = np.array([0.9, 0.1, 0.0])
    lower_order = np.array([0.2, 0.3, 0.5])
    true_weights = {3: 0.2, 7: 0.85}
    event_counts = np.concatenate(
        [
            1e7 * (weight * higher_order + (1 - weight) * lower_order)
            for weight in true_weights.values()
        ]
    )
    weights = fit_interpolation_weights(
        np.repeat([3, 7], 3), np.tile(higher_order / lower_order, 2), event_counts
    )
    np.testing.assert_allclose(
        weights[[3, 5, 7, 100]], [0.2, 0.2, 0.85, 0.85], atol=1e-4
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_corpus(
        documents(spark, [(1, "a b")]), F.lit(False), order=2
    ).scores
    assert collect_sorted_rows(
        untrained_df, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ) == [(3, 0, 0, 0.0, 0.0)]
    assert score_corpus(documents(spark, []), F.lit(True), order=1).scores.isEmpty()


def test_query_beats_baseline_on_held_out_documents(spark, tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{tables}/documents.parquet").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], []
    )
    actual = queries.language_model_scores(spark, tables).where("held_out").collect()
    assert {row.doc_id for row in actual} == held_out_ids
    for row in actual:
        assert row[2:6] == pytest.approx(model.row(texts[row.doc_id])[:4])
    assert sum(row.score for row in actual) > sum(row.base_score for row in actual)
