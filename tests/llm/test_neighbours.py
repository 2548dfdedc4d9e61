import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_embeddings_df, invalid_vectors
from tests.support.compare import collect_sorted_rows
from wirekind.llm import neighbours, queries
from wirekind.llm.neighbours import OneBitIndex, Quantizer, unpack_signs
from wirekind.llm.vectors import normalize_rows


def recall_at_k(results: list, vectors: np.ndarray, k: int) -> float:
    """Return the fraction of the exact top-k neighbours in ``results``. Vector IDs are row indices into ``vectors``."""
    query_ids = sorted({row.query_id for row in results})
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    ground_truth = {
        (query_id, vec_id)
        for query_id, row in zip(query_ids, scores)
        for vec_id in np.argsort(-row, kind="stable")[:k]
    }
    assert len(results) == len(ground_truth)
    assert [row.score for row in results] == pytest.approx(
        [vectors[row.query_id] @ vectors[row.vec_id] for row in results]
    )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_estimates_are_unbiased_and_rarely_exceed_error_bound():
    rng = np.random.default_rng(0)
    vectors = 3 + rng.normal(size=(2000, 48)) * rng.uniform(0.1, 10, (2000, 1))
    unit_queries, _ = normalize_rows(rng.normal(size=(50, 48)))
    quantizer = Quantizer.fit(vectors)
    codes, scales, errors = quantizer.encode(vectors)
    exact_scores = unit_queries @ (vectors - quantizer.centre).T
    deviations = (
        exact_scores - quantizer.estimate(unit_queries, unpack_signs(codes), scales)
    ) / errors
    assert codes.shape == (2000, 32)
    assert abs(deviations.mean()) < 0.02
    assert (deviations > neighbours.CONFIDENCE).mean() < 0.015


def test_recall_across_tiles_with_clusters_and_varying_norms(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_BITS", 256 * 100)
    monkeypatch.setattr(neighbours, "_SHARD_TILES", 2)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(8, 32))[np.arange(3000) % 8] + rng.normal(
        size=(3000, 32)
    )
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    assert (
        recall_at_k(
            OneBitIndex.build(df).search(df.where("vec_id < 500"), 10).collect(),
            vectors,
            10,
        )
        >= 0.99
    )


def test_breaks_ties_by_smallest_id_and_ignores_invalid_rows(spark):
    duplicates = [(vec_id, [0.1, 0.2, 0.3]) for vec_id in range(1, 300)]
    edge_cases = [
        *invalid_vectors(3),
        (-1, [1.0, 1.0]),
        (None, [9.0, 9.0, 9.0]),
        duplicates[0],
        (500, [-1e30, 0.0, 0.0]),
    ]
    df = make_embeddings_df(spark, duplicates + edge_cases, "float")
    result_df = OneBitIndex.build(df).search(
        df.where("vec_id <= 2 OR vec_id IS NULL"), 3
    )
    assert collect_sorted_rows(result_df.drop("score")) == [
        (1, 1, 2),
        (1, 2, 3),
        (1, 3, 4),
        (2, 1, 1),
        (2, 2, 3),
        (2, 3, 4),
    ]


def test_queries_match_vectors_of_the_same_dimension(spark):
    df = make_embeddings_df(
        spark,
        [
            (1, [1.0, 2.0]),
            (2, [3.0, 1.0]),
            *[(n, [1.0, 0.0, float(n)]) for n in (3, 4, 5)],
        ],
    )
    result_df = OneBitIndex.build(df).search(
        df.union(make_embeddings_df(spark, [(6, [1.0])])), 1
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
        (3, 1, 5, 16.0),
        (4, 1, 5, 21.0),
        (5, 1, 4, 21.0),
    ]


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    df = make_embeddings_df(spark, [(vec_id, [1.0, -vec_id]) for vec_id in range(size)])
    assert OneBitIndex.build(df).search(df, 20).count() == size * (size - 1)


def test_query_achieves_high_recall(spark, data_root):
    sf_dir = data_root / "sf0.1"
    vectors = np.array(
        pq.read_table(sf_dir / "embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    results = queries.nearest_neighbours(spark, str(sf_dir)).collect()
    assert {row.query_id for row in results} == set(range(0, len(vectors), 20))
    assert recall_at_k(results, vectors, 20) >= 0.99
