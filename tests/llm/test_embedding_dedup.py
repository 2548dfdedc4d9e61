from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    components,
    make_embeddings_df,
    min_non_null,
    invalid_vectors,
)
from tests.support.compare import collect_sorted_rows
from wirekind.llm import embedding_dedup, queries
from wirekind.llm.embedding_dedup import (
    find_candidate_block_pairs,
    find_candidate_interval_pairs,
    with_grid_order,
    find_near_duplicate_vectors,
)


def brute_force_dedup(
    ids: list, vectors: np.ndarray, min_cosine: float = 0.95
) -> Counter:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(ids), dtype=bool
    )
    component_by_row = components(range(len(ids)), zip(*np.nonzero(adjacency)))
    min_ids = [
        min_non_null(ids[member] for member in component_by_row[row])
        for row in range(len(ids))
    ]
    return Counter(
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, adjacency.sum(axis=1), min_ids)
    )


@pytest.mark.parametrize(
    ("dimension", "min_cosine", "block_rows"), [(3, 0.998, 40), (24, 0.95, 300)]
)
def test_degrees_and_components_match_brute_force(
    spark, monkeypatch, dimension, min_cosine, block_rows
):
    monkeypatch.setattr(embedding_dedup, "_LEAF_ROWS", 16)
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(1200, dimension))
    vectors[:400] = vectors[0] + 0.22 * rng.normal(size=(400, dimension))
    vectors[400:500] = vectors[:10].repeat(10, axis=0)
    vectors[500:520] = 1000 * vectors[520:540]
    ids = [None, 5, *rng.permutation(1198).tolist()]
    embeddings_df = make_embeddings_df(spark, zip(ids, vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        embeddings_df, min_cosine, block_rows * dimension
    )
    assert Counter(collect_sorted_rows(result_df)) == brute_force_dedup(
        ids, vectors, min_cosine
    )


def test_threshold_is_inclusive_and_invalid_vectors_are_singletons(spark):
    at_threshold = [(1, [3.0, 3.0, 1.0, 1.0, 0.0]), (2, [3.0, 3.0, 1.0, 0.0, 1.0])]
    below_threshold = [
        (3, [-3.0, -3.0, -1.0, -1.0, 0.0]),
        (4, [-3.0, -3.0, -1.0, 0.0, -1.000001]),
    ]
    extreme_norms = [
        (5, [0.0, 1e300, 0.0, 0.0, 0.0]),
        (6, [-0.0, 1e-300, 0.0, 0.0, 0.0]),
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(
            spark,
            invalid_vectors(5) * 2 + at_threshold + below_threshold + extreme_norms,
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id, _ in invalid_vectors(5) * 2 + below_threshold
    ]
    assert collect_sorted_rows(result_df) == sorted(
        [
            *singletons,
            (1, 1, 1, True),
            (2, 1, 1, False),
            (5, 1, 5, True),
            (6, 1, 5, False),
        ]
    )


def test_matches_vectors_of_the_same_dimension(spark):
    rows_5d = [(vec_id, [1.0] * 5) for vec_id in range(1, 6)]
    rows_4d = [
        (6, [1.0] * 4),
        (6, [1.0] * 4),
        (7, [1.0, 1.0, 1.0, 1.1]),
        (8, [-1.0] * 4),
    ]
    expected = [(vec_id, 4, 1, vec_id == 1) for vec_id in range(1, 6)]
    expected += [(6, 2, 6, True), (6, 2, 6, True), (7, 2, 6, False), (8, 0, 8, True)]
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(make_embeddings_df(spark, rows_5d + rows_4d))
        )
        == expected
    )


def test_prunes_distant_blocks_and_intervals(spark):
    angles = np.linspace(0, 2 * np.pi, 8192, endpoint=False)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    circle_30d = (
        circle @ np.linalg.qr(np.random.default_rng(0).normal(size=(30, 2)))[0].T
    )
    vectors_df = make_embeddings_df(spark, enumerate(circle_30d.tolist())).selectExpr(
        "embedding AS vector"
    )
    blocked_df = with_grid_order(vectors_df, 30, epsilon=0.05).selectExpr(
        "point", "node div 128 AS block"
    )
    assert (
        64
        <= find_candidate_block_pairs(blocked_df, 64, epsilon=0.05).count()
        < 64 * 65 / 2 / 5
    )

    full_range = range(len(circle))
    assert (
        sum(
            len(left) * len(right)
            for left, right in find_candidate_interval_pairs(
                circle, full_range, full_range, 0.05
            )
        )
        < 8192**2 / 10
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tiny_tables):
    table = pq.read_table(f"{tiny_tables}/embeddings.parquet")
    expected = brute_force_dedup(
        table["vec_id"].to_pylist(), np.array(table["embedding"].to_pylist())
    )
    assert (
        Counter(collect_sorted_rows(queries.embedding_duplicates(spark, tiny_tables)))
        == expected
    )
