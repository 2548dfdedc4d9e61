"""Hard negative mining tests. The vectors and labels are synthetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import invalid_vectors, with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from wirekind.llm.hard_negatives import TRIPLES_SCHEMA, Mining, mine_hard_negatives
from wirekind.llm.rtree import (
    NO_CEILING,
    NO_FLOOR,
    Hits,
    RTree,
    SearchRequests,
    sort_tile_recursive_order,
)
from wirekind.sources.tables import create_small_df


def make_labelled_df(spark, rows):
    df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    return with_conflicting_columns(df).selectExpr(
        "*", "1 AS vector", "2 AS shard", "3 AS score", "4 AS rank"
    )


def brute_force_triples(rows, anchor_ids, config=Mining()) -> list[tuple]:
    valid_by_id = {
        vec_id: (label, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triples = []
    for anchor_id in valid_by_id.keys() & anchor_ids:
        anchor_label, anchor_point = valid_by_id[anchor_id]
        ranked = sorted(
            (-math.sumprod(anchor_point, point), vec_id, label == anchor_label)
            for vec_id, (label, point) in valid_by_id.items()
            if vec_id != anchor_id and len(point) == len(anchor_point)
        )
        for positive_score, positive_id in [
            (-score, vec_id) for score, vec_id, same_label in ranked if same_label
        ][: config.positives]:
            score_range = range(
                config.low_percent * positive_score,
                config.high_percent * positive_score + 1,
            )
            negatives = [
                (vec_id, -score)
                for score, vec_id, same_label in ranked
                if not same_label and -100 * score in score_range
            ]
            for rank, (negative_id, negative_score) in enumerate(
                negatives[: config.negatives], 1
            ):
                triples.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return sorted(triples)


def build_rtree(labels: np.ndarray, points: np.ndarray, leaf_rows: int) -> RTree:
    order = sort_tile_recursive_order(labels, points, leaf_rows)
    return RTree(order, labels[order], points[order], leaf_rows)


def test_packs_square_grid_into_square_tiles():
    points = np.random.default_rng(0).permutation(
        [(x, y) for x in range(9) for y in range(9)]
    )
    leaves = points[
        sort_tile_recursive_order(np.zeros(81, np.int64), points, 9)
    ].reshape(9, 9, 2)
    assert (np.ptp(leaves, axis=1) == 2).all()


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 999),
    st.integers(1, 300),
    st.integers(0, 4),
    st.sampled_from([2, 40, 2**26]),
    st.booleans(),
)
def test_rtree_search_matches_full_scan(
    seed, num_points, dimension, spread, same_label
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-spread, spread, (num_points, dimension))
    labels = rng.integers(0, 3, num_points)
    query_ids = np.arange(0, num_points, 11)
    scores = points[query_ids] @ points.T
    min_scores, max_scores = np.sort(
        rng.choice(scores.ravel(), (2, len(query_ids))), axis=0
    )
    expected = [
        (search_idx, score, row)
        for search_idx, query_id in enumerate(query_ids)
        for row, score in sorted(
            (
                (row, score)
                for row, score in enumerate(scores[search_idx].tolist())
                if min_scores[search_idx] <= score <= max_scores[search_idx]
                and row != query_id
                and (labels[row] == labels[query_id]) == same_label
            ),
            key=lambda hit: -hit[1],
        )[:3]
    ]
    requests = SearchRequests(
        query_ids,
        labels[query_ids],
        points[query_ids],
        min_scores,
        max_scores,
        3,
        same_label,
    )
    assert (
        list(
            zip(
                *build_rtree(labels, points, 1 + seed % 5).search(
                    requests, Hits.joined([])
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "ceiling", [NO_CEILING, 1000], ids=["below the k-th", "above the window"]
)
def test_prunes_most_bounding_boxes_in_low_dimensions(ceiling):
    rng = np.random.default_rng(1)
    query_ids = np.arange(50)
    points = rng.integers(-500, 500, (40_000, 2))
    labels = rng.integers(0, 2, 40_000)
    requests = SearchRequests(
        query_ids,
        labels[query_ids],
        points[query_ids],
        np.full(50, NO_FLOOR),
        np.full(50, ceiling),
        10,
        False,
    )
    tree = build_rtree(labels, points, 16)
    assert len(tree.search(requests, Hits.joined([])).search) == 500
    assert tree.rows_scored < 0.05 * len(query_ids) * len(points)


def test_edge_cases_and_duplicates_match_brute_force_across_shards_and_batches(
    spark, small_batches
):
    rng = np.random.default_rng(2)
    rows = [
        (n, (rng.integers(-2, 6, 3) / 7).tolist(), int(rng.integers(3)))
        for n in range(200)
    ]
    rows += [(200 + n, rows[0][1], n % 2) for n in range(100)]
    rows += [(vec_id, vector, 0) for vec_id, vector in invalid_vectors(3)]
    rows += [
        (None, rows[1][1], 0),
        (400, rows[2][1], None),
        (2**63 - 1, [9.0] * 3, 0),
        rows[20],
        rows[20],
    ]
    rows += [
        (500, [1.0], 7),
        (501, [1.0], 7),
        (502, [0.5], 8),
        (503, [0.95], 8),
        (520, [1.0], 9),
    ]
    df = make_labelled_df(spark, rows)
    config = Mining(shard_values=100, batch_values=500, leaf_rows=4)
    expected = brute_force_triples(rows, range(-200, 600, 20), config)
    assert (
        collect_sorted_rows(
            mine_hard_negatives(df, df.where("vec_id % 20 = 0"), config)
        )
        == expected
    )
    assert (500, 501, 1, 502, 65536, 32768) in expected and len(expected) > 500


def test_score_range_is_inclusive_and_duplicate_ids_count_once(spark):
    negative_rows = [(10 + score, [float(score)], 1) for score in (29, 30, 90, 91)] + [
        (40, [60.0], 1)
    ]
    df = make_labelled_df(
        spark,
        [
            (0, [1.0], 0),
            (1, [100.0], 0),
            (2, [-100.0], 0),
            (3, [-50.0], 1),
            *negative_rows,
        ],
    )
    triples_df = mine_hard_negatives(df, df.where("vec_id = 0"), Mining(scale=1))
    assert collect_sorted_rows(triples_df) == [
        (0, 1, 1, 100, 100, 90),
        (0, 1, 2, 40, 100, 30),
    ]


def test_returns_no_triples_without_embeddings_anchors_or_positives(spark):
    empty_df = make_labelled_df(spark, [])
    single_row_df = make_labelled_df(spark, [(0, [1.0], 0)])
    for embeddings_df, anchors_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        triples_df = mine_hard_negatives(embeddings_df, anchors_df)
        assert (
            triples_df.isEmpty()
            and triples_df.dtypes == create_small_df(spark, [], TRIPLES_SCHEMA).dtypes
        )


def test_matches_brute_force_on_embeddings_table(spark, tables):
    df = spark.read.parquet(f"{tables}/embeddings.parquet")
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{tables}/embeddings.parquet").to_pylist()
    ]
    assert collect_sorted_rows(
        mine_hard_negatives(df, df.where("vec_id % 10 = 0"))
    ) == brute_force_triples(rows, range(0, 10**4, 10))
