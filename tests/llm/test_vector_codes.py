"""Tests for product quantization. The vectors and labels are synthetic."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_embeddings_df, invalid_vectors
from tests.support.compare import collect_sorted_rows
from wirekind.llm import queries
from wirekind.llm.integer_vectors import to_integer_matrix
from wirekind.llm.orchard import Codebook
from wirekind.llm.vector_codes import QuantizationConfig, compress_vectors


def brute_force_nearest(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def brute_force_quantize(
    vectors: list, config: QuantizationConfig
) -> tuple[list[bytes], list[int], np.ndarray]:
    """Return the codes, quantization errors and codebooks for ``vectors``, which must be sorted by ID."""
    points = np.floor(config.scale * np.array(vectors, np.float64)).astype(np.int64)
    codebooks, subspace_results = [], []
    for subvectors in np.split(points, config.parts, axis=1):
        centroids = subvectors[: config.entries].copy()
        for _ in range(config.rounds):
            assignments, _ = brute_force_nearest(subvectors, centroids)
            for index in set(assignments):
                centroids[index] = (
                    subvectors[assignments == index].sum(axis=0)
                    // (assignments == index).sum()
                )
        codebooks.append(centroids)
        subspace_results.append(brute_force_nearest(subvectors, centroids))
    indexes, distances = map(np.array, zip(*subspace_results))
    return (
        list(map(bytes, indexes.T.tolist())),
        distances.sum(axis=0).tolist(),
        np.array(codebooks),
    )


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 999),
    st.integers(1, 70),
    st.integers(0, 12),
    st.sampled_from([1, 3, 1000, 3000, 2**26]),
)
def test_nearest_matches_brute_force_including_ties(
    seed, num_centroids, dimension, max_abs
):
    rng = np.random.default_rng(seed)
    centroids, points = (
        rng.integers(-max_abs, max_abs + 1, (count, dimension))
        for count in (num_centroids, seed % 60)
    )
    assert np.array_equal(
        Codebook(centroids).nearest(points), brute_force_nearest(points, centroids)
    )


@pytest.mark.parametrize("entries", [[[0], [10]], [[10], [0]]])
def test_tie_at_pruning_boundary_resolves_to_lowest_index(entries):
    indexes, distances = Codebook(np.array(entries)).nearest(np.array([[5]]))
    assert (indexes.tolist(), distances.tolist()) == ([0], [25])


@pytest.mark.parametrize("middle", [2044, 2047, 2052, 5000])
def test_nearest_is_exact_around_float_precision_limit(middle):
    centroids, points = (
        middle + np.random.default_rng(count).integers(-3, 4, (count, 4))
        for count in (64, 500)
    )
    assert np.array_equal(
        Codebook(centroids).nearest(points), brute_force_nearest(points, centroids)
    )


@pytest.mark.parametrize(("width", "share"), [(2, 0.25), (16, 1)])
def test_distance_computations_are_bounded_and_pruned_in_low_dimensions(width, share):
    centroids, points = (
        np.random.default_rng(count).integers(0, 1000, (count, width))
        for count in (256, 5000)
    )
    codebook = Codebook(centroids)
    assert np.array_equal(
        codebook.nearest(points), brute_force_nearest(points, centroids)
    )
    assert codebook.distances_measured <= share * len(centroids) * len(points)


def test_rejects_components_too_large_for_exact_sums():
    assert to_integer_matrix(pa.array([[-0.001, 0.999]]), 2, 4).tolist() == [[-1, 3]]
    with pytest.raises(ValueError, match="too large"):
        to_integer_matrix(pa.array([[1e30, 0.0]]), 2, 4)


def test_quantization_matches_brute_force_on_edge_cases_and_skewed_data(
    spark, small_batches
):
    vectors = np.random.default_rng(0).normal(size=(100, 4)).tolist()
    valid_rows = [
        (-60, [0.0] * 4),
        (-1, vectors[9]),
        (-1, vectors[9]),
        *enumerate(vectors + vectors[:1] * 50),
    ]
    valid_rows.append((None, vectors[50]))
    invalid_rows = [row for row in invalid_vectors(4) if row[1] not in ([], [0.0] * 4)]
    config = QuantizationConfig(parts=2, entries=8, rounds=2, scale=16)
    embeddings_df = make_embeddings_df(
        spark, invalid_rows + valid_rows[::-1]
    ).selectExpr("*", "1 AS code", "2 AS error", "3 AS vector")
    compressed = compress_vectors(embeddings_df, compression=config)

    codes, errors, codebooks = brute_force_quantize(
        [vector for _, vector in valid_rows], config
    )
    expected = [
        (vec_id, code, error)
        for (vec_id, _), code, error in zip(valid_rows, codes, errors, strict=True)
    ]
    assert Counter(
        collect_sorted_rows(compressed.codes, "vec_id", "code", "error")
    ) == Counter(expected)
    assert np.array_equal(compressed.quantizers[4].codebooks, codebooks)


def test_codebooks_are_per_dimension_and_small_inputs_decode_losslessly(spark):
    rows = [(1, [0.5, -1.0, 2.0]), (2, [0.25, 0.0, 1.0]), (3, [])]
    compressed = compress_vectors(
        make_embeddings_df(spark, rows),
        compression=QuantizationConfig(parts=2, rounds=1),
    )
    assert collect_sorted_rows(compressed.codes) == [
        (1, 3, b"\0\0", 0),
        (2, 3, b"\1\1", 0),
        (3, 0, b"\0\0", 0),
    ]
    decoded_df = compressed.quantizers[3].decode(
        compressed.codes.where("dimension = 3")
    )
    assert collect_sorted_rows(decoded_df, "vec_id", "restored") == rows[:2]


@pytest.mark.parametrize("count", [0, 500])
def test_query_matches_brute_force_and_groups_null_labels(
    spark, tables, tmp_path, count
):
    table = (
        pq.read_table(f"{tables}/embeddings.parquet").sort_by("vec_id").slice(0, count)
    )
    labels = [label or None for label in table["label"].to_pylist()]
    table = table.drop_columns("label").append_column(
        "label", pa.array(labels, pa.int32())
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = []
    if count:
        codes, errors, codebooks = brute_force_quantize(
            table["embedding"].to_pylist(), QuantizationConfig()
        )
        digest = hashlib.sha256(
            ",".join(str(value) for value in codebooks.flat).encode()
        ).hexdigest()
        for vec_id, label, code, error in zip(
            table["vec_id"].to_pylist(), labels, codes, errors, strict=True
        ):
            label_error = sum(
                other_error
                for other_label, other_error in zip(labels, errors)
                if other_label == label
            )
            expected.append((vec_id, code.hex(), error, label_error, digest))
    assert (
        collect_sorted_rows(queries.compressed_embeddings(spark, str(tmp_path)))
        == expected
    )
