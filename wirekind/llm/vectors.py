"""Shared utilities for embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum total number of vector components in the sample used to fit index parameters (centre, principal axes).
MAX_SAMPLE_VALUES = 1 << 20


def validate_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for each row.

    ``vector`` is null where the embedding is null, empty or all zeros, or has a null or non-finite component.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array contains a null.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_valid = (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & F.array_contains(vector, float("inf")).isNotNull()
    )
    return embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(is_valid, vector).alias("vector"),
    )


def split_by_dimension(vectors: DataFrame) -> dict[int, DataFrame]:
    """Split rows by ``vector`` dimension, since the inner product is undefined across different dimensions."""
    dimensions = (
        vectors.where("vector IS NOT NULL")
        .select(F.size("vector"))
        .distinct()
        .collect()
    )
    return {
        dimension: vectors.where(F.size("vector") == dimension)
        for (dimension,) in sorted(dimensions)
    }


def sample_matrix(vectors: DataFrame, dimension: int) -> np.ndarray:
    """Collect a bounded sample of the ``vector`` column. Sampling is hash-based and independent of partitioning."""
    sample_size = max(1, MAX_SAMPLE_VALUES // dimension)
    vector_hash = F.xxhash64("vector")
    # Downsample first, or every partition would send a full sample to the single task that applies the limit.
    candidates_df = (
        vectors.select("vector")
        .where(F.pmod(vector_hash, F.lit(vectors.count() // sample_size + 1)) == 0)
        .distinct()
    )
    return to_matrix(
        candidates_df.orderBy(vector_hash).limit(sample_size).toArrow()["vector"],
        dimension,
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(-1, dimension)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def rescale_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each row exactly, by a power of two, to keep its squares in range. Return the rows and the exponents."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, initial=0))
    return np.ldexp(matrix, -exponents[:, None]), exponents


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Zero rows stay zero."""
    scaled, exponents = rescale_rows(matrix)
    norms = np.linalg.norm(scaled, axis=1)
    return scaled / np.where(norms > 0, norms, 1)[:, None], np.ldexp(norms, exponents)
