"""Quantize embeddings to integers so that sums and comparisons are exact and order-independent."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dot product limit. Leaves int64 headroom to scale by a percentage or to compute four times a squared distance.
_MAX_PRODUCT_SUM = 2.0**56


def filter_finite_vectors(embeddings: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``vec_id``, ``vector`` and ``extra_columns`` from rows whose embedding has only finite components."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # NaN sorts above infinity. Null components are caught by ``array_contains``, which returns null
    # when there is no match and the array contains a null.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector), F.lit(0.0))
    is_finite = (max_abs < float("inf")) & ~F.array_contains(vector, float("inf"))
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    return embeddings.where(is_finite).select(
        vec_id, vector.alias("vector"), *extra_columns
    )


def to_integer_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int, scale: float
) -> np.ndarray:
    """Quantize equal-length vectors to a matrix of ``floor(scale * x)``. Raise if products could overflow int64."""
    values = np.floor(scale * np.asarray(pc.list_flatten(vectors), np.float64))
    if np.abs(values).max(initial=0) >= np.sqrt(_MAX_PRODUCT_SUM / max(dimension, 1)):
        raise ValueError(
            f"At the scale {scale}, some components are too large for exact 64-bit sums."
        )
    return values.astype(np.int64).reshape(len(vectors), dimension)
