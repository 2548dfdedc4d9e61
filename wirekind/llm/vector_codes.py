"""Compress embeddings to one byte per subvector using product quantization and Orchard's nearest-neighbour search.

Each training iteration scans all vectors once. Tasks assign their vectors to centroids and emit one partial sum per
codebook component for Spark to aggregate. No vectors are shuffled, so skewed cluster sizes add no cost. The codebooks
are at most the size of 256 vectors. All arithmetic uses integers, so the codes do not depend on the partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirekind.llm import arrays
from wirekind.llm.integer_vectors import filter_finite_vectors, to_integer_matrix
from wirekind.llm.orchard import Codebook
from wirekind.llm.vectors import split_by_dimension, to_list_array
from wirekind.operators.execution import repartition_if_small
from wirekind.scratch import stage


@dataclass(frozen=True)
class QuantizationConfig:
    """Components are quantized to ``floor(scale * x)``. Each of the ``parts`` subspaces has up to ``entries`` centroids."""

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: float = 1024

    def __post_init__(self):
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError("A code needs at least one part, with 1 to 256 entries.")


@dataclass(frozen=True)
class ProductQuantizer:
    """Quantizer for vectors of one ``dimension``. ``codebooks`` is indexed by subspace, centroid and component."""

    codebooks: np.ndarray
    dimension: int
    scale: float

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        dimension: int,
        compression: QuantizationConfig = QuantizationConfig(),
    ) -> "ProductQuantizer":
        """Initialize centroids from the vectors with the smallest ids, then refine them on all rows."""
        initial_df = (
            vectors.orderBy(F.asc_nulls_last("vec_id"), "vector")
            .limit(compression.entries)
            .select("vector")
        )
        points = to_integer_matrix(
            initial_df.toArrow()["vector"], dimension, compression.scale
        )
        quantizer = cls(
            _split_subvectors(points, compression.parts), dimension, compression.scale
        )
        for _ in range(compression.rounds):
            quantizer = quantizer.refined(vectors)
        return quantizer

    def refined(self, vectors: DataFrame) -> "ProductQuantizer":
        """Move each centroid to the floored mean of its assigned subvectors. Unused centroids are unchanged."""
        partial_sums = vectors.select("vector").mapInArrow(
            self._sum_parts, "cell long, total long"
        )
        aggregated = (
            partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        )
        totals = self._no_totals()
        totals.flat[aggregated["cell"].to_numpy()] = aggregated["total"].to_numpy()
        sums, counts = totals[..., :-1], totals[..., -1:]
        return replace(
            self,
            codebooks=np.where(
                counts > 0, sums // np.maximum(counts, 1), self.codebooks
            ),
        )

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Replace ``vector`` with its ``code`` (one byte per subvector) and the squared quantization ``error``."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, _, indexes, distances in self._assigned(batches):
                codes = arrays.pack_segments(
                    indexes.T.astype(np.uint8).ravel(),
                    np.arange(len(batch) + 1) * len(indexes),
                )
                yield batch.append_column("code", codes).append_column(
                    "error", sum(distances)
                ).drop_columns("vector")

        input_df = vectors.drop("code", "error")
        schema = (
            input_df.selectExpr("*", "X'' AS code", "0L AS error")
            .drop("vector")
            .schema.toNullable()
        )
        return input_df.mapInArrow(encode_batches, schema)

    def decode(self, codes: DataFrame) -> DataFrame:
        """Add ``restored``, the embedding reconstructed from each ``code``."""

        @F.arrow_udf("array<double>")
        def reconstruct(packed_codes: pa.Array) -> pa.Array:
            indexes = arrays.unpack_segments(packed_codes, np.uint8)[0].reshape(
                -1, len(self.codebooks)
            )
            points = np.hstack(
                [
                    centroids[ids]
                    for centroids, ids in zip(self.codebooks, indexes.T, strict=True)
                ]
            )
            return to_list_array(points[:, : self.dimension] / self.scale)

        return codes.withColumn("restored", reconstruct("code"))

    def _no_totals(self) -> np.ndarray:
        """Return a zeroed accumulator holding the component sums, then the count, for each subspace and centroid."""
        num_subspaces, num_centroids, width = self.codebooks.shape
        return np.zeros((num_subspaces, num_centroids, width + 1), np.int64)

    def _sum_parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = self._no_totals()
        for _, subvectors, indexes, _ in self._assigned(batches):
            for subspace_totals, points, nearest in zip(
                totals, subvectors, indexes, strict=True
            ):
                np.add.at(
                    subspace_totals,
                    nearest,
                    np.column_stack([points, np.ones_like(nearest)]),
                )
        nonzero_indexes = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indexes, "total": totals.flat[nonzero_indexes]}
        )

    def _assigned(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each batch with its subvectors, nearest centroids and distances, all indexed by subspace and row."""
        codebooks = [Codebook(centroids) for centroids in self.codebooks]
        for batch in batches:
            subvectors = _split_subvectors(
                to_integer_matrix(batch["vector"], self.dimension, self.scale),
                len(codebooks),
            )
            assignments = [
                codebook.nearest(points)
                for codebook, points in zip(codebooks, subvectors, strict=True)
            ]
            yield batch, subvectors, *map(np.array, zip(*assignments, strict=True))


@dataclass(frozen=True)
class CompressedVectors:
    """Compression result. ``codes`` has ``vec_id``, ``dimension``, the passthrough columns, ``code`` and ``error``."""

    codes: DataFrame
    quantizers: dict[int, ProductQuantizer]


def compress_vectors(
    embeddings: DataFrame,
    *keep_cols: str,
    compression: QuantizationConfig = QuantizationConfig(),
) -> CompressedVectors:
    """Fit codebooks on all embeddings and encode them, passing ``keep_cols`` through.

    Rows whose vector is null or has a null or non-finite component are dropped; zero vectors are kept. Ties resolve to
    the lowest centroid index. Duplicate rows and null ids are included; during centroid initialization, null ids sort
    last and equal ids are ordered by vector. Each dimension has its own codebooks, and vectors that do not split evenly
    into subvectors are zero-padded. Other columns are ignored, and empty input gives no codes and no quantizers.
    """
    valid_df = filter_finite_vectors(
        embeddings, F.size("embedding").alias("dimension"), *map(F.col, keep_cols)
    )
    vectors = stage(repartition_if_small(valid_df, embeddings, "vec_id"))
    dfs_by_dimension = split_by_dimension(vectors)
    quantizers = {
        dimension: ProductQuantizer.fit(df, dimension, compression)
        for dimension, df in dfs_by_dimension.items()
    }
    empty_df = (
        vectors.limit(0).drop("vector").selectExpr("*", "X'' AS code", "0L AS error")
    )
    encoded_dfs = [
        quantizers[dimension].encode(df) for dimension, df in dfs_by_dimension.items()
    ]
    return CompressedVectors(
        stage(reduce(DataFrame.union, encoded_dfs, empty_df)), quantizers
    )


def _split_subvectors(points: np.ndarray, parts: int) -> np.ndarray:
    """Split rows into contiguous subvectors of equal length, indexed by subspace, row and component."""
    width = math.ceil(points.shape[1] / parts)
    padded = np.pad(points, ((0, 0), (0, parts * width - points.shape[1])))
    return np.ascontiguousarray(
        padded.reshape(len(points), parts, width).swapaxes(0, 1)
    )
