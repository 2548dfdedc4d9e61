"""Helpers for scanning a staged index in place, using bounded query batches and growing waves of shards."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of each wave of shards relative to all previous waves combined.
_WAVE_GROWTH_FACTOR = 8


def iter_query_batches(
    queries: DataFrame, key_col: str, batch_size: int
) -> Iterator[pa.Table]:
    """Yield batches of at most ``batch_size`` queries, using keyset pagination on the unique ``key_col``."""
    remaining = queries
    while len(batch := remaining.orderBy(key_col).limit(batch_size).toArrow()):
        yield batch
        if len(batch) < batch_size:
            return
        remaining = queries.where(F.col(key_col) > batch[key_col][-1].as_py())


def iter_shard_waves(index: DataFrame, shards: int) -> Iterator[DataFrame]:
    """Yield the index in exponentially growing ``shard`` ranges, starting with one shard per core.

    If each wave uses the k-th scores from previous waves as thresholds, few of its rows qualify. The number of
    shuffled candidates then grows logarithmically rather than linearly with the index size.
    """
    start = 0
    stop = index.sparkSession.sparkContext.defaultParallelism
    while start < shards:
        yield index.where(f"shard >= {start} AND shard < {stop}")
        start = stop
        stop = stop * (1 + _WAVE_GROWTH_FACTOR)
