"""Execution tuning helpers for Spark plans. None of them affects query results."""

from pyspark.sql import Column, DataFrame

# Below roughly this much input per core, a scan leaves cores idle and shuffle cost is negligible.
_SMALL_BYTES_PER_CORE = 4 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins: the input file size, or more if a join may add rows."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough that scanning it would leave cores idle."""
    return (
        estimate_size_bytes(df)
        < df.sparkSession.sparkContext.defaultParallelism * _SMALL_BYTES_PER_CORE
    )


def repartition_if_small(
    df: DataFrame, source_df: DataFrame, *keys: str | Column
) -> DataFrame:
    """Repartition ``df`` across all cores before expensive work if the scan of ``source_df`` is too small to use them."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
        if is_small(source_df)
        else df
    )


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Start a new whole-stage codegen method for downstream operators, without a shuffle.

    The JVM does not JIT-compile methods over 8,000 bytes, which makes one very wide projection three times slower.
    """
    return df.coalesce(1 << 24)
