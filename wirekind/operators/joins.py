"""Many-to-one lookup joins that handle skewed join keys."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType

from wirekind.functions.sql import literal, quoted
from wirekind.operators.execution import estimate_size_bytes
from wirekind.scratch import stage

# Maximum uncompressed size at which a staged lookup table is broadcast.
MAX_BROADCAST_BYTES = 128 << 20

# Maximum number of hot keys to salt. Any key outside this limit accounts for under 0.1% of the rows.
MAX_HOT_KEYS = 1000
STREAM_SALT_BUCKETS = 32

# Maximum number of key values to push down into a scan filter.
MAX_PUSHDOWN_VALUES = 2000

# Fraction of rows sampled to detect hot keys. It affects only the partitioning, never the result.
_SKEW_SAMPLE_FRACTION = 0.02


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    A lookup within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast directly. Otherwise it is staged
    and measured first. If it exceeds ``MAX_BROADCAST_BYTES``, or broadcasts are disabled for the session,
    this falls back to a salted shuffle join that spreads hot keys across tasks.
    """
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_size_bytes(lookup) > broadcast_threshold:
        lookup, size_bytes = _stage_and_estimate_size(lookup)
        if broadcast_threshold < 0 or size_bytes > MAX_BROADCAST_BYTES:
            return salted_join(rows, lookup, on, how)
    return rows.join(F.broadcast(lookup), on, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts each hot key, including null, in proportion to its share of the rows.

    A stream cannot be sampled for hot keys, so every key is salted into ``STREAM_SALT_BUCKETS`` buckets.
    """
    key_hash = F.xxhash64(*on)
    hot_keys = None if rows.isStreaming else _find_hot_keys(rows, key_hash)

    def with_salt_count(df: DataFrame) -> DataFrame:
        if hot_keys is None:
            return df.withColumn("_salts", F.lit(STREAM_SALT_BUCKETS))
        return (
            df.withColumn("_key", key_hash).join(hot_keys, "_key", "left").drop("_key")
        )

    salt_count = F.coalesce("_salts", F.lit(1))
    atomic_fields = [
        field for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    row_hash = F.xxhash64(
        *[
            quoted(field.name)
            for field in atomic_fields
            if field.dataType != BinaryType()
        ]
    )
    salted_rows = with_salt_count(rows).withColumn(
        "_salt", F.pmod(row_hash, salt_count)
    )
    salted_lookup = with_salt_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted_rows.drop("_salts")
        .join(salted_lookup.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching the distinct ``keys``, whose first column must hold non-null strings or integers.

    A join alone would scan all of ``rows``. If the first key column has low cardinality, its values are pushed
    down as a scan filter so that Parquet can skip row groups and pages with no matches.
    """
    first_column = quoted(keys.columns[0])
    distinct_values = keys.select(first_column).distinct().take(MAX_PUSHDOWN_VALUES + 1)
    literals = [
        literal(value) if isinstance(value, str) else f"{value:d}L"
        for (value,) in distinct_values
    ]
    if len(literals) <= MAX_PUSHDOWN_VALUES:
        rows = rows.where(
            f"{first_column} IN ({', '.join(literals)})" if literals else "false"
        )
        if len(keys.columns) == 1:
            return rows
    return join_lookup(rows, keys, keys.columns, "left_semi")


def _find_hot_keys(rows: DataFrame, key: Column) -> DataFrame:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        rows.sample(_SKEW_SAMPLE_FRACTION, seed=0).groupBy(key.alias("_key")).count()
    )
    row_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    hot_keys = key_counts.select(
        "_key", F.ceil(row_fraction * num_partitions * 8).alias("_salts")
    ).where("_salts > 1")
    # Stage the result so that both sides of the join see the same hot keys even if a task is retried.
    return F.broadcast(stage(hot_keys.orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS)))


def _stage_and_estimate_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the staged DataFrame and a conservative memory estimate: its JSON size plus hash table overhead."""
    observation = Observation()
    staged = stage(
        df.observe(
            observation, F.expr("sum(octet_length(to_json(struct(*))) + 64) AS bytes")
        )
    )
    return staged, observation.get.get("bytes") or 0
