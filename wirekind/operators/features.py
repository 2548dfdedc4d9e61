"""Derive the 28 model features from packet fields."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirekind.functions import protocols
from wirekind.functions.sql import quoted
from wirekind.schema import CONTEXT_COLUMNS, EXPORT_KEY, FEATURE_COLUMNS, FRAME_KEY

# Sentinel for missing values.
FILL_VALUE = -1

# A null label must not become a class. Keys are never null, and rewriting one makes Spark lose its partitioning.
_FILL_EXCLUDED_COLUMNS = ("label", "frame_block", *FRAME_KEY, *EXPORT_KEY)


def missing_count_aggregates(packets: DataFrame) -> list[Column]:
    """Return one aggregate per column that counts its nulls and NaNs, aliased to the column name."""
    counts = []
    for name, dtype in packets.dtypes:
        value_sql = (
            f"nanvl({quoted(name)}, NULL)"
            if dtype in ("float", "double")
            else quoted(name)
        )
        counts.append(F.expr(f"count(*) - count({value_sql}) AS {quoted(name)}"))
    return counts


def null_profile(packets: DataFrame) -> DataFrame:
    """Return the missing-value count and total packet count for each column that has missing values."""
    return (
        packets.agg(F.expr("count(*) AS _packets"), *missing_count_aggregates(packets))
        .unpivot("_packets", None, "column_name", "null_count")
        .where("null_count > 0")
        .selectExpr("column_name", "null_count", "_packets AS packets")
    )


def fill_missing(packets: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Fill missing numeric values with -1 and missing strings with ``"-1"``, except in the ``exclude`` columns."""
    columns = [quoted(name) for name in packets.columns if name not in exclude]
    return packets.fillna(FILL_VALUE, columns).fillna(str(FILL_VALUE), columns)


def encode_protocol_number(packets: DataFrame, column: str = "ip_proto") -> DataFrame:
    """Replace the protocol number with ``is_icmp``, ``is_igmp``, ``is_tcp`` and ``is_udp``."""
    return packets.withColumns(protocols.protocol_indicators(column)).drop(column)


def encode_tcp_flags(packets: DataFrame, column: str = "tcp_flags") -> DataFrame:
    """Replace the TCP flags with one indicator per flag. If ``column`` is absent, missing indicators default to 0."""
    if column not in packets.columns:
        missing_flags = [
            name for name in protocols.TCP_FLAG_BITS if name not in packets.columns
        ]
        return packets.selectExpr("*", *[f"0Y AS {name}" for name in missing_flags])
    parsed = packets.withColumn(column, protocols.parse_tcp_flags(column))
    return parsed.withColumns(protocols.tcp_flag_indicators(column)).drop(column)


def encode_protocol_stack(
    packets: DataFrame, column: str = "frame_protocols"
) -> DataFrame:
    """Replace the protocol stack with ``is_ssdp``, ``is_tls``, ``is_dns`` and ``is_icmp`` (all 0 if it is absent)."""
    tokens = (
        protocols.normalize_protocol_stack(column)
        if column in packets.columns
        else F.lit("")
    )
    return (
        packets.withColumn(column, tokens)
        .withColumns(protocols.stack_indicators(column))
        .drop(column)
    )


def encode_packets(packets: DataFrame) -> DataFrame:
    """Replace the three protocol columns with the 13 indicators. The protocol stack takes precedence for ``is_icmp``."""
    return encode_protocol_stack(encode_tcp_flags(encode_protocol_number(packets)))


def with_features(packets: DataFrame, fill_tcp_flags: bool = True) -> DataFrame:
    """Fill missing values, then encode the protocol columns. The input must already have the gap columns.

    The fill value has every bit set, so a packet without TCP flags gets all six flag indicators set. Saved
    models depend on this; pass ``fill_tcp_flags=False`` to get zeros instead.
    """
    exclude = (
        _FILL_EXCLUDED_COLUMNS
        if fill_tcp_flags
        else (*_FILL_EXCLUDED_COLUMNS, "tcp_flags")
    )
    return encode_packets(fill_missing(packets, exclude))


def split_context(
    df: DataFrame, key: Sequence[str], context: str | Sequence[str] = CONTEXT_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into its available context columns and the remaining columns, keeping ``key`` in both."""
    context_columns = [
        name
        for name in ([context] if isinstance(context, str) else context)
        if name in df.columns
    ]
    return df.selectExpr(*map(quoted, [*key, *context_columns])), df.drop(
        *context_columns
    )


def feature_array(features: Sequence[str] = FEATURE_COLUMNS) -> Column:
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in features)})")


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and population standard deviations, stored to standardize other data consistently."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> "Scaler":
        columns = [quoted(name) for name in features]
        means_sql = ", ".join(f"coalesce(avg({column}), 0D)" for column in columns)
        stddevs_sql = ", ".join(
            f"coalesce(stddev_pop({column}), 0D)" for column in columns
        )
        stats = df.selectExpr(f"array({means_sql})", f"array({stddevs_sql})").first()
        # Floating-point error can give a constant feature a tiny nonzero standard deviation relative to its mean.
        stddevs = [
            0.0 if stddev <= 1e-14 * abs(mean) else stddev
            for mean, stddev in zip(*stats)
        ]
        return cls(list(features), stats[0], stddevs)

    def scaled(self) -> Column:
        """Return the features as an array of z-scores, using 0 for features that were constant during fitting."""
        z_scores = [
            f"({quoted(name)} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
            for name, mean, stddev in zip(
                self.features, self.means, self.deviations, strict=True
            )
        ]
        return F.expr(f"array({', '.join(z_scores)})")
