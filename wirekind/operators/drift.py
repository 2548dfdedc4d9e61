"""Feature distribution drift between two periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wirekind.functions.sql import exprs, literal, quoted
from wirekind.operators.joins import join_lookup
from wirekind.operators.ordering import with_running_total
from wirekind.schema import FEATURE_COLUMNS
from wirekind.scratch import stage

_GROUP_KEY = ["label", "feature"]


def compute_feature_drift(
    df: DataFrame, is_before: str, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Return both periods' packet counts and means, and the exact Kolmogorov-Smirnov ``distance``, per class and feature.

    ``is_before`` is a SQL predicate. The distance is the maximum difference between the periods' empirical CDFs, or
    null if either period is empty. Rows are pre-aggregated to counts per distinct value, and cumulative sums run
    over range partitions, so neither a large class nor a high-cardinality feature overloads a single task.
    """
    stack_args = ", ".join(
        f"{literal(name)}, double({quoted(name)})" for name in features
    )
    counts = stage(
        df.selectExpr(
            "label",
            f"{is_before} AS is_before",
            f"stack({len(features)}, {stack_args}) AS (feature, value)",
        )
        .groupBy(*_GROUP_KEY, "value")
        .agg(
            *exprs(
                "count_if(is_before) AS n_before", "count_if(NOT is_before) AS n_after"
            )
        )
        .repartitionByRange(*_GROUP_KEY, "value")
        .selectExpr("*", "spark_partition_id() AS value_range")
    )
    periods = ("before", "after")
    totals = counts.groupBy(*_GROUP_KEY).agg(
        *exprs(*[f"sum(n_{period}) AS packets_{period}" for period in periods]),
        *exprs(
            *[
                f"try_divide(sum(value * n_{period}), sum(n_{period})) AS mean_{period}"
                for period in periods
            ]
        ),
    )
    # Scaling to a common denominator keeps the arithmetic in integers, so identical distributions give exactly 0.
    scaled_diff = "CAST(n_before AS decimal(18)) * packets_after - CAST(n_after AS decimal(18)) * packets_before"
    cdf_diffs = with_running_total(
        join_lookup(counts, totals, _GROUP_KEY),
        _GROUP_KEY,
        "value_range",
        ["value"],
        scaled_diff,
        "gap",
    )
    distance = "try_divide(double(max(abs(gap))), double(packets_before) * packets_after) AS distance"
    means = [f"max(mean_{period}) AS mean_{period}" for period in periods]
    return cdf_diffs.groupBy(*_GROUP_KEY, "packets_before", "packets_after").agg(
        *exprs(*means, distance)
    )
