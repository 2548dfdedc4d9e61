"""Class counts and the weights, label indexes and balancing caps derived from them."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wirekind.errors import InputError
from wirekind.functions.sql import exprs, literal, quoted

# One entry per class is collected to the driver and sent to every task. A column with higher cardinality is
# rejected as a label column. Override with the session config ``spark.wirekind.maxClasses``.
MAX_CLASSES = 10_000


def class_counts(rows: DataFrame, label: str = "label") -> DataFrame:
    """Return ``(label, packets)`` for each class, excluding rows with a null label."""
    if label not in rows.columns:
        raise InputError(f"The rows have no label column {label!r}.")
    return (
        rows.where(f"{quoted(label)} IS NOT NULL")
        .groupBy(quoted(label))
        .count()
        .toDF("label", "packets")
    )


def class_sizes(rows: DataFrame, label: str = "label") -> dict[str, int]:
    """Collect the row count of each class, sorted by label in code point order."""
    max_classes = int(
        rows.sparkSession.conf.get("spark.wirekind.maxClasses", str(MAX_CLASSES))
    )
    counts = class_counts(rows, label).limit(max_classes + 1).collect()
    if len(counts) > max_classes:
        raise InputError(
            f"The column {label!r} has over {max_classes} distinct values; see spark.wirekind.maxClasses."
        )
    return dict(sorted(counts))


def with_class_values(
    rows: DataFrame,
    values_by_class: Mapping[str, Sequence],
    schema: str,
    label: str = "label",
) -> DataFrame:
    """Add the columns in ``schema`` by looking up each row's label in ``values_by_class``.

    The lookup table is embedded in the plan as a single literal, which avoids a join.
    """
    field_names = StructType.fromDDL(schema).names
    lookup_json = json.dumps(
        {
            name: dict(zip(field_names, values, strict=True))
            for name, values in values_by_class.items()
        }
    )
    lookup_sql = f"try_element_at(from_json({literal(lookup_json)}, 'map<string, struct<{schema}>>'), {quoted(label)})"
    return rows.selectExpr("*", f"{lookup_sql} AS _entry").selectExpr(
        "* EXCEPT (_entry)", "_entry.*"
    )


def class_distribution(rows: DataFrame) -> DataFrame:
    """Return each class's size and ascending size rank, along with the minimum and maximum class sizes."""
    return class_counts(rows).selectExpr(
        "*",
        "min(packets) OVER () AS min_packets",
        "max(packets) OVER () AS max_packets",
        "row_number() OVER (ORDER BY packets, label) AS size_position",
    )


def compute_balanced_weights(sizes: Mapping[str, int]) -> dict[str, float]:
    """Return per-class row weights that give every class equal total weight and sum to the row count over all rows."""
    total = sum(sizes.values())
    return {name: total / (len(sizes) * size) for name, size in sizes.items()}


def with_class_weights(rows: DataFrame) -> DataFrame:
    weights = compute_balanced_weights(class_sizes(rows))
    return with_class_values(
        rows, {name: [weight] for name, weight in weights.items()}, "weight double"
    )


def with_label_index(rows: DataFrame, classes: Sequence[str]) -> DataFrame:
    return with_class_values(
        rows, {name: [index] for index, name in enumerate(classes)}, "label_index int"
    )


def resolve_cap_multiplier(method: str, multiplier: float) -> float:
    """Return the size cap as a multiple of the smallest class: ``multiplier`` for ``value``, 1 for ``all``."""
    if method not in ("value", "all"):
        raise ValueError(f"Unknown balancing method {method!r}; use 'value' or 'all'.")
    if not multiplier > 0:
        raise ValueError("The balancing multiplier must be positive.")
    return multiplier if method == "value" else 1.0


def balance_report(
    rows: DataFrame, methods: Sequence[str] = ("value", "all"), multiplier: float = 2.0
) -> DataFrame:
    """Report how many rows each balancing method would remove per class. Totals have an empty label."""
    caps_sql = ", ".join(
        f"'{method}', floor(smallest * {resolve_cap_multiplier(method, multiplier)!r}D)"
        for method in methods
    )
    return (
        class_counts(rows)
        .selectExpr("*", "min(packets) OVER () AS smallest")
        .selectExpr(
            "label", "packets", f"stack({len(methods)}, {caps_sql}) AS (method, cap)"
        )
        .groupingSets([["method", "label"], ["method"]], "method", "label")
        .agg(
            *exprs(
                "sum(packets) AS rows_before", "sum(least(packets, cap)) AS rows_after"
            )
        )
        .selectExpr(
            "method",
            "coalesce(label, '') AS label",
            "rows_before",
            "rows_after",
            "rows_before - rows_after AS rows_removed",
            "100D * (rows_before - rows_after) / rows_before AS percent_removed",
        )
    )
