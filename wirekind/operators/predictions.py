"""Postprocess and summarize model predictions.

A table of model outputs has one row per packet with the ``predicted`` class, the model's ``classes`` and their
``probabilities``, which may be missing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wirekind.functions.probabilities import confidence, top_classes
from wirekind.functions.sql import exprs, literal
from wirekind.operators.labeling import with_label, with_sender_mac
from wirekind.operators.metrics import rounded_score_sql
from wirekind.schema import UNKNOWN_CLASS

# Predictions below this threshold are considered low-confidence.
MIN_CONFIDENCE = 0.5


def with_confidence(outputs: DataFrame) -> DataFrame:
    """Add ``confidence``: the highest class probability, or null if there are no valid probabilities."""
    return outputs.withColumn("confidence", confidence())


def reject_low_confidence(
    outputs: DataFrame,
    threshold: float | None,
    unknown_class: str = UNKNOWN_CLASS,
    confidence_sql: str = "confidence",
) -> DataFrame:
    """Add ``rejected``, true where ``confidence_sql`` is strictly below ``threshold``, and the final ``prediction``."""
    is_rejected = (
        "false"
        if threshold is None
        else f"coalesce({confidence_sql} < {threshold!r}D, false)"
    )
    return outputs.selectExpr(
        "*",
        f"{is_rejected} AS rejected",
        f"if({is_rejected}, {literal(unknown_class)}, predicted) AS prediction",
    )


def postprocess_predictions(
    outputs: DataFrame,
    threshold: float | None = None,
    top_k: int = 1,
    unknown_class: str = UNKNOWN_CLASS,
) -> DataFrame:
    """Add ``confidence``, ``rejected``, ``prediction`` and, if ``top_k`` is above 1, the ``topk`` array."""
    # A random forest's mean probability can miss the threshold by a rounding error, depending on tree order.
    predictions = reject_low_confidence(
        with_confidence(outputs),
        threshold,
        unknown_class,
        rounded_score_sql("confidence"),
    )
    return (
        predictions.withColumn("topk", top_classes(top_k)) if top_k > 1 else predictions
    )


def top_k_classes(outputs: DataFrame, key_columns: Sequence[str], k: int) -> DataFrame:
    """Explode each output with valid probabilities into one row for each of its ``k`` most probable classes."""
    return (
        outputs.withColumn("topk", top_classes(k))
        .selectExpr(*key_columns, "posexplode(topk) AS (place, entry)")
        .selectExpr(
            *key_columns, "place + 1 AS class_rank", "entry.label", "entry.prob"
        )
    )


def prediction_counts(
    outputs: DataFrame, by: Sequence[str], prediction_column: str = "predicted"
) -> DataFrame:
    """Count packets per predicted class, renamed to ``device_name``, and rank the classes by descending count."""
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY count DESC, device_name)"
    counts = (
        outputs.withColumnRenamed(prediction_column, "device_name")
        .groupBy(*by, "device_name")
        .count()
    )
    return counts.selectExpr("*", f"{rank_sql} AS count_position")


def inference_metrics(
    outputs: DataFrame, by: Sequence[str], prediction_column: str = "predicted"
) -> DataFrame:
    """Compute the mean ``confidence``, the number of rows scored and the number of distinct predicted classes."""
    return outputs.groupBy(*by).agg(
        *exprs(
            "avg(confidence) AS avg_confidence",
            "count(*) AS rows_scored",
            f"count(DISTINCT {prediction_column}) AS counts_rows",
        )
    )


def threshold_sweep(
    outputs: DataFrame, mapping: DataFrame, percents: Sequence[int] = range(0, 100, 10)
) -> DataFrame:
    """Compute, per model and threshold, the fraction of mapped senders' packets accepted and the accuracy on those.

    All thresholds are aggregated in a single pass; only the totals are exploded into rows.
    """
    threshold_counts_sql = ", ".join(
        f"""struct({percent:d} AS threshold_percent,
                   count_if(confidence >= {percent / 100!r}D) AS accepted,
                   count_if(confidence >= {percent / 100!r}D AND is_right) AS correct)"""
        for percent in percents
    )
    return (
        with_label(outputs.where("confidence IS NOT NULL"), mapping, "inner")
        .selectExpr("model_name", "confidence", "predicted = label AS is_right")
        .groupBy("model_name")
        .agg(*exprs("count(*) AS packets", f"array({threshold_counts_sql}) AS tallies"))
        .selectExpr("model_name", "packets", "inline(tallies)")
        .selectExpr(
            "model_name",
            "threshold_percent",
            "packets",
            "accepted",
            "correct",
            "accepted / packets AS coverage",
            "try_divide(correct, accepted) AS accuracy",
        )
    )


def predict_device_classes(outputs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compare each sender's most frequent predicted class with its inventory class. Ties go to the lowest class."""
    votes = (
        with_sender_mac(outputs.groupBy("eth_src", "predicted").count())
        .where("mac IS NOT NULL")
        .groupBy("mac", "predicted")
        .agg(*exprs("sum(count) AS votes"))
        .groupBy("mac")
        .agg(
            *exprs(
                "sum(votes) AS packets",
                "min_by(predicted, struct(-votes, predicted)) AS voted_class",
                "max(votes) / sum(votes) AS vote_share",
            )
        )
    )
    verdict_sql = """
        CASE WHEN inventory_label IS NULL THEN 'unlisted'
             WHEN inventory_label = voted_class THEN 'agrees'
             ELSE 'differs' END AS verdict"""
    return votes.join(
        mapping.selectExpr("mac", "label AS inventory_label"), "mac", "left"
    ).selectExpr("*", verdict_sql)
