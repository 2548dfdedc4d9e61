"""Compare several models on the same labelled rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wirekind.functions.sql import exprs, literal
from wirekind.models.base import Classifier
from wirekind.operators.metrics import (
    F1_THRESHOLD,
    meets_threshold_sql,
    summary_metrics,
)
from wirekind.scratch import stage


def compare_versions(
    df: DataFrame,
    models: Mapping[str, Classifier],
    baseline: str,
    threshold: float = F1_THRESHOLD,
) -> DataFrame:
    """Return each model version's metrics, mean confidence and number of predictions that differ from the baseline.

    All versions are scored in a single pass, so the input is read once and the predictions need no join.
    """
    scored_df = df.selectExpr(
        "*",
        "CAST(map() AS map<string, struct<predicted string, confidence double>>) AS outputs",
    )
    for version, model in models.items():
        output_sql = f"map({literal(version)}, struct(predicted, array_max(probabilities) AS confidence))"
        scored_df = model.score(scored_df).selectExpr(
            *df.columns, f"map_concat(outputs, {output_sql}) AS outputs"
        )
    confusion_df = stage(
        scored_df.selectExpr(
            "label",
            f"outputs[{literal(baseline)}].predicted AS by_baseline",
            "explode(outputs)",
        )
        .selectExpr("key AS model_version", "label", "by_baseline", "value.*")
        .groupBy("model_version", "label", "predicted")
        .agg(
            *exprs(
                "count(*) AS pairs",
                "sum(confidence) AS confidence",
                "sum(int(predicted != by_baseline)) AS changed",
            )
        )
    )
    totals_df = confusion_df.groupBy("model_version").agg(
        *exprs(
            "sum(confidence) / sum(pairs) AS avg_confidence", "sum(changed) AS changed"
        )
    )
    return (
        summary_metrics(confusion_df, ["model_version"])
        .join(totals_df, "model_version")
        .selectExpr(
            "model_version",
            "n_rows AS packets",
            "accuracy",
            "macro_f1",
            "avg_confidence",
            f"{meets_threshold_sql('macro_f1', threshold)} AS passed",
            "changed",
        )
    )
