"""Classification metrics for any number of runs, folds or settings at once.

The input is a confusion table with ``label``, ``predicted`` and a ``pairs`` count, plus the grouping
columns ``by`` that identify each evaluation. Its rows need not be aggregated. The classes of an
evaluation are the union of its true and predicted classes, and division by zero yields 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wirekind.functions.sql import exprs

# Minimum macro F1 that a model should reach.
F1_THRESHOLD = 0.80

# Scores are compared at this many decimals so that floating-point summation order cannot affect the outcome.
SCORE_DECIMALS = 9

# Maps each F1 averaging method to its column in ``summary_metrics``.
F1_AVERAGES = {"macro": "macro_f1", "weighted": "weighted_f1", "micro": "accuracy"}


def rounded_score_sql(score: str) -> str:
    """Return SQL that rounds a score for ranking and comparison."""
    return f"round({score}, {SCORE_DECIMALS})"


def meets_threshold_sql(score: str, threshold: float = F1_THRESHOLD) -> str:
    """Return the SQL predicate for the quality gate. The threshold is inclusive."""
    return f"{rounded_score_sql(score)} >= {threshold!r}D"


def stddev_sql(score: str) -> str:
    """Return SQL for the population standard deviation of scores, reporting rounding noise as 0."""
    return f"if(stddev_pop({score}) < 1e-{SCORE_DECIMALS}, 0D, stddev_pop({score}))"


def confusion_counts(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per observed combination of true and predicted class."""
    return confusion.groupBy(*by, "label", "predicted").agg(
        *exprs("sum(pairs) AS pairs")
    )


def confusion_matrix(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each observed confusion matrix cell with its count and its share of the true class."""
    share_sql = f"pairs / sum(pairs) OVER (PARTITION BY {', '.join([*by, 'label'])}) AS share_of_label"
    return confusion_counts(confusion, by).selectExpr("*", share_sql)


def class_scores(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1, support and the number of ``correct`` predictions for each class."""
    unpivot_sql = """
        stack(2, label, pairs, 0L, if(label = predicted, pairs, 0L), predicted, 0L, pairs, 0L)
        AS (class_name, support, called, correct)"""
    return (
        confusion.selectExpr(*by, unpivot_sql)
        .groupBy(*by, "class_name")
        .agg(
            *exprs(
                "coalesce(try_divide(sum(correct), sum(called)), 0D) AS precision_score",
                "coalesce(try_divide(sum(correct), sum(support)), 0D) AS recall_score",
                "coalesce(try_divide(2 * sum(correct), sum(support) + sum(called)), 0D) AS f1_score",
                "sum(support) AS support",
                "sum(correct) AS correct",
            )
        )
    )


def summary_metrics(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each evaluation's row count, accuracy, macro and weighted averages, and lowest class F1 and recall."""
    return (
        class_scores(confusion, by)
        .groupBy(*by)
        .agg(
            *exprs(
                "sum(support) AS n_rows",
                "sum(correct) / sum(support) AS accuracy",
                "avg(precision_score) AS macro_precision",
                "avg(recall_score) AS macro_recall",
                "avg(f1_score) AS macro_f1",
                "sum(f1_score * support) / sum(support) AS weighted_f1",
                "min(f1_score) AS min_f1",
                "min(recall_score) AS min_recall",
            )
        )
    )


def classification_report(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per class, plus ``macro``, ``weighted`` and ``accuracy`` rows with an empty class name."""
    score_columns = ("precision_score", "recall_score", "f1_score")
    average_templates = {
        "macro": "avg({})",
        "weighted": "sum({} * support) / sum(support)",
        "accuracy": "sum(correct) / sum(support)",
    }
    summaries_sql = ", ".join(
        f"struct('{kind}' AS row_kind, {', '.join(f'{template.format(score)} AS {score}' for score in score_columns)})"
        for kind, template in average_templates.items()
    )
    per_class = class_scores(confusion, by)
    overall = (
        per_class.groupBy(*by)
        .agg(*exprs(f"array({summaries_sql}) AS summaries", "sum(support) AS support"))
        .selectExpr(*by, "inline(summaries)", "'' AS class_name", "support")
    )
    return per_class.selectExpr(
        *by, "'class' AS row_kind", "class_name", *score_columns, "support"
    ).unionByName(overall)


def quality_gate(
    confusion: DataFrame, by: Sequence[str] = (), threshold: float = F1_THRESHOLD
) -> DataFrame:
    """Return the macro, weighted and micro F1, and whether each meets ``threshold``."""
    stack_args = ", ".join(
        f"'{average}', {metric}" for average, metric in F1_AVERAGES.items()
    )
    scores = summary_metrics(confusion, by).selectExpr(
        *by, f"stack({len(F1_AVERAGES)}, {stack_args}) AS (average, f1)"
    )
    return scores.selectExpr("*", f"{meets_threshold_sql('f1', threshold)} AS passed")


def fold_summary(
    confusion: DataFrame, by: Sequence[str] = (), fold: str = "fold"
) -> DataFrame:
    """Return each metric's per-fold scores in fold order, with their mean and population standard deviation."""
    stack_args = ", ".join(f"'{metric}', {metric}" for metric in F1_AVERAGES.values())
    return (
        summary_metrics(confusion, [*by, fold])
        .selectExpr(
            *by, fold, f"stack({len(F1_AVERAGES)}, {stack_args}) AS (metric, score)"
        )
        .groupBy(*by, "metric")
        .agg(
            *exprs(
                "int(count(*)) AS folds",
                f"sort_array(collect_list(struct({fold}, score))).score AS fold_scores",
                "avg(score) AS mean_score",
                f"{stddev_sql('score')} AS std_score",
            )
        )
    )
