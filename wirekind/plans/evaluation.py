"""Queries on the recorded predictions and hyperparameter searches of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from wirekind.operators import metrics
from wirekind.plans import inputs
from wirekind.scratch import new_scratch_path
from wirekind.sources.tables import read_table
from wirekind.tracking import reports


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's test rows by true and predicted class."""
    return metrics.confusion_matrix(
        _read_holdout_phase(spark, folder, "test"), ["run_id"]
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with their averages, for each run's test rows."""
    return metrics.classification_report(
        _read_holdout_phase(spark, folder, "test"), ["run_id"]
    )


def evaluation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run's test metrics in one row, including its worst-performing class."""
    return metrics.summary_metrics(
        _read_holdout_phase(spark, folder, "test"), ["run_id"]
    ).withColumnRenamed("n_rows", "n_test")


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check every attempt's validation F1 against the threshold, for each averaging method."""
    attempts = _read_holdout_phase(spark, folder, "val").withColumnRenamed(
        "round_no", "attempt"
    )
    return metrics.quality_gate(attempts, ["run_id", "attempt"])


def cross_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the mean and spread of each run's cross-validation scores across folds."""
    return metrics.fold_summary(
        _read_holdout_phase(spark, folder, "cv"), ["run_id"], fold="round_no"
    ).drop("fold_scores")


def best_attempt(spark: SparkSession, folder: str) -> DataFrame:
    """Select each run's best attempt by validation macro F1."""
    return reports.best_attempts(inputs.holdout(spark, folder))


def search_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the candidates of each hyperparameter search by mean cross-validation score."""
    return reports.search_leaderboard(
        read_table(spark, folder, "search_trials").distinct()
    )


def training_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run in one row: model name, test score, quality gate result and best parameters."""
    return reports.training_summary(
        inputs.holdout(spark, folder), read_table(spark, folder, "run_events")
    )


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write each run's report of parameters, cross-validation, test metrics and class scores, and read it back."""
    events = read_table(spark, folder, "run_events")
    return reports.write_evaluation_report(
        inputs.holdout(spark, folder), events, new_scratch_path(spark, "reports")
    )


def _read_holdout_phase(spark: SparkSession, folder: str, phase: str) -> DataFrame:
    return reports.in_phase(inputs.holdout(spark, folder), phase)
