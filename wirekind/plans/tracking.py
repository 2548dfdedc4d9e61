"""Queries on the run log, the model registry and the scoring history."""

from pyspark.sql import DataFrame, SparkSession

from wirekind.plans import inputs
from wirekind.plans.scoring import inference_metrics
from wirekind.scratch import new_scratch_path
from wirekind.sources.csv import write_csv
from wirekind.sources.tables import read_table
from wirekind.tracking import registry
from wirekind.tracking.history import history_rows
from wirekind.tracking.run_log import get_latest_values


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append all run events to the run log, and return the latest value of every parameter, metric and tag."""
    log = inputs.create_workspace(spark).run_log
    log.append(read_table(spark, folder, "run_events"))
    return get_latest_values(log.events())


def model_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List all registered models with their versions, stages and tags, and write the sorted model names to CSV."""
    registry_df = read_table(spark, folder, "model_registry")
    write_csv(
        registry.list_model_names(registry_df), new_scratch_path(spark, "model-names")
    )
    return registry.build_catalog(registry_df)


def resolve_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the version to load for each model: Production if there is one, otherwise the latest version."""
    return registry.resolve_versions(read_table(spark, folder, "model_registry"))


def inference_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append one timestamped row of metrics per scoring run to the history, and read it back."""
    history = inputs.create_workspace(spark).history
    history.append(
        history_rows(
            inference_metrics(spark, folder), read_table(spark, folder, "run_events")
        )
    )
    return history.rows()
