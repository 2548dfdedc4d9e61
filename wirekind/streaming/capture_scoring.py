"""Classify captures as their files arrive. Captures are independent, so no state is kept between batches.

The model version is pinned when a store is first used and persists across restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wirekind import scratch
from wirekind.jobs.classify import capture_predictions
from wirekind.jobs.decode import Decoded
from wirekind.operators.predictions import inference_metrics, prediction_counts
from wirekind.sources.captures import IS_CAPTURE
from wirekind.sources.files import require_existing_path, list_files
from wirekind.sources.store import Commit, Table, TableStore, retry_on_conflict
from wirekind.streaming.runner import start_stream
from wirekind.tracking.registry import ModelRegistry, RegisteredModel, find_version

PREDICTIONS = Table("predictions")
BATCH_COUNTS = Table("batch_counts")
BATCH_METRICS = Table("batch_metrics")
CAPTURE_AUDIT = Table("capture_audit")


def start_capture_scoring(
    files: DataFrame,
    registry: ModelRegistry,
    model_name: str,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Score a stream of captures into ``PREDICTIONS``, writing counts, metrics and audit records for each batch."""
    model = get_pinned_model(registry, model_name, store)
    return start_stream(
        files.where(IS_CAPTURE),
        store,
        lambda batch_df, commit: _score_batch(batch_df, model, commit),
        interval,
    )


def watch_folder(
    path: str, model: RegisteredModel, store: TableStore, interval: str
) -> StreamingQuery:
    """Run ``score_new_captures`` every ``interval`` until ``stop()`` is called on the returned query.

    Spark's file source would skip empty files and names that start with an underscore or a dot. The stream
    therefore only acts as a timer, and each trigger lists the directory as a batch job would.
    """
    spark = store.spark
    require_existing_path(spark, path)
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    writer = rate_stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: score_new_captures(path, model, store)
    )
    return writer.trigger(processingTime=interval).start(
        checkpointLocation=scratch.new_scratch_path(spark, "ticks")
    )


@retry_on_conflict
def score_new_captures(path: str, model: RegisteredModel, store: TableStore) -> None:
    """Score the captures under ``path`` that are not yet in the audit table, as one batch.

    Files must be fully written before they are moved into the directory.
    """

    def get_unscored_captures() -> DataFrame:
        return (
            captures.join(store.read(CAPTURE_AUDIT), "source_file", "anti")
            if store.has(CAPTURE_AUDIT)
            else captures
        )

    with scratch.scope():
        captures = (
            list_files(store.spark, path)
            .withColumnRenamed("relative_path", "source_file")
            .where(IS_CAPTURE)
        )
        if not get_unscored_captures().isEmpty():
            with store.commit() as commit:
                _score_batch(scratch.stage(get_unscored_captures()), model, commit)


def get_pinned_model(
    registry: ModelRegistry, name: str, store: TableStore
) -> RegisteredModel:
    """Load the model version pinned to ``store``. A new store pins the registry's preferred version."""
    pinned_name, version = store.pinned(
        "model", lambda: [name, find_version(registry.entries(), name).model_version]
    )
    if pinned_name != name:
        raise ValueError(
            f"The stream in {store.path} scores with {pinned_name!r}, not {name!r}."
        )
    return registry.load(name, version=version)


def _score_batch(captures: DataFrame, model: RegisteredModel, commit: Commit) -> None:
    decoded = Decoded(scratch.stage(Decoded.of(captures).rows, commit.spark))
    predictions = commit.append(
        PREDICTIONS, capture_predictions(decoded.frames(), model)
    )
    reports = {
        BATCH_COUNTS: prediction_counts(predictions, ["model_name"], "prediction"),
        BATCH_METRICS: inference_metrics(predictions, ["model_name"], "prediction"),
        CAPTURE_AUDIT: decoded.audit(),
    }
    for table, report in reports.items():
        commit.append(table, report.selectExpr(f"{commit.number}L AS batch_no", "*"))
