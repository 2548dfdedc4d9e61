"""Streaming tables that do not depend on arrival order: labelled packets, devices and hourly predictions.

Late rows are never dropped, and deduplication has no time limit. Totals are Spark streaming aggregations,
and each micro-batch writes only the rows it updated. The device mapping is computed once, when a stream starts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wirekind.functions.sql import exprs
from wirekind.functions.times import truncate_epoch
from wirekind.operators.labeling import label_packets
from wirekind.operators.predictions import MIN_CONFIDENCE, with_confidence
from wirekind.operators.profiles import filter_valid_mac_packets
from wirekind.schema import FRAME_KEY, OUTPUT_KEY
from wirekind.scratch import stage
from wirekind.sources.store import Commit, Table, TableStore
from wirekind.streaming.repeats import deduplicate_stream
from wirekind.streaming.runner import start_stream, get_rocksdb_settings
from wirekind.streaming.state import without_close_copies

LABELLED_PACKETS = Table("labelled_packets")
DEVICES = Table("devices", key=("mac",))
PREDICTION_WINDOWS = Table(
    "prediction_windows", key=("model_name", "window_start", "device_name")
)


def start_labelling(
    frames: DataFrame,
    mapping: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Label packets whose sender is in ``mapping`` and append them to ``LABELLED_PACKETS``."""
    packets = deduplicate_stream(
        label_packets(frames.drop("arrived_at"), stage(mapping)), FRAME_KEY
    )
    return start_stream(
        packets,
        store,
        lambda batch_df, commit: commit.append(LABELLED_PACKETS, batch_df),
        interval,
    )


def start_device_tracking(
    frames: DataFrame,
    mapping: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each sender's class, traffic totals, first and last seen times, and latest IP into ``DEVICES``."""
    mapping = stage(mapping.select("mac", "label"))

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        latest_exprs = (
            "latest.frame_time_epoch AS last_seen",
            "latest.ip_src AS last_ip",
        )
        labelled = batch_df.join(mapping, "mac", "left")
        commit.append(
            DEVICES,
            labelled.selectExpr(
                "mac", "label", "packets", "total_bytes", "first_seen", *latest_exprs
            ),
        )

    packets = filter_valid_mac_packets(frames).selectExpr(
        *FRAME_KEY, "mac", "frame_time_epoch", "frame_len", "ip_src"
    )
    agg_exprs = exprs(
        "count(*) AS packets",
        "sum(frame_len) AS total_bytes",
        "min(frame_time_epoch) AS first_seen",
        "max(struct(frame_time_epoch, source_file, frame_number, ip_src)) AS latest",
    )
    devices = deduplicate_stream(packets, FRAME_KEY).groupBy("mac").agg(*agg_exprs)
    return start_stream(devices, store, write_batch, interval, "update")


def start_prediction_windows(
    outputs: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert prediction metrics per model, UTC hour and class into ``PREDICTION_WINDOWS``.

    The metrics are packet count, mean confidence and low-confidence count. Outputs without a timestamp are excluded.
    Scoring runs are numerous and mostly short, and the bitmaps in ``deduplicate_stream`` would cost one Python call
    per run, so this uses Spark's ``dropDuplicates`` instead and keeps its keys in RocksDB.
    """

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.append(PREDICTION_WINDOWS, batch_df)

    predictions = with_confidence(outputs.where("frame_time_epoch IS NOT NULL"))
    hour_start = truncate_epoch("frame_time_epoch", 3600).alias("hour_start")
    agg_exprs = exprs(
        "count(*) AS packets",
        "avg(confidence) AS avg_confidence",
        f"count_if(confidence < {MIN_CONFIDENCE!r}D) AS unsure_packets",
    )
    windows = (
        without_close_copies(
            predictions.select(
                *OUTPUT_KEY, "model_name", hour_start, "predicted", "confidence"
            )
        )
        .dropDuplicates(list(OUTPUT_KEY))
        .groupBy(
            "model_name",
            *exprs(
                "timestamp_seconds(hour_start) AS window_start",
                "predicted AS device_name",
            ),
        )
        .agg(*agg_exprs)
    )
    return start_stream(
        windows,
        store,
        write_batch,
        interval,
        "update",
        get_rocksdb_settings(outputs.sparkSession),
    )
