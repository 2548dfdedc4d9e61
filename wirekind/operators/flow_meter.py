"""The full flow meter feature set (based on Draper-Gil et al., 2016) for the flows defined in ``flows``.

Sizes are bytes on the wire, except in the payload and bulk features. Times are in seconds. Standard deviations use
the population formula. Statistics over empty sets and rates over zero durations default to 0.
"""

from pyspark.sql import DataFrame

from wirekind.functions.sql import exprs
from wirekind.operators import flows
from wirekind.operators.flows import FLOW_KEY, IDLE_TIMEOUT_SECONDS
from wirekind.operators.ordering import with_previous_values
from wirekind.schema import TCP
from wirekind.scratch import stage

# A gap longer than these timeouts ends a subflow, a bulk transfer and an active period, respectively.
SUBFLOW_TIMEOUT_SECONDS = 1
BULK_TIMEOUT_SECONDS = 1
ACTIVITY_TIMEOUT_SECONDS = 5

# Minimum number of consecutive payload packets in one direction that counts as a bulk transfer.
MIN_BULK_PACKETS = 4

_DIRECTION_FILTERS = {"fwd": "is_forward", "bwd": "NOT is_forward"}
_PACKET_ORDER = ("frame_time_epoch", "frame_number")


def flow_meter_features(
    frames: DataFrame, idle_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Return the ``packet_flows`` columns plus size, timing, flag, subflow, bulk, active and idle features."""
    extra_columns = ["flag_bits", "tcp_window_size_value"]
    sliced = flows.assign_time_slices(
        flows.with_flag_bits(frames), idle_seconds, extra_columns
    )
    packets = stage(
        _with_lag_features(stage(flows.with_flow_columns(sliced, idle_seconds)))
    )
    join_key = list(FLOW_KEY)
    bulk_features = _aggregate_bulk_features(packets)
    return (
        flows.spans_to_flows(
            flows.merge_spans(flows.aggregate_packet_spans(packets), idle_seconds)
        )
        .join(_aggregate_packet_features(packets), join_key)
        .join(_aggregate_active_features(packets), join_key)
        .join(bulk_features, join_key, "left")
        .fillna(0, [name for name in bulk_features.columns if name not in join_key])
    )


def _with_lag_features(packets: DataFrame) -> DataFrame:
    """Add each packet's per-direction inter-arrival time, active period ID, and whether it starts a payload run."""
    period_start = (
        f"if(gap IS NULL OR gap > {ACTIVITY_TIMEOUT_SECONDS}, frame_number, NULL)"
    )
    lag_exprs = {
        "last_fwd": "if(is_forward, frame_time_epoch, NULL)",
        "last_bwd": "if(is_forward, NULL, frame_time_epoch)",
        "last_payload": "if(payload_len > 0, struct(frame_time_epoch, is_forward), NULL)",
        "last_period": period_start,
    }
    continues_run = f"last_payload.is_forward = is_forward AND frame_time_epoch - last_payload.frame_time_epoch <= {BULK_TIMEOUT_SECONDS}"
    return with_previous_values(
        packets, FLOW_KEY, "time_slice", _PACKET_ORDER, lag_exprs
    ).selectExpr(
        *packets.columns,
        "double(frame_time_epoch - if(is_forward, last_fwd, last_bwd)) AS direction_gap",
        f"coalesce({period_start}, last_period) AS active_period",
        f"NOT coalesce({continues_run}, false) AS opens_run",
    )


def _statistics(prefix: str, value_sql: str) -> list[str]:
    functions = {"min": "min", "max": "max", "mean": "avg", "std": "stddev_pop"}
    return [
        f"coalesce({function}({value_sql}), 0) AS {prefix}_{suffix}"
        for suffix, function in functions.items()
    ]


def _aggregate_packet_features(packets: DataFrame) -> DataFrame:
    duration = "double(max(frame_time_epoch) - min(frame_time_epoch))"
    subflow_count = f"(1 + count_if(gap > {SUBFLOW_TIMEOUT_SECONDS}))"
    features = [
        f"coalesce(try_divide(sum(frame_len), {duration}), 0) AS byte_rate",
        f"coalesce(try_divide(count(*), {duration}), 0) AS packet_rate",
        "count_if(NOT is_forward) / count_if(is_forward) AS down_up_ratio",
        *_statistics("len", "frame_len"),
        *_statistics("gap", "gap"),
        *_statistics("idle", f"if(gap > {ACTIVITY_TIMEOUT_SECONDS}, gap, NULL)"),
        *[
            f"{flows.flag_count_sql(flag)} AS {flag}_packets"
            for flag in ("fin", "syn", "rst", "psh", "ack", "urg")
        ],
        f"{subflow_count} AS subflows",
    ]
    for direction, condition in _DIRECTION_FILTERS.items():
        tcp_sort_key = f"if({condition} AND ip_proto = {TCP}, struct({', '.join(_PACKET_ORDER)}), NULL)"
        features += [
            f"coalesce(try_divide(count_if({condition}), {duration}), 0) AS {direction}_packet_rate",
            *_statistics(f"{direction}_len", f"if({condition}, frame_len, NULL)"),
            *_statistics(f"{direction}_gap", f"if({condition}, direction_gap, NULL)"),
            f"coalesce(sum(if({condition}, direction_gap, NULL)), 0) AS {direction}_gap_total",
            f"coalesce(sum(if({condition}, header_len, NULL)), 0) AS {direction}_header_bytes",
            f"coalesce(sum(if({condition}, payload_len, NULL)), 0) AS {direction}_payload_bytes",
            f"count_if({condition} AND payload_len > 0) AS {direction}_payload_packets",
            *[
                f"{flows.flag_count_sql(flag, condition)} AS {direction}_{flag}_packets"
                for flag in ("psh", "urg")
            ],
            f"coalesce(min_by(tcp_window_size_value, {tcp_sort_key}), 0) AS {direction}_initial_window",
            f"count_if({condition}) / {subflow_count} AS {direction}_packets_per_subflow",
            f"sum(if({condition}, frame_len, 0)) / {subflow_count} AS {direction}_bytes_per_subflow",
        ]
    return packets.groupBy(*FLOW_KEY).agg(*exprs(*features))


def _aggregate_active_features(packets: DataFrame) -> DataFrame:
    return (
        packets.groupBy(*FLOW_KEY, "active_period")
        .agg(*exprs("double(max(frame_time_epoch) - min(frame_time_epoch)) AS seconds"))
        .groupBy(*FLOW_KEY)
        .agg(*exprs("count(*) AS active_periods", *_statistics("active", "seconds")))
    )


def _aggregate_bulk_features(packets: DataFrame) -> DataFrame:
    run_start = "if(opens_run, frame_number, NULL)"
    bulk_transfers = (
        with_previous_values(
            packets.where("payload_len > 0"),
            FLOW_KEY,
            "time_slice",
            _PACKET_ORDER,
            {"last_run": run_start},
        )
        .selectExpr("*", f"coalesce({run_start}, last_run) AS payload_run")
        .groupBy(*FLOW_KEY, "payload_run", "is_forward")
        .agg(
            *exprs(
                "count(*) AS packets",
                "sum(payload_len) AS bytes",
                "double(max(frame_time_epoch) - min(frame_time_epoch)) AS seconds",
            )
        )
        .where(f"packets >= {MIN_BULK_PACKETS}")
    )
    features = []
    for direction, condition in _DIRECTION_FILTERS.items():
        filter_clause = f"FILTER (WHERE {condition})"
        features += [
            f"count(*) {filter_clause} AS {direction}_bulks",
            f"avg(packets) {filter_clause} AS {direction}_packets_per_bulk",
            f"avg(bytes) {filter_clause} AS {direction}_bytes_per_bulk",
            f"try_divide(sum(bytes) {filter_clause}, sum(seconds) {filter_clause}) AS {direction}_bulk_byte_rate",
        ]
    return bulk_transfers.groupBy(*FLOW_KEY).agg(*exprs(*features))
