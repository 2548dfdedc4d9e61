"""Sessionize a stream of frames into bidirectional flows.

The first query deduplicates frames and pre-aggregates each micro-batch into spans with the same code as the batch job,
so even a very large conversation produces few rows. The second query keeps open flows in Spark's state store and merges
the spans into them. An out-of-order frame can therefore extend a flow, merge two, or become a flow's first packet.
Spark's ``session_window`` is unsuitable: it requires a watermark, which drops rows, and measures gaps in microseconds.

A flow closes once no on-time frame is expected to affect it: its capture has advanced by about two hours, or has been
idle for as long. Closing only bounds the state size. If the stream is further out of order, or a clock is wrong, a flow
that may overlap closed flows is flagged, and ``read_all_flows`` re-merges its conversation.
The result is therefore exact regardless of input order.
"""

import json
from collections.abc import Iterator
from decimal import Decimal
from functools import partial
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wirekind.operators import flows
from wirekind.operators.flows import (
    CONVERSATION_KEY,
    IDLE_TIMEOUT_SECONDS,
    SPAN_AGGREGATES,
    SPAN_SCHEMA,
)
from wirekind.schema import FRAME_KEY
from wirekind.scratch import stage
from wirekind.sources.store import Commit, Table, TableStore
from wirekind.sources.tables import create_small_df
from wirekind.streaming.arrivals import LATE_AFTER_SECONDS, LATE_FRAMES, is_late
from wirekind.streaming.repeats import deduplicate_stream
from wirekind.streaming.runner import (
    StreamChain,
    count_committed_batches,
    read_table_stream,
    read_state,
    start_stream,
)
from wirekind.streaming.state import packed, unpacked, with_state

# Expected out-of-orderness relative to ``arrived_at``, for example when several collectors write to the stream.
USUAL_DISORDER_SECONDS = 3600

# Hash each capture's conversations into this many state entries to avoid one Python call per conversation.
NUM_STATE_BUCKETS = 16

_SPANS = Table("spans", schema=SPAN_SCHEMA)
_CLOSED_FLOWS = Table("flows")
_FLAGGED_SPAN_SCHEMA = f"{SPAN_SCHEMA}, reaches_back boolean"

_get_conversation_key = itemgetter(*CONVERSATION_KEY)
_AGG_FUNCTIONS = {"min": min, "max": max, "sum": sum}


def start_flows(
    frames: DataFrame,
    store: TableStore,
    interval: str | None = None,
    idle_seconds: int = IDLE_TIMEOUT_SECONDS,
    lanes: int = NUM_STATE_BUCKETS,
) -> StreamChain:
    """Write flows to the store as they close, and late frames to ``LATE_FRAMES``.

    Increase ``lanes``, the number of state buckets, for captures with millions of flows per hour.
    The settings are pinned to the store on the first run.
    """
    idle_seconds, lanes = store.pinned("flow_settings", lambda: [idle_seconds, lanes])

    def write_spans(batch_df: DataFrame, commit: Commit) -> None:
        new_frames = stage(batch_df, store.spark)
        commit.append(LATE_FRAMES, new_frames.where(is_late()))
        packets = flows.assign_time_slices(new_frames.where(~is_late()), idle_seconds)
        commit.append(_SPANS, flows.aggregate_packet_spans(packets).drop("time_slice"))

    def write_flows(batch_df: DataFrame, commit: Commit) -> None:
        spans = batch_df.select(unpacked("span", _FLAGGED_SPAN_SCHEMA)).select(
            "span.*", "span"
        )
        commit.append(_CLOSED_FLOWS, flows.spans_to_flows(spans, keep=["span"]))

    def start_merge_query() -> StreamingQuery:
        bucket = F.pmod(F.xxhash64(*CONVERSATION_KEY), F.lit(lanes)).alias("lane")
        spans = read_table_stream(store, _SPANS).select(
            "source_file", bucket, packed("*").alias("span")
        )
        update_state = partial(_update_flow_state, idle_seconds)
        state_schema = "open array<string>, closed_until decimal(19,9)"
        timeout = GroupStateTimeout.ProcessingTimeTimeout
        closed_flows = with_state(
            spans,
            ["source_file", "lane"],
            update_state,
            "span string",
            state_schema,
            timeout,
        )
        return start_stream(closed_flows, _get_flow_store(store), write_flows, interval)

    span_query = start_stream(
        deduplicate_stream(frames, FRAME_KEY), store, write_spans, interval
    )
    return StreamChain(span_query, start_merge_query, interval)


def read_closed_flows(store: TableStore) -> DataFrame:
    """Read the stored flows, each as it was when it closed."""
    return _get_flow_store(store).read(_CLOSED_FLOWS).drop("span")


def read_all_flows(store: TableStore) -> DataFrame:
    """Read the closed flows together with the open flows currently in the state store."""
    flow_store = _get_flow_store(store)
    if not (num_batches := count_committed_batches(flow_store)):
        return flows.spans_to_flows(create_small_df(store.spark, [], SPAN_SCHEMA))
    idle_seconds, _ = store.pinned("flow_settings", list)
    open_flows = read_state(flow_store, num_batches).selectExpr(
        "explode(value.groupState.open) AS span"
    )
    closed_flows = flow_store.batches(_CLOSED_FLOWS).where(f"batch <= {num_batches}")
    spans = closed_flows.select("span.*").union(
        open_flows.select(unpacked("span", _FLAGGED_SPAN_SCHEMA)).select("span.*")
    )
    flagged_keys = spans.where("reaches_back").select(*CONVERSATION_KEY)
    remerged_spans = flows.merge_spans(
        spans.join(flagged_keys, list(CONVERSATION_KEY), "left_semi"), idle_seconds
    )
    unaffected_spans = spans.join(
        flagged_keys, list(CONVERSATION_KEY), "left_anti"
    ).drop("reaches_back")
    return flows.spans_to_flows(unaffected_spans.unionByName(remerged_spans))


def _get_flow_store(store: TableStore) -> TableStore:
    return TableStore(store.spark, f"{store.path}/flows")


def _update_flow_state(
    idle_seconds: int, key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a state bucket's new spans into its open flows and yield those that close. A timeout closes them all."""
    decode = json.JSONDecoder(parse_float=str, object_hook=_with_decimal_times).decode
    encode = json.JSONEncoder(default=str).encode
    open_flows, closed_until = state.getOption or ([], None)
    new_spans = [decode(span) for chunk in chunks for span in chunk["span"]]
    for span in new_spans:
        if (
            closed_until is not None
            and span["opening"]["frame_time_epoch"] <= closed_until + idle_seconds
        ):
            span["reaches_back"] = True

    retention_seconds = idle_seconds + LATE_AFTER_SECONDS + USUAL_DISORDER_SECONDS
    cutoff_epoch = max(
        (span["end_epoch"] - retention_seconds for span in new_spans),
        default=Decimal("Infinity"),
    )
    merged = _merged([*map(decode, open_flows), *new_spans], idle_seconds)
    if closed_flows := [flow for flow in merged if flow["end_epoch"] < cutoff_epoch]:
        closed_until = max(
            end
            for end in (closed_until, *map(itemgetter("end_epoch"), closed_flows))
            if end is not None
        )
        yield pd.DataFrame({"span": list(map(encode, closed_flows))})
    state.update(
        (
            [encode(flow) for flow in merged if flow["end_epoch"] >= cutoff_epoch],
            closed_until,
        )
    )
    if new_spans:
        state.setTimeoutDuration(1000 * retention_seconds)


def _with_decimal_times(fields: dict) -> dict:
    return fields | {
        name: Decimal(fields[name])
        for name in ("frame_time_epoch", "end_epoch")
        if name in fields
    }


def _merged(spans: list[dict], idle_seconds: int) -> list[dict]:
    """Merge the spans of one state bucket. This is the in-memory equivalent of ``flows.merge_spans``."""
    merged = []
    get_start_key = itemgetter("frame_time_epoch", "frame_number")
    for span in sorted(
        spans,
        key=lambda span: (_get_conversation_key(span), get_start_key(span["opening"])),
    ):
        flow = (
            merged[-1]
            if merged
            and _get_conversation_key(merged[-1]) == _get_conversation_key(span)
            else None
        )
        if (
            flow is None
            or span["opening"]["frame_time_epoch"] - flow["end_epoch"] > idle_seconds
        ):
            merged.append(span)
            continue
        common_fields = SPAN_AGGREGATES.keys() & flow.keys() & span.keys()
        merged[-1] = (
            span
            | flow
            | {
                name: _AGG_FUNCTIONS[SPAN_AGGREGATES[name]]((flow[name], span[name]))
                for name in common_fields
            }
        )
    return merged
