"""Inter-arrival times (gaps) between frames of the same capture.

``frame_time_delta`` is the time since the previous frame of any kind, and ``frame_time_delta_displayed`` is the time
since the previous frame that matches the display filter. Training filters to senders in the label mapping and scoring
does not, so the same packet can have a different displayed gap in each.

Frames are deduplicated. Set ``redelivered`` if a frame may have a very large number of duplicates; see ``repeats``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation

from wirekind.functions.sql import exprs
from wirekind.functions.times import seconds_since
from wirekind.operators import ordering
from wirekind.operators.labeling import IS_IPV4, with_label
from wirekind.operators.ordering import with_frame_block
from wirekind.operators.repeats import is_skewed_sql
from wirekind.schema import GAP_COLUMNS
from wirekind.scratch import stage


def with_previous_frame_values(
    frames: DataFrame, value_exprs: Mapping[str, str], redelivered: bool = False
) -> DataFrame:
    """Add the last non-null value of each SQL expression over the preceding frames of the same capture."""
    block_frames, summary = (
        _summarize_blocks(frames, value_exprs)
        if redelivered
        else (with_frame_block(frames), None)
    )
    return _with_previous_values(block_frames, value_exprs, summary)


def filter_displayed_packets(
    frames: DataFrame, display_filter: str = IS_IPV4, redelivered: bool = False
) -> DataFrame:
    """Return the frames that match the SQL predicate ``display_filter``, with both gap columns."""
    return _timestamps_to_gaps(
        with_previous_frame_values(
            frames, _gap_start_exprs(display_filter), redelivered
        ).where(display_filter)
    )


def number_ipv4_packets(frames: DataFrame, output_column: str) -> DataFrame:
    """Return deduplicated IPv4 packets with both gap columns and a zero-based row number across all captures."""
    # Duplicates of a frame set the same bit, so the bitmap counts distinct frames.
    bit_position = (
        f"if({IS_IPV4}, frame_number & {(1 << ordering.BLOCK_BITS) - 1}, NULL)"
    )
    block_frames, summary = _summarize_blocks(
        frames,
        _gap_start_exprs(IS_IPV4),
        f"bitmap_count(bitmap_construct_agg({bit_position})) AS count",
    )
    packets = _timestamps_to_gaps(
        _with_previous_values(block_frames, _gap_start_exprs(IS_IPV4), summary).where(
            IS_IPV4
        )
    )
    return ordering.with_capture_position(packets, output_column, block_sizes=summary)


def labelled_packets(
    frames: DataFrame,
    mapping: DataFrame,
    gaps_as_in_scoring: bool = False,
    redelivered: bool = False,
    packet_filter: str = IS_IPV4,
) -> DataFrame:
    """Return mapped senders' packets matching ``packet_filter``, with ``label`` and both gap columns but no source MAC.

    With ``gaps_as_in_scoring``, the displayed gap also takes matching packets from unmapped senders into account.
    """
    labelled = with_label(frames, mapping).drop("mac", "eth_src")
    labelled_filter = labelled_filter_sql(packet_filter)
    return filter_displayed_packets(
        labelled, packet_filter if gaps_as_in_scoring else labelled_filter, redelivered
    ).where(labelled_filter)


def labelled_filter_sql(packet_filter: str = IS_IPV4) -> str:
    return f"({packet_filter}) AND label IS NOT NULL"


def displayed_gap_skew(frames: DataFrame, mapping: DataFrame) -> DataFrame:
    """Measure the training/scoring skew in the displayed gap for each class."""
    labelled = with_label(frames, mapping).selectExpr(
        "source_file", "frame_number", "frame_time_epoch", "ip_src", "label"
    )
    lag_exprs = {
        "in_training": _timestamp_if_sql(labelled_filter_sql()),
        "in_scoring": "frame_time_epoch",
    }
    difference = "abs(coalesce(in_training, frame_time_epoch) - coalesce(in_scoring, frame_time_epoch))"
    return (
        with_previous_frame_values(labelled.where(IS_IPV4), lag_exprs, redelivered=True)
        .where(labelled_filter_sql())
        .selectExpr("label", f"double({difference}) AS difference")
        .groupBy("label")
        .agg(
            *exprs(
                "count(*) AS packets",
                "count_if(difference > 0) AS differing",
                "avg(difference) AS mean_abs_difference",
                "max(difference) AS max_abs_difference",
            )
        )
    )


def _summarize_blocks(
    frames: DataFrame, value_exprs: Mapping[str, str], *extra_aggregates: str
) -> tuple[DataFrame, DataFrame]:
    """Return the frames and a staged block summary. If that scan detects skew, deduplicate so sorting is safe."""
    block_frames = with_frame_block(frames)
    skew_observation = Observation()
    summary = block_frames.groupBy("source_file", "frame_block").agg(
        *ordering.last_value_aggregates(["frame_number"], value_exprs),
        *exprs("count(*) AS block_rows", *extra_aggregates),
    )
    summary = stage(
        summary.observe(
            skew_observation,
            *exprs(f"count_if({is_skewed_sql('block_rows')}) AS blocks"),
        )
    )
    return (
        block_frames.distinct() if skew_observation.get["blocks"] else block_frames
    ), summary


def _with_previous_values(
    block_frames: DataFrame, value_exprs: Mapping[str, str], summary: DataFrame | None
) -> DataFrame:
    return ordering.with_previous_values(
        block_frames,
        ["source_file"],
        "frame_block",
        ["frame_number"],
        value_exprs,
        True,
        summary,
    )


def _gap_start_exprs(display_filter: str) -> dict[str, str]:
    return dict(
        zip(
            GAP_COLUMNS,
            ("frame_time_epoch", _timestamp_if_sql(display_filter)),
            strict=True,
        )
    )


def _timestamps_to_gaps(packets: DataFrame) -> DataFrame:
    return packets.withColumns({name: seconds_since(name) for name in GAP_COLUMNS})


def _timestamp_if_sql(condition: str) -> str:
    return f"if({condition}, frame_time_epoch, NULL)"
