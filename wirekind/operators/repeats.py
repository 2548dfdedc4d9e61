"""Deduplication of redelivered frames.

``distinct`` would repartition a capture's frames across the cluster, forcing a second shuffle in steps
that need them in order. Those steps instead drop duplicates during their own sort, where duplicates are
adjacent. This is safe as long as no frame has enough duplicates to overload a task, which
``deduplicate_if_skewed`` ensures.
"""

from pyspark.sql import DataFrame

from wirekind.operators import ordering

# Maximum ratio of a block's row count to the number of frame numbers it spans.
MAX_BLOCK_LOAD = 2


def deduplicate_if_skewed(frames: DataFrame) -> DataFrame:
    """Deduplicate the frames if a scan of their keys finds a skewed block, otherwise return them unchanged.

    ``distinct`` handles the skew because partial aggregation removes duplicates in each task before the shuffle.
    """
    block_sizes = (
        ordering.with_frame_block(frames).groupBy("source_file", "frame_block").count()
    )
    return (
        frames
        if block_sizes.where(is_skewed_sql("count")).isEmpty()
        else frames.distinct()
    )


def is_skewed_sql(row_count_sql: str) -> str:
    """Return a SQL predicate that is true if a block has too many rows to sort without deduplicating first."""
    return f"{row_count_sql} > {MAX_BLOCK_LOAD << ordering.BLOCK_BITS}"


def deduplicate_frames(frames: DataFrame) -> DataFrame:
    """Drop duplicate frames, keeping adjacent frames colocated so later aggregations can combine them map-side."""
    block_window = "OVER (PARTITION BY source_file, frame_block ORDER BY frame_number)"
    return (
        ordering.with_frame_block(frames)
        .selectExpr(
            "*", f"frame_number <=> lag(frame_number) {block_window} AS is_repeat"
        )
        .where("NOT is_repeat")
        .drop("is_repeat")
    )
