"""Window functions for groups too large for one task.

The caller splits each group into ordered blocks: every row of a block sorts before every row of a
later block. Windows are evaluated per block, in parallel. Values carried over from earlier blocks come
from a summary with one row per block, joined back on the window's existing partitioning.

``group`` and ``block`` name non-null columns; ``order``, ``values`` and ``amount`` are SQL expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirekind.functions.sql import exprs, quoted
from wirekind.schema import FRAME_KEY
from wirekind.scratch import stage

# Rows numbered within a file are split into blocks of 2**14 consecutive numbers.
BLOCK_BITS = 14


def block_id_column(number_column: str) -> Column:
    """Return the block ID for a frame number or line number."""
    return F.shiftright(number_column, BLOCK_BITS)


def with_frame_block(
    frames: DataFrame, number_column: str = "frame_number"
) -> DataFrame:
    """Add ``frame_block`` if it is missing. Steps that reuse this column share a single shuffle."""
    if "frame_block" in frames.columns:
        return frames
    return frames.withColumn("frame_block", block_id_column(number_column))


def last_value_aggregates(
    order: Sequence[str], values: Mapping[str, str]
) -> list[Column]:
    """Return aggregates for the last non-null ``values`` in a block, as used by ``with_previous_values``."""
    return exprs(
        *[
            f"max_by({v}, if(({v}) IS NULL, NULL, {_position(order)})) AS {name}"
            for name, v in values.items()
        ]
    )


def with_previous_values(
    rows: DataFrame,
    group: Sequence[str],
    block: str,
    order: Sequence[str],
    values: Mapping[str, str],
    drop_repeats: bool = False,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Add a column per entry in ``values`` with that expression's last non-null value over the group's preceding rows.

    With ``drop_repeats``, rows with equal ``order`` values are deduplicated. Pass ``summary`` to reuse
    ``last_value_aggregates`` already computed by group and block.
    """
    keys = [*group, block]
    sort_key = _position(order)
    carryover = (
        (
            rows.groupBy(*keys).agg(*last_value_aggregates(order, values))
            if summary is None
            else summary
        )
        .selectExpr(
            *keys,
            *[
                f"last({name}, true) {_preceding_window_sql(group, [block])} AS _{name}"
                for name in values
            ],
        )
        .where(" OR ".join(f"_{name} IS NOT NULL" for name in values))
    )
    in_block_exprs = [
        f"last({value}, true) {_preceding_window_sql(keys, order)} AS {name}"
        for name, value in values.items()
    ]
    is_duplicate = (
        f"{sort_key} <=> lag({sort_key}) OVER ({_window_spec_sql(keys, order)})"
        if drop_repeats
        else "false"
    )
    return (
        rows.selectExpr("*", *in_block_exprs, f"{is_duplicate} AS _is_repeat")
        .where("NOT _is_repeat")
        .join(carryover, keys, "left")
        .selectExpr(
            *map(quoted, rows.columns),
            *[f"coalesce({name}, _{name}) AS {name}" for name in values],
        )
    )


def with_preceding_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    block: str,
    order: Sequence[str],
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add a column per keyword with the ``("max", value)`` or ``("sum", value)`` over the group's preceding rows.

    If there are no preceding values, the max is null and the sum is 0.
    """
    keys = [*group, block]
    merge_templates = {
        "max": "greatest({0}, _{0})",
        "sum": "coalesce({0}, 0) + coalesce(_{0}, 0)",
    }
    summary_exprs = []
    carryover_exprs = []
    in_block_exprs = []
    merge_exprs = []
    for name, (function, value) in aggregates.items():
        summary_exprs.append(f"{function}({value}) AS {name}")
        carryover_exprs.append(
            f"{function}({name}) {_preceding_window_sql(group, [block])} AS _{name}"
        )
        in_block_exprs.append(
            f"{function}({value}) {_preceding_window_sql(keys, order)} AS {name}"
        )
        merge_exprs.append(f"{merge_templates[function].format(name)} AS {name}")
    carryover = (
        rows.groupBy(*keys)
        .agg(*exprs(*summary_exprs))
        .selectExpr(*keys, *carryover_exprs)
    )
    carryover = carryover.where(
        " OR ".join(f"_{name} IS NOT NULL" for name in aggregates)
    )
    return (
        rows.selectExpr("*", *in_block_exprs)
        .join(carryover, keys, "left")
        .selectExpr(*map(quoted, rows.columns), *merge_exprs)
    )


def with_position(
    rows: DataFrame,
    group: Sequence[str],
    block: str,
    order: Sequence[str],
    name: str,
    count_source: DataFrame | None = None,
) -> DataFrame:
    """Add each row's zero-based rank: the number of rows in its group that sort strictly before it.

    If ``rows`` is expensive to compute, pass a cheaper ``count_source`` with the same row count per block.
    """
    in_block_sql = f"rank() OVER ({_window_spec_sql([*group, block], order)}) - 1"
    return _add_offsets(
        rows,
        _compute_block_offsets(
            rows if count_source is None else count_source, group, block, "1"
        ),
        in_block_sql,
        name,
    )


def with_running_total(
    rows: DataFrame,
    group: Sequence[str],
    block: str,
    order: Sequence[str],
    amount: str,
    name: str,
) -> DataFrame:
    """Add the sum of ``amount`` over the group's preceding rows, excluding the current row."""
    in_block_sql = (
        f"coalesce(sum({amount}) {_preceding_window_sql([*group, block], order)}, 0)"
    )
    return _add_offsets(
        rows, _compute_block_offsets(rows, group, block, amount), in_block_sql, name
    )


def with_range_partitioned_total(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], amount: str, name: str
) -> DataFrame:
    """Apply ``with_running_total`` when the sort columns have no natural blocks, such as file names.

    Range partitions serve as the blocks. Their bounds are resampled on each evaluation, so the result is staged.
    """
    partitioned = stage(
        rows.repartitionByRange(*group, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    return with_running_total(partitioned, group, "_range", order, amount, name).drop(
        "_range"
    )


def with_capture_position(
    rows: DataFrame,
    name: str,
    group: Sequence[str] = (),
    key: Sequence[str] = FRAME_KEY,
    block_sizes: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based row number, per group or globally, ordered by ``key``: a file, then a number within it.

    Only the per-block counts are sorted across files; rows stay within their block. If ``rows`` is expensive to
    compute, pass ``block_sizes`` with a precomputed ``count`` by group, file and ``frame_block``.
    """
    file_column, number_column = key
    keys = [*group, file_column, "frame_block"]
    rows_with_block = with_frame_block(rows, number_column)
    block_counts = (
        rows_with_block.groupBy(*keys).count()
        if block_sizes is None
        else block_sizes.select(*keys, "count")
    )
    return (
        rows_with_block.selectExpr(
            "*",
            f"row_number() OVER ({_window_spec_sql(keys, [number_column])}) - 1 AS _within",
        )
        .join(
            with_range_partitioned_total(
                block_counts, group, keys[-2:], "count", "_offset"
            ),
            keys,
        )
        .selectExpr(*map(quoted, rows.columns), f"_offset + _within AS {name}")
    )


def _position(order: Sequence[str]) -> str:
    return order[0] if len(order) == 1 else f"struct({', '.join(order)})"


def _window_spec_sql(partition_by: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, partition_by))}" if partition_by else ""
    )
    return f"{partition_clause} ORDER BY {', '.join(order)}"


def _preceding_window_sql(partition_by: Sequence[str], order: Sequence[str]) -> str:
    return f"OVER ({_window_spec_sql(partition_by, order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _compute_block_offsets(
    rows: DataFrame, group: Sequence[str], block: str, amount: str
) -> DataFrame:
    """Return the sum of ``amount`` over the preceding blocks, for every block except the first in its group."""
    return (
        rows.groupBy(*group, block)
        .agg(F.expr(f"sum({amount}) AS _total"))
        .selectExpr(
            *group,
            block,
            f"sum(_total) {_preceding_window_sql(group, [block])} AS _offset",
        )
        .where("_offset IS NOT NULL")
    )


def _add_offsets(
    rows: DataFrame, offsets: DataFrame, in_block_sql: str, name: str
) -> DataFrame:
    return (
        rows.selectExpr("*", f"{in_block_sql} AS _within")
        .join(offsets, offsets.columns[:-1], "left")
        .selectExpr(
            *map(quoted, rows.columns), f"coalesce(_offset, 0) + _within AS {name}"
        )
    )
