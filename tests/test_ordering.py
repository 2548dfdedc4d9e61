"""Test that block-partitioned window operations match Spark's window functions over whole groups."""

import pytest

from tests.support.compare import assert_same_rows
from wirekind.operators import ordering

GROUP_WINDOW = "PARTITION BY g ORDER BY n"
OVER_PRECEDING_ROWS = (
    f"OVER ({GROUP_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


@pytest.fixture
def rows(spark):
    """Return three groups with negative sort keys, gaps in the key sequence, and blocks whose values are all null."""
    base_df = (
        spark.range(-40, 200)
        .where("id NOT BETWEEN 50 AND 90")
        .selectExpr("pmod(hash(id), 3) AS g", "id AS n")
    )
    return base_df.selectExpr(
        "*", "shiftright(n, 3) AS b", "if(n % 11 = 0, n, NULL) AS v"
    )


def test_previous_values_carry_across_block_boundaries(rows):
    actual_df = ordering.with_previous_values(
        rows.union(rows), ["g"], "b", ["n"], {"x": "n", "y": "v"}, drop_repeats=True
    )
    assert_same_rows(
        actual_df,
        rows.selectExpr(
            "*",
            f"lag(n) OVER ({GROUP_WINDOW}) AS x",
            f"last(v, true) {OVER_PRECEDING_ROWS} AS y",
        ),
    )


def test_tied_rows_get_same_position(rows):
    actual_df = ordering.with_position(rows, ["g"], "b", ["shiftright(n, 2)"], "x")
    assert_same_rows(
        actual_df,
        rows.selectExpr(
            "*", "rank() OVER (PARTITION BY g ORDER BY shiftright(n, 2)) - 1L AS x"
        ),
    )


def test_running_totals_with_explicit_blocks_and_range_partitions(spark, rows):
    expected_df = rows.selectExpr(
        "*", f"coalesce(sum(v) {OVER_PRECEDING_ROWS}, 0) AS x"
    )
    assert_same_rows(
        ordering.with_running_total(rows, ["g"], "b", ["n"], "v", "x"), expected_df
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert_same_rows(
            ordering.with_range_partitioned_total(rows, ["g"], ["n"], "v", "x"),
            expected_df,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
