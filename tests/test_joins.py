import pytest

from tests.support.compare import assert_same_rows
from wirekind.operators import joins
from wirekind.operators.joins import join_lookup


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third have join key 0 and a third have a null key."""
    return spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k", "id"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 30_000, 2).selectExpr("id AS k", "-id AS v")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, lookup, no_broadcast, how):
    assert_same_rows(join_lookup(rows, lookup, ["k"], how), rows.join(lookup, "k", how))


def test_hot_and_null_keys_are_spread_across_partitions(
    spark, rows, lookup, no_broadcast
):
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        partition_ids = (
            join_lookup(rows, lookup, ["k"], "left")
            .selectExpr("spark_partition_id() AS task")
            .toPandas()
            .task
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert partition_ids.value_counts(normalize=True).max() < 0.25


def test_derived_lookup_is_broadcast_only_below_size_limit(
    rows, lookup, monkeypatch, capsys
):
    derived_df = lookup.join(lookup.select("k"), "k")
    for max_bytes, expect_salted in ((10 << 20, False), (1 << 20, True)):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
        join_lookup(rows, derived_df, ["k"]).explain()
        assert ("_salt" in capsys.readouterr().out) == expect_salted
    assert join_lookup(rows, derived_df.where("v > 0"), ["k"]).isEmpty()
