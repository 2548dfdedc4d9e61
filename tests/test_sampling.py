import pandas as pd
import pytest

from tests.support.compare import assert_same_rows
from wirekind.errors import InputError
from wirekind.operators import sampling
from wirekind.operators.sampling import RandomOrder, SplitFractions
from wirekind.plans import sampling as queries
from wirekind.sources.tables import create_small_df


def make_labelled_df(spark, **class_sizes):
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    rows = [
        (f"{frame_number % 3}.pcap", frame_number, label)
        for frame_number, label in enumerate(labels)
    ]
    return create_small_df(
        spark, rows, "source_file string, frame_number bigint, label string"
    )


def test_quota_assignment_follows_random_sort_key_after_repartitioning(spark):
    df = make_labelled_df(spark, a=700, b=3, c=1)
    random_order = RandomOrder("test", seed=7)
    quotas = {"a": [100, 0, 599, 1], "b": [0, 0, 3, 0], "c": [1, 0, 0, 0]}
    assigned_df = sampling.deal(df.repartition(5), quotas, random_order).selectExpr(
        "*", f"{random_order.lot()} AS lot"
    )
    expected = [
        part
        for part_sizes in quotas.values()
        for part, size in enumerate(part_sizes)
        for _ in range(size)
    ]
    assert [
        row.part for row in assigned_df.orderBy("label", "lot").collect()
    ] == expected


@pytest.mark.parametrize(
    ("method", "multiplier", "kept"),
    [
        ("value", 2.0, [3, 5, 6]),
        ("value", 1.5, [3, 4, 4]),
        ("value", 0.5, [1, 1, 1]),
        ("all", 2.0, [3, 3, 3]),
    ],
)
def test_balancing_downsamples_to_exact_class_cap(spark, method, multiplier, kept):
    unlabelled_df = make_labelled_df(spark, x=1).selectExpr(
        "'other.pcap'", "frame_number", "NULL"
    )
    result = sampling.balance_classes(
        make_labelled_df(spark, a=3, b=5, c=20).union(unlabelled_df), method, multiplier
    )
    class_counts = (
        result.kept_rows().toPandas().label.value_counts(dropna=False).to_dict()
    )
    assert class_counts == result.after == dict(zip("abc", kept, strict=True))


def test_unknown_balancing_method_is_rejected(spark):
    with pytest.raises(ValueError, match="method"):
        sampling.balance_classes(make_labelled_df(spark, a=3), "most")


def test_balancing_samples_uniformly_across_captures(spark, tables):
    pdf = (
        queries.balance_classes(spark, tables)
        .toPandas()
        .sort_values(["source_file", "frame_number"])
    )
    class_sizes = pdf.groupby("label").size()
    assert (pdf.class_size == pdf.label.map(class_sizes)).all() and (
        pdf.class_cap == 2 * class_sizes.min()
    ).all()
    assert (
        pdf.groupby("label").kept.sum().tolist()
        == class_sizes.clip(upper=2 * class_sizes.min()).tolist()
    )
    majority_mask = pdf[pdf.label == class_sizes.idxmax()].kept
    assert majority_mask.iloc[: len(majority_mask) // 2].mean() == pytest.approx(
        majority_mask.mean(), abs=0.03
    )


@pytest.mark.parametrize(
    ("rows", "sizes"), [(100, (70, 15, 15)), (101, (70, 15, 16)), (110, (77, 16, 17))]
)
def test_split_sizes(rows, sizes):
    assert SplitFractions().sizes(rows) == sizes


@pytest.mark.parametrize("shares", [(0, 0.1), (0.1, 1), (-0.1, 0.1), (0.3, 0.7)])
def test_invalid_split_fractions_are_rejected(shares):
    with pytest.raises(ValueError, match="shares"):
        SplitFractions(*shares)


@pytest.mark.parametrize(
    "split",
    [sampling.stratified_split, sampling.shuffled_split, sampling.ordered_split],
)
def test_split_requires_100_rows_and_label_column(spark, split):
    with pytest.raises(InputError, match="100 rows"):
        split(make_labelled_df(spark, a=99))
    with pytest.raises(InputError, match="label"):
        split(make_labelled_df(spark, a=100).drop("label"))


def test_proportional_allocation_breaks_ties_by_label_order():
    assert sampling.allocate_proportionally(4, {"b": 1, "B": 1, "a": 1}) == {
        "B": 2,
        "a": 1,
        "b": 1,
    }
    assert sampling.allocate_proportionally(7, {"a": 51, "b": 39, "c": 10, "d": 0}) == {
        "a": 3,
        "b": 3,
        "c": 1,
        "d": 0,
    }


def test_stratified_split_matches_class_quotas(spark, tables):
    pdf = queries.stratified_split(spark, tables).toPandas()
    counts = pd.crosstab(pdf.label, pdf.split)[["train", "test", "val"]]
    assert tuple(counts.sum()) == SplitFractions().sizes(len(pdf))
    assert (
        counts.to_numpy()
        == pdf.groupby("label")[["class_train", "class_test", "class_val"]].max()
    ).all(axis=None)
    assert (
        counts.train - counts.sum(axis=1) * counts.train.sum() / len(pdf)
    ).abs().max() < 1


def test_shuffled_split_matches_expected_sizes(spark, tiny_tables):
    splits = queries.shuffled_split(spark, tiny_tables).toPandas().split
    assert tuple(
        splits.value_counts()[["train", "test", "val"]]
    ) == SplitFractions().sizes(len(splits))


def test_stratified_folds_are_balanced_per_class_and_overall(spark, tiny_tables):
    imbalanced_df = sampling.assign_stratified_folds(
        make_labelled_df(spark, a=6, b=11, c=2, d=1, e=14)
    )
    for folds_df in (imbalanced_df, queries.stratified_folds(spark, tiny_tables)):
        pdf = folds_df.toPandas()
        counts = pd.crosstab(pdf.label, pdf.fold, margins=True).drop(columns="All")
        assert list(counts.columns) == [0, 1, 2, 3, 4]
        assert (counts.max(axis=1) - counts.min(axis=1)).max() <= 1


def test_ordered_folds_are_contiguous_within_each_class(spark, tiny_blocks):
    folds_df = sampling.assign_ordered_folds(make_labelled_df(spark, a=7, b=3), folds=3)
    assert [
        row.fold
        for row in folds_df.orderBy("label", "source_file", "frame_number").collect()
    ] == [
        *[0, 0, 0, 1, 1, 2, 2],
        *[0, 1, 2],
    ]


def test_shuffle_order_depends_only_on_seed(spark):
    df = make_labelled_df(spark, a=300)
    positions_df = sampling.with_shuffle_position(df)
    assert_same_rows(sampling.with_shuffle_position(df.repartition(7)), positions_df)
    expected = (
        positions_df.orderBy("shuffle_position").drop("shuffle_position").collect()
    )
    assert (
        sampling.shuffle_rows(df).collect()
        == expected
        != sampling.shuffle_rows(df, seed=43).collect()
    )


def test_shuffle_is_permutation_uncorrelated_with_input_order(spark, tables):
    pdf = queries.seeded_shuffle(spark, tables).toPandas()
    positions = pdf.sort_values(
        ["source_file", "frame_number"], ignore_index=True
    ).shuffle_position
    assert sorted(positions) == list(range(len(pdf)))
    assert abs(positions.corr(positions.index.to_series())) < 0.05
