"""Seeded, exact sampling: balancing, splits, folds and shuffling.

Each row gets a pseudorandom sort key: a hash of its key, the seed and a purpose string used as a salt.
Results are therefore deterministic regardless of row order, partitioning or task retries. Quotas are met
exactly, which ``sampleBy`` and ``randomSplit`` cannot guarantee.

Keys must be unique. The input is scanned several times, so pass a stored or staged table.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirekind.errors import InputError
from wirekind.functions.sql import literal, quoted
from wirekind.operators.classes import (
    resolve_cap_multiplier,
    class_sizes,
    with_class_values,
)
from wirekind.operators.ordering import with_capture_position, with_position
from wirekind.schema import FRAME_KEY

MIN_SPLIT_ROWS = 100

_MIN_SORT_KEY = {"high": -(2**63), "low": -(2**63)}


@dataclass(frozen=True)
class RandomOrder:
    """A seeded random ordering of rows. Orderings with different purposes are independent."""

    purpose: str
    seed: int = 42
    key: Sequence[str] = FRAME_KEY

    def lot(self) -> str:
        """Return SQL for a row's random sort key. It is 128 bits wide, so collisions are negligible."""
        hash_inputs = ", ".join(
            [literal(self.purpose), f"{self.seed:d}L", *map(quoted, self.key)]
        )
        return f"named_struct('high', xxhash64(0, {hash_inputs}), 'low', xxhash64(1, {hash_inputs}))"


@dataclass(frozen=True)
class SplitFractions:
    """The fractions of rows held out for testing and validation."""

    test: float = 0.15
    val: float = 0.15

    def __post_init__(self):
        if not (0 < self.test < 1 and 0 < self.val < 1 and sum(self._exact()) < 1):
            raise ValueError(
                "The test and validation shares must lie between 0 and 1, and sum to less than 1."
            )

    def sizes(self, rows: int) -> tuple[int, int, int]:
        """Return the train, test and validation row counts. The total holdout and validation counts are rounded up."""
        if rows < MIN_SPLIT_ROWS:
            raise InputError(
                f"A split needs at least {MIN_SPLIT_ROWS} rows, but there are {rows}."
            )
        test, val = self._exact()
        holdout_size = math.ceil((test + val) * rows)
        val_size = math.ceil(holdout_size * val / (test + val))
        return rows - holdout_size, holdout_size - val_size, val_size

    def _exact(self) -> tuple[Fraction, Fraction]:
        return Fraction(str(self.test)), Fraction(str(self.val))


@dataclass(frozen=True)
class BalanceResult:
    """All input rows with ``class_size``, ``class_cap`` and ``kept``, plus class sizes before and after balancing."""

    rows: DataFrame
    before: dict[str, int]
    after: dict[str, int]

    def kept_rows(self) -> DataFrame:
        return self.rows.where("kept").drop("class_size", "class_cap", "kept")


def deal(
    rows: DataFrame,
    quotas: Mapping[str, Sequence[int]],
    order: RandomOrder,
    label: str = "label",
) -> DataFrame:
    """Add a zero-based ``part`` index by filling each class's quotas in turn, taking rows in the given random order.

    The full dataset is not sorted or shuffled. Only the sort keys at part boundaries are looked up, and each
    row is compared with the boundaries of its class. Rows of a class without quotas get null.
    """
    start_ranks = {
        name: list(accumulate(part_sizes[:-1])) for name, part_sizes in quotas.items()
    }
    sort_keys = _find_sort_keys_at_ranks(
        rows, start_ranks, order, label, sum(map(sum, quotas.values()))
    )
    boundaries = {
        name: [
            [sort_keys.get((name, rank)) if rank else _MIN_SORT_KEY for rank in ranks]
        ]
        for name, ranks in start_ranks.items()
    }
    boundary_checks = [
        f"if(_lot >= _cuts[{index}], 1, 0)"
        for index in range(max(map(len, start_ranks.values()), default=0))
    ]
    return (
        with_class_values(
            rows, boundaries, "_cuts array<struct<high bigint, low bigint>>", label
        )
        .selectExpr("*", f"{order.lot()} AS _lot")
        .selectExpr(
            *map(quoted, rows.columns),
            f"if(_cuts IS NULL, NULL, {' + '.join(['0', *boundary_checks])}) AS part",
        )
    )


def balance_classes(
    rows: DataFrame,
    method: str = "value",
    multiplier: float = 2.0,
    seed: int = 42,
    key: Sequence[str] = FRAME_KEY,
    label: str = "label",
) -> BalanceResult:
    """Undersample each class to at most ``multiplier`` times the smallest class size. Method ``all`` uses 1."""
    factor = resolve_cap_multiplier(method, multiplier)
    sizes_before = class_sizes(rows, label)
    cap = math.floor(min(sizes_before.values(), default=0) * factor)
    sizes_after = {name: min(size, cap) for name, size in sizes_before.items()}
    quotas = {
        name: [sizes_after[name], size - sizes_after[name]]
        for name, size in sizes_before.items()
    }
    assigned = deal(rows, quotas, RandomOrder("balance", seed, key), label)
    class_stats = {name: [size, cap] for name, size in sizes_before.items()}
    annotated = with_class_values(
        assigned, class_stats, "class_size bigint, class_cap bigint", label
    )
    return BalanceResult(
        annotated.selectExpr("*", "part <=> 0 AS kept").drop("part"),
        sizes_before,
        sizes_after,
    )


def compute_split_sizes(
    sizes: Mapping[str, int], shares: SplitFractions = SplitFractions()
) -> dict[str, list[int]]:
    """Return the train, test and validation row counts for each class."""
    train_total, test_total, _ = shares.sizes(sum(sizes.values()))
    train_sizes = allocate_proportionally(train_total, sizes)
    holdout_sizes = {name: size - train_sizes[name] for name, size in sizes.items()}
    test_sizes = allocate_proportionally(test_total, holdout_sizes)
    return {
        name: [
            train_sizes[name],
            test_sizes[name],
            holdout_sizes[name] - test_sizes[name],
        ]
        for name in sizes
    }


def stratified_split(
    rows: DataFrame,
    shares: SplitFractions = SplitFractions(),
    seed: int = 42,
    key: Sequence[str] = FRAME_KEY,
    label: str = "label",
) -> DataFrame:
    """Add ``split`` (train, test or val), stratified by class, along with the split sizes of each row's class."""
    quotas = compute_split_sizes(class_sizes(rows, label), shares)
    assigned = _with_split_names(
        deal(rows, quotas, RandomOrder("split", seed, key), label)
    )
    return with_class_values(
        assigned,
        quotas,
        "class_train bigint, class_test bigint, class_val bigint",
        label,
    )


def shuffled_split(
    rows: DataFrame,
    shares: SplitFractions = SplitFractions(),
    seed: int = 42,
    key: Sequence[str] = FRAME_KEY,
) -> DataFrame:
    """Add a random ``split`` with exact overall sizes and no stratification."""
    quotas = {"all": shares.sizes(_count_labelled_rows(rows))}
    assigned = deal(
        rows.selectExpr("*", "'all' AS _pool"),
        quotas,
        RandomOrder("split", seed, key),
        label="_pool",
    )
    return _with_split_names(assigned).drop("_pool")


def ordered_split(
    frames: DataFrame, shares: SplitFractions = SplitFractions()
) -> DataFrame:
    """Add ``row_position`` in capture order, and ``split``: train rows first, then test, then validation."""
    train_size, test_size, _ = shares.sizes(_count_labelled_rows(frames))
    part_sql = f"int(row_position >= {train_size}) + int(row_position >= {train_size + test_size}) AS part"
    return _with_split_names(
        with_capture_position(frames, "row_position").selectExpr("*", part_sql)
    )


def assign_stratified_folds(
    rows: DataFrame,
    folds: int = 5,
    seed: int = 42,
    key: Sequence[str] = FRAME_KEY,
    label: str = "label",
) -> DataFrame:
    """Add a random zero-based ``fold``. Fold sizes differ by at most one, within each class and overall."""
    _check_folds(folds)
    quotas, offset = {}, 0
    for name, size in class_sizes(rows, label).items():
        # Distribute remainder rows round-robin, starting at the fold where the previous class stopped.
        quotas[name] = [
            size // folds + ((fold - offset) % folds < size % folds)
            for fold in range(folds)
        ]
        offset += size
    return deal(rows, quotas, RandomOrder("folds", seed, key), label).withColumnRenamed(
        "part", "fold"
    )


def assign_ordered_folds(
    frames: DataFrame, folds: int = 5, key: Sequence[str] = FRAME_KEY
) -> DataFrame:
    """Add ``fold`` by splitting each class, ordered by file and number, into contiguous ranges of nearly equal size."""
    _check_folds(folds)
    sizes = {name: [size] for name, size in class_sizes(frames).items()}
    positioned = with_class_values(
        with_capture_position(frames, "_position", ["label"], key),
        sizes,
        "_size bigint",
    )
    return positioned.selectExpr(
        *map(quoted, frames.columns), f"int(_position * {folds:d} DIV _size) AS fold"
    )


def shuffle_rows(
    rows: DataFrame, seed: int = 42, key: Sequence[str] = FRAME_KEY
) -> DataFrame:
    """Sort the rows in the same seeded random order that ``with_shuffle_position`` uses."""
    return rows.orderBy(F.expr(RandomOrder("shuffle", seed, key).lot()))


def with_shuffle_position(
    rows: DataFrame, seed: int = 42, key: Sequence[str] = FRAME_KEY
) -> DataFrame:
    """Add ``shuffle_position``, each row's zero-based index in a seeded random order."""
    # The sort key's leading bits give evenly sized blocks, a few dozen per shuffle partition.
    block_bits = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 4
    )
    hashed = rows.selectExpr("*", f"{RandomOrder('shuffle', seed, key).lot()} AS _lot")
    bucketed = hashed.selectExpr(
        "*", f"shiftright(_lot.high, {64 - block_bits}) AS _block"
    )
    return with_position(bucketed, [], "_block", ["_lot"], "shuffle_position").drop(
        "_lot", "_block"
    )


def allocate_proportionally(total: int, weights: Mapping[str, int]) -> dict[str, int]:
    """Allocate ``total`` in proportion to ``weights`` by the largest remainder method, breaking ties by ascending name."""
    weight_sum = sum(weights.values())
    allocation = {
        name: total * weight // weight_sum for name, weight in weights.items()
    }
    by_remainder = sorted(
        weights, key=lambda name: (-(total * weights[name] % weight_sum), name)
    )
    for name in by_remainder[: total - sum(allocation.values())]:
        allocation[name] += 1
    return allocation


def _find_sort_keys_at_ranks(
    rows: DataFrame,
    ranks: Mapping[str, list[int]],
    order: RandomOrder,
    label: str,
    row_count: int,
) -> dict:
    """Return the sort key at each requested rank of each class, keyed by ``(class, rank)``.

    A histogram with about ``sqrt(row_count)`` buckets locates the bucket containing each rank, and only
    those buckets are sorted. In both steps, a task therefore handles about ``sqrt(row_count)`` rows per class.
    """
    bucket_bits = max(1, row_count.bit_length() // 2)
    sort_keys = rows.selectExpr(
        f"{quoted(label)} AS label", f"{order.lot()} AS lot"
    ).selectExpr("*", f"shiftright(lot.high, {64 - bucket_bits}) AS bucket")
    histogram = (
        sort_keys.groupBy("label", "bucket")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY label ORDER BY bucket) - count AS rows_below",
        )
    )
    # At most one bucket per class and rank remains, so the result is small enough to broadcast.
    buckets = with_class_values(
        histogram,
        {name: [class_ranks] for name, class_ranks in ranks.items()},
        "ranks array<bigint>",
    )
    buckets = buckets.where(
        "exists(ranks, r -> r >= rows_below AND r < rows_below + count)"
    )
    matches = (
        sort_keys.join(F.broadcast(buckets), ["label", "bucket"])
        .selectExpr(
            "*",
            "rows_below - 1 + row_number() OVER (PARTITION BY label, bucket ORDER BY lot) AS lot_rank",
        )
        .where("array_contains(ranks, lot_rank)")
    )
    return {(row.label, row.lot_rank): row.lot.asDict() for row in matches.collect()}


def _with_split_names(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "array('train', 'test', 'val')[part] AS split").drop(
        "part"
    )


def _count_labelled_rows(rows: DataFrame) -> int:
    if "label" not in rows.columns:
        raise InputError("The rows have no label column 'label'.")
    return rows.count()


def _check_folds(folds: int) -> None:
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
