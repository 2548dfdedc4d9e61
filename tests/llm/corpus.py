"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wirekind.sources.tables import create_small_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vä wé".split()
VOCABULARY = [
    first + second + suffix
    for first in _SYLLABLES
    for second in _SYLLABLES
    for suffix in ("", "n", "st")
]

# Names that collide with the operators' internal columns, including case and quoting variants.
CONFLICTING_COLUMNS = (
    "row_key",
    "Node",
    "role",
    "block",
    "row",
    "position",
    "lines",
    "gone",
    "original",
    "count",
    "`a.b`",
)


def random_text(seed: int, num_words: int = 40) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, null and extreme IDs, and duplicate rows and IDs."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-4, "One"),
        (-5, "ÄÖ İ 倉庫 x y \0 🙂 é <|endoftext|> it's \x1c\x85"),
        (2**63 - 1, random_text(-6, 60_000)),
        (None, random_text(-7)),
        (None, None),
        (-8, random_text(-8)),
        (-8, random_text(-8)),
        (-8, random_text(-9)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[Sequence], element_type: str = "double"
) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *[f"'extra' AS {name}" for name in CONFLICTING_COLUMNS])


def invalid_vectors(dimension: int) -> list[tuple[int, list | None]]:
    ones = [1.0] * (dimension - 1)
    vectors = [
        None,
        [],
        [0.0] * dimension,
        *([*ones, last] for last in (None, float("nan"), -float("inf"))),
    ]
    return [(-20 * i, vector) for i, vector in enumerate(vectors, 1)]


def components(
    nodes: Iterable[Hashable], links: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in links:
        if component_by_node[src] is not component_by_node[dst]:
            smaller, larger = sorted(
                (component_by_node[src], component_by_node[dst]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
