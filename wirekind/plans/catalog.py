"""Catalog of the named queries and the reference SQL available for most of them."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from wirekind.plans import (
    captures,
    evaluation,
    features,
    flows,
    inventory,
    packets,
    sampling,
    scoring,
    streams,
    tracking,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    captures,
    inventory,
    packets,
    features,
    sampling,
    training,
    evaluation,
    scoring,
    tracking,
    flows,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_sql_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in (resources.files(__package__) / "sql").iterdir()
    )


def load_sql(name: str) -> str:
    """Return a DuckDB statement over the input tables that is equivalent to the query ``name``.

    Loads ``sql/<name>.sql`` and recursively includes the dependencies on its ``-- uses:`` line as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (resources.files(__package__) / "sql" / f"{cte_name}.sql").read_text(
            encoding="utf-8"
        )
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
