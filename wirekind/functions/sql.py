"""Helpers for building expressions from SQL strings.

Wide projections and aggregations use SQL strings because a whole expression reaches the JVM in one
Py4J call, while every Column operator takes about a dozen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    return [F.expr(expression) for expression in expressions]


def named_exprs(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to the mapping that ``withColumns`` expects."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
