"""Helpers for comparing Spark results with DuckDB results or expected Python rows."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wirekind.plans.catalog import load_sql
from wirekind.sources.tables import SCHEMAS


def run_sql(name: str, data_dir: Path | str, **overrides: pa.Table) -> pa.Table:
    """Run a named SQL query in DuckDB over the Parquet tables in ``data_dir``; ``overrides`` replaces tables by name."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if table in overrides:
                connection.register(table, overrides[table])
            else:
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
                )
        return pa.table(connection.sql(load_sql(name)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def macro_f1(predictions: pd.DataFrame) -> float:
    is_correct = predictions.label == predictions.prediction
    return (
        pd.concat([is_correct, is_correct])
        .groupby(pd.concat([predictions.label, predictions.prediction]).to_numpy())
        .mean()
        .mean()
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance of 1e-9."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        if pa.types.is_timestamp(actual_col.type):
            expected_col = expected_col.cast(actual_col.type)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            values = (
                column.to_numpy(zero_copy_only=False)
                for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-9, err_msg=name)
        else:
            mismatches = [
                pair
                for pair in zip(
                    actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                )
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{len(mismatches)} values differ in {name}, such as {mismatches[:3]}"


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_columns = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])
