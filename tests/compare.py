"""Helpers for comparing results with each other and with their reference SQL definitions."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from roadtoll.definitions import build_sql_definition
from roadtoll.feeds import FEEDS


def query_reference(name: str, source_dir: str) -> pa.Table:
    """Run the named SQL definition against a source directory using DuckDB."""
    with duckdb.connect() as connection:
        for table_name in (*(feed.line_table for feed in FEEDS), "code_labels"):
            path = Path(source_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table_name)
        return connection.sql(build_sql_definition(name)).to_arrow_table()


def query_reference_pandas(name: str, source_dir: str) -> pd.DataFrame:
    """Return the result of the named SQL definition as a pandas DataFrame."""
    return query_reference(name, source_dir).to_pandas()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_row_sort_key)


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _type_name(arrow_type: pa.DataType) -> str:
    return (
        f"list of {arrow_type.value_type}"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def _row_sort_key(row: tuple) -> list[tuple]:
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in rounded]
