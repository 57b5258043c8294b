"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from macrotide.sources.datasets import SCHEMAS, dataset_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(dataset_path(data_dir, name))
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats may differ in the ninth decimal place.
    """
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        matches = pc.equal(left.is_null(), right.is_null()).to_numpy()
        if pa.types.is_floating(left.type):
            matches &= np.isclose(
                left.to_numpy(), right.to_numpy(), 1e-10, 2e-9, equal_nan=True
            )
        else:
            matches &= pc.equal(left, right).fill_null(True).to_numpy()
        if not matches.all():
            first_mismatch = [int(np.argmin(matches))]
            raise AssertionError(
                f"{name} differs on {(~matches).sum()} rows, first "
                f"{actual.take(first_mismatch).to_pylist()} instead of {expected.take(first_mismatch).to_pylist()}"
            )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``result`` equals the output of ``sql`` on ``data_dir``; return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert_tables_equal(result.toArrow(), expected)
    return expected.num_rows


def run_query(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` on the raw tables, returning the same date types as :func:`to_pandas`."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pandas()


def to_pandas(result: DataFrame) -> pd.DataFrame:
    return result.toArrow().to_pandas()


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = result.select(*columns) if columns else result
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def list_data_files(location: str) -> set[Path]:
    """List the Parquet files under a directory, to detect which ones a job has added."""
    return set(Path(location).rglob("*.parquet"))


def plan_text(result: DataFrame) -> str:
    """Return the physical plan as text, with the final operator first."""
    with redirect_stdout(StringIO()) as output:
        result.explain()
    return output.getvalue()
