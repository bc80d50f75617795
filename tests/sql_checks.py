"""Compare Spark results with DuckDB SQL over the same Parquet tables."""

import re
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a query against the tables in the directory and return a pandas DataFrame."""
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs without time zones. Both engines use UTC, but only Spark includes it in the type."""
    return [
        (field.name, re.sub(r", tz=[^]]*", "", str(field.type)))
        for field in table.schema
    ]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match, ignoring row order, and return the row count."""
    actual = result_df.toArrow()
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-12
    )
    return actual.num_rows
