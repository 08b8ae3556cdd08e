"""Shared test helpers for Spark sessions, study directories and result comparison."""

import io
import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from genetally.operators.joins import BROADCAST_LIMIT_SETTING
from genetally.session import build_session

# Disable broadcast joins so small test tables exercise the code paths used for large tables.
NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_local_session() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The test tables are tiny, so the JVM's fast C1 compiler is a better fit than the optimising C2 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("genetally-tests", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def create_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the given settings without modifying the shared session."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def require_sample_study(name: str) -> str:
    """Return the path to a sample study, or skip the calling test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample studies")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], column_names: str
) -> DataFrame:
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*rows)], column_names.split())
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def evaluate_rule(
    spark: SparkSession, rule: Callable[[Column], Column], values: Sequence
) -> list:
    """Apply a row-level rule to each value and return the results."""
    df = create_df(spark, zip(values), "value")
    return [row[0] for row in df.select(rule(df["value"])).collect()]


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against a study's tables and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in an engine-independent order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [str(value) for value in row if not isinstance(value, float)]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` has the same columns, types and rows as the SQL result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in from_arrow_schema(expected.schema)
    }
    assert dict(df.dtypes) == expected_types, f"{df.dtypes} instead of {expected_types}"
    assert_same_rows(
        collect_sorted_rows(actual), collect_sorted_rows(expected, *actual.column_names)
    )
    return actual.num_rows
