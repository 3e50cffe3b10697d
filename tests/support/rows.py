"""Helpers for building, writing and comparing small test tables."""

import math
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from larder.sources import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table using a DDL schema or input table name. Omitted columns are null."""
    fields = [
        field.split()
        for field in schemas.SCHEMAS_BY_TABLE.get(schema, schema).split(",")
    ]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_df(spark, schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from a schema and rows, as accepted by ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), schemas.SCHEMAS_BY_TABLE.get(schema, schema)
    )


def write_dataset(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.SCHEMAS_BY_TABLE:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


@cache
def read_dataset(folder: str) -> SimpleNamespace:
    """Read every input table as a list of row objects, including duplicates."""

    def read_table(name):
        rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    return SimpleNamespace(
        **{name: read_table(name) for name in schemas.SCHEMAS_BY_TABLE}
    )


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement over the dataset's tables."""
    with duckdb.connect() as connection:
        for name in schemas.SCHEMAS_BY_TABLE:
            connection.execute(f"CREATE TABLE {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or iterable as tuples in deterministic order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-11) -> None:
    """Assert that rows match, ignoring order. Doubles may differ by the relative tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, wanted {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance) or (
            actual != actual and expected != expected
        )
    return actual == expected and type(actual) is type(expected)
