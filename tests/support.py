"""Helpers for building small inputs and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cellreach.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse a string such as ``01-31 09:30`` as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


def make_arrow_table(name: str, data: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record, strict=True)) for record in data], schema
    )


def table(spark, name: str, data: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, data))


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return _sort_rows(
        tuple(record.values())
        for record in records(df.select(*columns) if columns else df)
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, including duplicates, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        _sort_rows(zip(*(result[name].to_pylist() for name in sort_columns)))
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} != {expected_row}"


def count_rows_per_file(location: str) -> dict[Path, int]:
    """Return the row count of each Parquet file under a local directory."""
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(location.removeprefix("file:")).rglob("*.parquet")
    }
