"""Test helpers for building small tables and comparing results row by row."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundtrail.queries import sql
from fundtrail.schemas import TABLE_SCHEMAS


def day(n: int) -> date:
    """Return the n-th day of 2024."""
    return date.fromordinal(date(2023, 12, 31).toordinal() + n)


def make_timestamp(n: int, hour: int = 12, minute: int = 0) -> datetime:
    """Return a timestamp on the n-th day of 2024."""
    return datetime.combine(day(n), datetime.min.time()).replace(
        hour=hour, minute=minute
    )


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is an input table name or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def append_to_table(data_dir: Path, table: str, rows: Iterable[tuple]) -> None:
    """Append the rows to a table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def read_table_rows(data_dir: Path | str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, selecting only ``columns`` if any are given."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(data_dir: Path | str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in (Path(data_dir) / f"{table}.parquet" for table in TABLE_SCHEMAS):
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).to_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(
    result: DataFrame, query_name: str, data_dir: Path | str
) -> None:
    columns, expected = run_sql(data_dir, sql.load_sql(query_name))
    assert result.columns == columns
    assert_rows_equal(result, expected)


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, allowing for float error due to summation order."""
    actual = collect_sorted_rows(result)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-6)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def nulls_first_key(value):
        return (
            value is not None,
            [*map(nulls_first_key, value)] if isinstance(value, list) else value,
        )

    return sorted(rows, key=lambda row: [nulls_first_key(value) for value in row])
