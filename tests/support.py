"""Helpers for building small test inputs and comparing results against reference SQL."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterproof.days import day_key
from meterproof.frames import create_small_df
from meterproof.sources.schemas import (
    CHANGES,
    FILES,
    HES,
    MDM,
    REGISTERS,
    REGISTRY,
    REQUESTS,
    VENDORS,
    TableSchema,
)
from meterproof.sources.tables import Sources

TABLE_SCHEMAS = (REGISTRY, HES, MDM, FILES, CHANGES, VENDORS, REQUESTS, REGISTERS)
SUCCESS = ("Success", "Successfully Completed")
DEFAULT_INSTALL_DATE = date(2020, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_timestamp(day: date, hours: float = 0, **timedelta_kwargs: float) -> datetime:
    return datetime.combine(day, time()) + timedelta(hours=hours, **timedelta_kwargs)


def make_interval_times(day: date, count: int, minutes: int = 10) -> list[datetime]:
    return [make_timestamp(day, minutes=minutes * step) for step in range(count)]


def meter(
    number,
    status=1,
    installed=DEFAULT_INSTALL_DATE,
    kind="smart",
    vendor=1,
    interval=30,
    replaces=None,
) -> tuple:
    return number, status, installed, kind, vendor, interval, replaces


def make_hes_rows(
    number, timestamps: Iterable[datetime], outcome=SUCCESS, energy=100, arrived=None
) -> list[tuple]:
    """Build upstream (HES) rows. Arrival time defaults to one hour after each reading."""
    return [
        (number, timestamp, *outcome, energy, arrived or timestamp + timedelta(hours=1))
        for timestamp in timestamps
    ]


def make_mdm_rows(
    number, day: date, timestamps: Iterable[datetime | None], energy=100, arrived=None
) -> list[tuple]:
    """Build downstream (MDM) rows keyed to ``day``. Arrival time defaults to 02:00 the next day."""
    return [
        (number, day_key(day), timestamp, energy, arrived or make_timestamp(day, 26))
        for timestamp in timestamps
    ]


def table(
    spark: SparkSession, table_schema: TableSchema, rows: Iterable[Sequence]
) -> DataFrame:
    return create_small_df(spark, rows, table_schema.schema)


def sources(
    spark: SparkSession, registry: Iterable, hes: Iterable = (), mdm: Iterable = ()
) -> Sources:
    return Sources(
        table(spark, REGISTRY, registry), table(spark, HES, hes), table(spark, MDM, mdm)
    )


def write_rows(path: Path, table_schema: TableSchema, rows: Sequence[Sequence]) -> None:
    columns = {
        name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
        for index, (name, data_type) in enumerate(table_schema.columns.items())
    }
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every source table as Parquet. Tables missing from ``tables`` are written empty."""
    for table_schema in TABLE_SCHEMAS:
        write_rows(
            data_dir / f"{table_schema.name}.parquet",
            table_schema,
            tables.get(table_schema.name, []),
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(path: str) -> dict[str, int]:
    """Return the modification time of each data file under ``path``, keyed by relative path."""
    data_files = (file for file in Path(path).rglob("part-*") if file.is_file())
    return {str(file.relative_to(path)): file.stat().st_mtime_ns for file in data_files}


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_schema in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_schema.name}.parquet").create_view(
                table_schema.name
            )
        return conn.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that columns, types and rows match the SQL result, ignoring row order. Return the row count."""
    actual, expected = df.toArrow(), run_sql(statement, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        column.name for column in actual.schema if pa.types.is_floating(column.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.schema.names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, atol=1e-9
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{actual_row} != {expected_row}")
    return actual.num_rows
