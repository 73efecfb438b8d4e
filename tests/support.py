"""Test helpers for building small tables and comparing results."""

import contextlib
import csv
import datetime as dt
import io
import itertools
import math
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema

from fundspark.schemas import INPUT_SCHEMAS

day = dt.date.fromisoformat

# Spark settings that enable whole-stage code generation, as in production.
CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Outage(Exception):
    """Raised to simulate an interrupted job."""


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts.

    `schema` is an input table name or a DDL string. Dates may be given as ISO strings.
    """
    column_types = dict(
        column.split() for column in INPUT_SCHEMAS.get(schema, schema).split(",")
    )
    records = [
        dict(row if isinstance(row, dict) else zip(column_types, row)) for row in rows
    ]
    for record in records:
        for name, value in record.items():
            if column_types[name] == "date" and isinstance(value, str):
                record[name] = day(value)
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_input_file(input_dir, name, rows):
    """Append `rows` to the input table `name` as a new Parquet file."""
    table_dir = Path(input_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def values(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, optionally selecting only `columns`."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def read_csv_rows(csv_path):
    """Read the header and rows of a CSV file or directory of part files without using Spark."""
    parts = []
    for path in (
        sorted(Path(csv_path).glob("part-*.csv"))
        if Path(csv_path).is_dir()
        else [Path(csv_path)]
    ):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return parts[0][0], [row for part in parts for row in part[1:]]


@contextlib.contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextlib.contextmanager
def failing(owner, name, after_calls=0, once_done=False):
    """Patch `owner.name` to raise `Outage` after `after_calls` calls, and assert that it does.

    If `once_done` is set, the failing call runs the original function before raising.
    """
    original = getattr(owner, name)
    call_counter = itertools.count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) < after_calls:
            return original(*args, **kwargs)
        if once_done:
            original(*args, **kwargs)
        raise Outage

    expect_failure = pytest.raises((Outage, StreamingQueryException))
    with mock.patch.object(owner, name, inject_failure), expect_failure as exc_info:
        yield
    assert "Outage" in exc_info.exconly()


def run_sql(input_dir, query):
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
    return connection.sql(query).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that a DataFrame has the same column names, types and rows as an Arrow table.

    Row order is ignored, and floats are compared with a tolerance.
    """
    assert actual.dtypes == [
        (c.name, c.dataType.simpleString()) for c in _to_spark_schema(expected)
    ]
    actual_rows, expected_rows = (
        _sort_rows(zip(*table.to_pydict().values()))
        for table in (actual.toArrow(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_spark_schema(table):
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True)


def _sort_rows(rows):
    """Sort rows by their non-float columns first, so that rounding error cannot reorder them."""
    rows = list(rows)
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    sort_indices = sorted(
        range(len(rows[0]) if rows else 0), key=float_indices.__contains__
    )
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
