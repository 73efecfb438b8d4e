"""Data quality queries that find input rows violating the database constraints."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.operators import constraints
from fundspark.queries.inputs import InputTables
from fundspark.schemas import FACTSHEETS, FUNDS, HOLDINGS, PRICES, RETURNS, TableSpec

# Maps each input table to the spec of the database table whose constraints it must satisfy.
_CHILD_TABLES = {
    "fund_navs": PRICES,
    "fund_returns": RETURNS,
    "factsheet_uploads": FACTSHEETS,
    "holding_uploads": HOLDINGS,
}
_ALL_TABLES = {"funds": FUNDS, **_CHILD_TABLES}


def _run_check_on_tables(
    inputs: InputTables,
    tables: Mapping[str, TableSpec],
    check: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    violation_dfs = (
        check(inputs[name], spec).select(F.lit(name).alias("table_name"), "*")
        for name, spec in tables.items()
    )
    return reduce(DataFrame.unionByName, violation_dfs)


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-range prices, returns and holding weights."""
    tables_with_ranges = {
        name: spec for name, spec in _ALL_TABLES.items() if spec.ranges
    }
    return _run_check_on_tables(
        InputTables(spark, folder), tables_with_ranges, constraints.range_faults
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in each table."""
    return _run_check_on_tables(
        InputTables(spark, folder), _ALL_TABLES, constraints.repeated_keys
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan rows that do not reference a registered fund."""
    inputs = InputTables(spark, folder)
    return _run_check_on_tables(
        inputs,
        _CHILD_TABLES,
        lambda df, _: constraints.find_orphans(df, inputs["funds"]),
    )


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find nulls in required columns and strings that exceed their maximum length."""
    return _run_check_on_tables(
        InputTables(spark, folder), _ALL_TABLES, constraints.column_faults
    )
