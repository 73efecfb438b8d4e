"""Database constraints implemented as queries, since files do not enforce them.

The checks identify a row by its first column, which is unique in every input table.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.operators.joins import lookup
from fundspark.schemas import TableSpec


def out_of_range(spec: TableSpec) -> dict[str, Column]:
    """Return an out-of-range condition per bounded column. NaN is out of range; null is not."""
    return {
        name: ~F.col(name).between(low, high)
        for name, (low, high) in spec.ranges.items()
    }


def _build_column_checks(spec: TableSpec) -> list[tuple[str, str, Column]]:
    null_checks = [(name, "not_null", F.isnull(name)) for name in spec.required]
    length_checks = [
        (name, "too_long", F.expr(f"length({name}) > {limit}"))
        for name, limit in spec.max_lengths.items()
    ]
    return null_checks + length_checks


def _explode_violations(rows: DataFrame, violations: Iterable[Column]) -> DataFrame:
    return (
        rows.select(_row_key(rows), F.explode(F.array(*violations)).alias("fault"))
        .where("fault IS NOT NULL")
        .select("row_key", "fault.*")
    )


def _row_key(rows: DataFrame) -> Column:
    return F.col(rows.columns[0]).cast("string").alias("row_key")


def range_faults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per value outside its column's bounds."""
    violations = (
        F.when(
            is_violated, F.expr(f"struct('{name}' AS column_name, {name} AS bad_value)")
        )
        for name, is_violated in out_of_range(spec).items()
    )
    return _explode_violations(rows, violations)


def column_faults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per not-null or maximum-length violation."""
    violations = (
        F.when(
            is_violated, F.expr(f"struct('{name}' AS column_name, '{rule}' AS rule)")
        )
        for name, rule, is_violated in _build_column_checks(spec)
    )
    return _explode_violations(rows, violations)


def repeated_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per duplicate key; `second_key` holds the key columns after the ISIN."""
    key_suffix = F.concat_ws(
        ",", *(F.col(name).cast("string") for name in spec.key[1:])
    )
    return (
        rows.dropna(subset=list(spec.key))
        .groupBy(*spec.key)
        .agg(F.count("*").alias("row_count"))
        .where("row_count > 1")
        .select("isin", key_suffix.alias("second_key"), "row_count")
    )


def find_orphans(rows: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the rows whose ISIN is not in the fund registry."""
    return (
        rows.select(_row_key(rows), "isin")
        .where("isin IS NOT NULL")
        .join(funds.select("isin"), "isin", "left_anti")
        .select("row_key", "isin")
    )


def with_registered_flag(rows: DataFrame, funds: DataFrame) -> DataFrame:
    """Add `registered`: whether the row's `isin` has an exact match in the fund registry."""
    registry = funds.selectExpr("isin", "true AS registered")
    return lookup(rows, registry, "isin", "left").fillna({"registered": False})


def with_rule_violations(
    rows: DataFrame, spec: TableSpec, funds: DataFrame
) -> DataFrame:
    """Add `broken_rules`, e.g. ["sector:too_long"]; it is empty for rows that are valid to load."""
    checks = _build_column_checks(spec)
    checks += [
        (name, "out_of_range", is_violated)
        for name, is_violated in out_of_range(spec).items()
    ]
    checks += [("isin", "unregistered", F.expr("isin IS NOT NULL AND NOT registered"))]
    labels = (
        F.when(is_violated, f"{name}:{rule}") for name, rule, is_violated in checks
    )
    return (
        with_registered_flag(rows, funds)
        .withColumn("broken_rules", F.array_compact(F.array(*labels)))
        .drop("registered")
    )
