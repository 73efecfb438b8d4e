"""Order-dependent operations that stay parallel on heavily skewed groups."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.session import pin


def get_max_date(df: DataFrame, column: str) -> dt.date | None:
    latest_row = df.select(column).orderBy(F.desc(column)).first()
    return latest_row[0] if latest_row else None


def collect_distinct_dates(df: DataFrame, column: str) -> list[dt.date]:
    """Collect the distinct dates in `column`, oldest first.

    This is safe to collect because the result has at most one value per calendar day.
    """
    return sorted(df.agg(F.collect_set(column)).first()[0])


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key.

    Uses an aggregation instead of a window, so hot keys are reduced map-side before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*key).agg(latest_row.alias("winner")).select(*key, "winner.*")


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition `df` evenly on `order_by` and add the partition ID as `slice`.

    The result is materialized because Spark resamples the range boundaries on each evaluation.
    """
    return pin(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )


def with_running_total_across_slices(
    sliced_df: DataFrame,
    output_column: str,
    amount: Column,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
) -> DataFrame:
    """Add the running total of `amount` within each group, ordered by `slice` and then `order_by`.

    Each slice is summed independently and then offset by the totals of the preceding slices, so a
    group is never collected into a window partition larger than one slice.
    """
    slice_window = Window.partitionBy(*group_by).orderBy("slice")
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    slice_key = F.struct(*group_by, "slice")
    offsets = (
        sliced_df.groupBy(*group_by, "slice")
        .agg(F.sum(amount).alias("amount"))
        .select(
            slice_key.alias("cell"),
            F.sum("amount").over(preceding_slices).alias("offset"),
        )
    )
    running_window = (
        Window.partitionBy("cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.withColumn("cell", slice_key)
        .join(offsets, "cell")
        .withColumn(
            output_column,
            F.coalesce("offset", F.lit(0)) + F.sum(amount).over(running_window),
        )
        .drop("cell", "slice", "offset")
    )


def with_running_total(
    df: DataFrame,
    output_column: str,
    amount: Column,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total of `amount` within each group, ordered by `order_by`."""
    return with_running_total_across_slices(
        partition_by_range(df, [*group_by, *order_by]),
        output_column,
        amount,
        order_by,
        group_by,
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, ordered by `order_by`."""
    return with_running_total(df, "position", F.lit(1), order_by, group_by)
