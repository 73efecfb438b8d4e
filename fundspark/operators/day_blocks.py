"""Aggregation per key and day that shuffles blocks of days instead of individual days.

This is `groupBy(key_col, "nav_date")` pivoted so that one row holds sixteen consecutive days. A
block has a fixed size however often its dates repeat, and there are about a tenth as many blocks
as prices. Hash tables and shuffles shrink accordingly, which roughly halves the cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

DAYS_PER_BLOCK = 16

_DAY_OFFSET_SQL = f"pmod(unix_date(nav_date), {DAYS_PER_BLOCK})"


def _group_by_block(rows: DataFrame, key_col: str) -> GroupedData:
    block_start = F.expr("date_sub(nav_date, day) AS block_start")
    return rows.withColumn("day", F.expr(_DAY_OFFSET_SQL)).groupBy(key_col, block_start)


def pack(rows: DataFrame, key_col: str, **daily_aggs: str) -> DataFrame:
    """Return one row per key and `block_start`, with an array per SQL aggregate in `daily_aggs`.

    `opens` and `closes` are the first and last dates in the block that have a row.
    """

    def build_pivot_sql(aggregate: str) -> str:
        return ", ".join(
            f"{aggregate} FILTER (WHERE day = {day})" for day in range(DAYS_PER_BLOCK)
        )

    return _group_by_block(rows, key_col).agg(
        F.expr("min(nav_date) AS opens"),
        F.expr("max(nav_date) AS closes"),
        *(
            F.expr(f"array({build_pivot_sql(aggregate)}) AS {name}")
            for name, aggregate in daily_aggs.items()
        ),
    )


def non_null_day_mask(array_col: str) -> Column:
    """Return a bitmask of the days on which `array_col` is non-null; bit 0 is the first day."""
    return F.expr(
        " + ".join(
            f"if({array_col}[{day}] IS NULL, 0, {1 << day})"
            for day in range(DAYS_PER_BLOCK)
        )
    )


def unpack(
    blocks: DataFrame,
    key_col: str,
    array_col: str,
    *other_array_cols: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode blocks into one row per key and `nav_date` on which `array_col` is non-null.

    The columns in `keep` are repeated for each day of their block.
    """
    return (
        blocks.selectExpr("*", f"posexplode({array_col}) AS (day, value)")
        .where("value IS NOT NULL")
        .selectExpr(
            key_col,
            *keep,
            "date_add(block_start, day) AS nav_date",
            f"value AS {array_col}",
            *(f"{name}[day] AS {name}" for name in other_array_cols),
        )
    )


def unpack_matching_keys(
    blocks: DataFrame, keys: DataFrame, key_col: str, array_col: str
) -> DataFrame:
    """Unpack only the rows whose `key_col` and `nav_date` are in `keys`, joining at block level."""
    join_key = [key_col, "block_start"]
    day_masks = _group_by_block(keys, key_col).agg(
        F.expr("bit_or(shiftleft(1, day)) AS wanted")
    )
    # When `keys` is small, Spark pushes the semi join below the aggregation in `pack`.
    matched_blocks = blocks.join(day_masks, join_key, "left_semi").join(
        day_masks, join_key
    )
    daily_rows = unpack(matched_blocks, key_col, array_col, keep=["wanted"])
    return daily_rows.where(f"getbit(wanted, {_DAY_OFFSET_SQL}) = 1").drop("wanted")
