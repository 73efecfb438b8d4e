"""Filter and deduplicate raw price deliveries into series with one price per date.

Deliveries are always aggregated by scheme and date before any grouping by scheme alone. This
allows partial aggregation before the shuffle and reduces skew by spreading a heavily duplicated
scheme across its dates. Each scheme then has at most one row per calendar day, so window
partitions are bounded in size.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundspark.functions.values import date_literal, is_finite
from fundspark.operators import day_blocks
from fundspark.session import repartition_by_row_count

SERIES_KEY = ["scheme_code", "nav_date"]

# Prices up to this many days apart count as consecutive, which covers a weekend plus a holiday.
MAX_GAP_DAYS = 4

_LATEST_NAV_SQL = "max_by(nav, arrival_id)"


def is_usable() -> Column:
    """Check that a delivery has a date and a finite price. Zero and negative prices are valid."""
    return F.isnotnull("nav_date") & is_finite("nav")


def date_ordered_window(key_col: str = "scheme_code") -> WindowSpec:
    return Window.partitionBy(key_col).orderBy("nav_date")


def build_price_blocks(
    deliveries: DataFrame, key_col: str = "scheme_code", only: DataFrame | None = None
) -> DataFrame:
    """Pack each series into day blocks, keeping the latest arrival for each date.

    `only` restricts the result to the given keys. If it is small enough to broadcast, Spark
    applies it at the scan; otherwise it is joined to the blocks, which no longer have hot keys.
    """
    blocks = day_blocks.pack(
        deliveries.where(is_usable()), key_col, nav=_LATEST_NAV_SQL
    )
    if only is None:
        return blocks
    return blocks.join(only.select(key_col).distinct(), key_col, "left_semi")


def build_price_series(
    deliveries: DataFrame, key_col: str = "scheme_code", only: DataFrame | None = None
) -> DataFrame:
    """Return one `nav` per key and `nav_date`, with each series in a single partition.

    Counts the deliveries first, so that larger inputs get more partitions rather than larger ones.
    """
    blocks = repartition_by_row_count(
        build_price_blocks(deliveries, key_col, only), deliveries.count(), key_col
    )
    return day_blocks.unpack(blocks, key_col, "nav")


def deduplicate_prices(
    deliveries: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Return the rows of `build_price_series` without repartitioning, for non-window operations."""
    return day_blocks.unpack(
        build_price_blocks(deliveries, only=only), "scheme_code", "nav"
    )


def positive_series(deliveries: DataFrame) -> DataFrame:
    """Return the series with only positive prices, for measures that divide by price."""
    return build_price_series(deliveries).where("nav > 0")


def fund_deliveries(fund_navs: DataFrame) -> DataFrame:
    """Convert a copy of the database's price table to deliveries keyed by `isin`.

    Files do not enforce the table's key, so its rows need the same deduplication as the store's.
    """
    return fund_navs.withColumnRenamed("nav_id", "arrival_id")


def lookup_prices(deliveries: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the deduplicated prices for the schemes and dates in `keys`.

    `keys` is applied in the same way as `only` in `build_price_blocks`.
    """
    return day_blocks.unpack_matching_keys(
        build_price_blocks(deliveries), keys, "scheme_code", "nav"
    )


def compact(deliveries: DataFrame) -> DataFrame:
    """Return the deduplicated prices with their `arrival_id`, `versions` count and `position`."""
    daily_aggs = {
        "nav": _LATEST_NAV_SQL,
        "arrival_id": "max(arrival_id)",
        "versions": "count(*)",
    }
    blocks = day_blocks.pack(deliveries.where(is_usable()), "scheme_code", **daily_aggs)
    repartitioned = repartition_by_row_count(blocks, deliveries.count(), "scheme_code")
    prices = day_blocks.unpack(repartitioned, "scheme_code", *daily_aggs)
    return prices.withColumn(
        "position", F.row_number().over(date_ordered_window()).cast("bigint")
    )


def get_date_spans(deliveries: DataFrame) -> DataFrame:
    """Return each series' `first_date`, `last_date` and `last_arrival`.

    These aggregates do not require deduplication.
    """
    return (
        deliveries.where(is_usable())
        .groupBy("scheme_code")
        .agg(
            F.min("nav_date").alias("first_date"),
            F.max("nav_date").alias("last_date"),
            F.max("arrival_id").alias("last_arrival"),
        )
    )


def get_series_endpoints(
    deliveries: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Return each series' price count and its first and last price and date."""
    return (
        build_price_blocks(deliveries, only=only)
        .groupBy("scheme_code")
        .agg(
            F.expr("sum(size(array_compact(nav))) AS price_count"),
            F.expr("min(opens) AS first_date"),
            F.expr("min_by(nav[datediff(opens, block_start)], opens) AS first_nav"),
            F.expr("max(closes) AS last_date"),
            F.expr("max_by(nav[datediff(closes, block_start)], closes) AS last_nav"),
        )
    )


def compute_freshness(deliveries: DataFrame, run_date: dt.date | None) -> DataFrame:
    """Return each scheme's raw row count, series endpoints and lag in days behind `run_date`."""
    return (
        deliveries.groupBy("scheme_code")
        .agg(F.count("*").alias("raw_rows"))
        .join(get_series_endpoints(deliveries), "scheme_code", "left")
        .fillna({"price_count": 0})
        .withColumn("days_behind", F.datediff(date_literal(run_date), "last_date"))
    )


def with_previous_price(series: DataFrame, key_col: str = "scheme_code") -> DataFrame:
    """Add `previous_date` and `previous_nav`, which are null for a series' first price."""
    window = date_ordered_window(key_col)
    return series.withColumns(
        {
            "previous_date": F.lag("nav_date").over(window),
            "previous_nav": F.lag("nav").over(window),
        }
    )


def compute_daily_returns(
    positive_prices: DataFrame, key_col: str = "scheme_code"
) -> DataFrame:
    """Add `daily_return`, keeping only prices within `MAX_GAP_DAYS` of the previous price."""
    return (
        with_previous_price(positive_prices, key_col)
        .where(F.datediff("nav_date", "previous_date") <= MAX_GAP_DAYS)
        .withColumn("daily_return", F.expr("nav / previous_nav - 1"))
    )
