"""Backward as-of lookups: the latest price on or before a date, with no staleness limit."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundspark.operators.joins import lookup
from fundspark.operators.series import build_price_series

# Dates are numbered as if every month had 32 days. Going back a calendar month is then a fixed
# offset, and a target such as 31 February sorts just after the real end of its month.
_SLOTS_PER_MONTH = 32
_CALENDAR_SLOT_SQL = (
    f"(year(nav_date) * 12 + month(nav_date)) * {_SLOTS_PER_MONTH} + day(nav_date)"
)


def calendar_window() -> WindowSpec:
    """Return a per-scheme window in date order that shares its sort with `lookback_window`."""
    return Window.partitionBy("scheme_code").orderBy("slot")


def with_calendar_slot(series: DataFrame) -> DataFrame:
    return series.withColumn("slot", F.expr(_CALENDAR_SLOT_SQL))


def lookback_window(months: int) -> WindowSpec:
    """Return a window over prices dated at least `months` calendar months before the current row.

    `last` over this frame performs an as-of lookup for every row of a series in a single pass,
    without a join. Requires the `slot` column added by `with_calendar_slot`.
    """
    return calendar_window().rangeBetween(
        Window.unboundedPreceding, -months * _SLOTS_PER_MONTH
    )


def asof_join(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add the price as of each request's `target_date` and its age, or nulls if there is none.

    Distinct scheme and target date pairs are unioned with the prices and forward-filled, so the
    window size is bounded by the number of dates however often a scheme is requested.
    """
    join_key = ["scheme_code", "target_date"]
    targets = requests.select(*join_key).dropna().distinct()
    prices = build_price_series(deliveries, only=requests)
    timeline = prices.select(
        "scheme_code",
        F.col("nav_date").alias("target_date"),
        F.struct("nav_date", "nav").alias("price"),
    ).unionByName(targets, allowMissingColumns=True)
    forward_fill_window = (
        Window.partitionBy("scheme_code")
        .orderBy("target_date", F.isnull("price"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    asof_prices = (
        timeline.withColumn(
            "found", F.last("price", ignorenulls=True).over(forward_fill_window)
        )
        .where("price IS NULL")
        .select(*join_key, "found.*")
    )
    age_days = F.datediff("target_date", "nav_date")
    return lookup(requests, asof_prices, join_key, "left").withColumn(
        "age_days", age_days
    )
