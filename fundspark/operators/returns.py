"""Absolute and annualised returns over the report horizons.

Returns are computed in two steps. The first builds *lookbacks*: one wide row per series with its
latest price and, for each horizon, the price as of the target date. The second computes the
returns from that row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.horizons import (
    HORIZONS,
    INCEPTION,
    MEASURES,
    ONE_DAY,
    YEAR_TO_DATE,
    Horizon,
)
from fundspark.functions.values import normalise_scheme_code
from fundspark.operators import day_blocks
from fundspark.operators.asof import (
    calendar_window,
    lookback_window,
    with_calendar_slot,
)
from fundspark.operators.joins import lookup
from fundspark.operators.series import build_price_blocks

REPORT_COLUMNS = ("nav_date", "nav", *MEASURES, "isin", "scheme_name", "scheme_code")


def select_lookback_prices(
    deliveries: DataFrame,
    key_col: str = "scheme_code",
    horizons: Sequence[Horizon] = HORIZONS,
    only: DataFrame | None = None,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Prune each series to the prices that `compute_latest_lookbacks` needs.

    Keeps the last day block of the series and the block holding the as-of price for each target
    date. Pass the required series as precomputed `blocks` to avoid scanning `deliveries`.
    """
    if blocks is None:
        blocks = build_price_blocks(deliveries, key_col, only)
    block_window = Window.partitionBy(key_col).orderBy("opens")
    series_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    asof_conditions = (
        f"opens <= {h.target} AND {h.target} < next_opens" for h in horizons
    )
    required_blocks = blocks.withColumns(
        {
            "first_date": F.min("opens").over(series_window),
            "last_date": F.max("closes").over(series_window),
            "next_opens": F.lead("opens").over(block_window),
        }
    ).where(" OR ".join(["next_opens IS NULL", *asof_conditions]))
    return day_blocks.unpack(required_blocks, key_col, "nav")


def compute_latest_lookbacks(
    series: DataFrame,
    key_col: str = "scheme_code",
    horizons: Sequence[Horizon] = HORIZONS,
) -> DataFrame:
    """Compute lookbacks from each series' own last date. All horizons share one shuffle."""
    window = Window.partitionBy(key_col)
    with_date_bounds = series.withColumns(
        {
            "first_date": F.min("nav_date").over(window),
            "last_date": F.max("nav_date").over(window),
        }
    )
    agg_exprs = ["max_by(nav, nav_date) AS last_nav"]
    for horizon in horizons:
        eligible_date = f"if(nav_date <= {horizon.target}, nav_date, NULL)"
        agg_exprs.append(f"max({eligible_date}) AS {horizon.past_date}")
        agg_exprs.append(f"max_by(nav, {eligible_date}) AS {horizon.past_nav}")
    return with_date_bounds.groupBy(key_col, "first_date", "last_date").agg(
        *map(F.expr, agg_exprs)
    )


def compute_month_end_lookbacks(series: DataFrame) -> DataFrame:
    """Compute point-in-time lookbacks from the last price of every month."""

    def past_price_cols(horizon, window_func, window_spec):
        return {
            horizon.past_date: window_func("nav_date").over(window_spec),
            horizon.past_nav: window_func("nav").over(window_spec),
        }

    window = calendar_window()
    cols = {"next_date": F.lead("nav_date").over(window)}
    cols |= past_price_cols(ONE_DAY, F.lag, window) | past_price_cols(
        INCEPTION, F.first, window
    )
    for horizon in HORIZONS:
        if horizon.months:
            cols |= past_price_cols(horizon, F.last, lookback_window(horizon.months))
    # The last price of a year is also a month-end price, so this window can run after the filter.
    prior_years_window = (
        Window.partitionBy("scheme_code")
        .orderBy(F.year("nav_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_calendar_slot(series)
        .withColumns(cols)
        .where("next_date IS NULL OR next_date > last_day(nav_date)")
        .withColumns(past_price_cols(YEAR_TO_DATE, F.last, prior_years_window))
        .withColumnsRenamed({"nav_date": "last_date", "nav": "last_nav"})
    )


def compute_measures(lookbacks: DataFrame) -> DataFrame:
    """Return the price and the seventeen return measures for each lookback row."""
    return lookbacks.selectExpr(
        "scheme_code",
        "last_date AS nav_date",
        "last_nav AS nav",
        *(f"{measure.expression} AS {name}" for name, measure in MEASURES.items()),
    )


def compute_month_end_returns(series: DataFrame) -> DataFrame:
    """Compute each scheme's report measures as of the end of every month that has a price."""
    return compute_measures(compute_month_end_lookbacks(series)).select(
        "scheme_code",
        F.last_day("nav_date").alias("month_end"),
        "nav_date",
        "nav",
        *MEASURES,
    )


def trace_returns(deliveries: DataFrame) -> DataFrame:
    """Return the report's intermediate values, one row per scheme and horizon with a past price."""
    horizon_structs = ", ".join(
        f"struct('{horizon.label}' AS horizon, last_date AS nav_date, last_nav AS nav,"
        f" {horizon.target} AS target_date, {horizon.past_date} AS past_date,"
        f" {horizon.past_nav} AS past_nav, {horizon.absolute_return} AS abs_return,"
        f" {horizon.annual_return} AS cagr)"
        for horizon in HORIZONS
    )
    return (
        compute_latest_lookbacks(select_lookback_prices(deliveries))
        .selectExpr("scheme_code", f"inline(array({horizon_structs}))")
        .where("past_date IS NOT NULL")
    )


def select_scheme_codes(master: DataFrame) -> DataFrame:
    return master.select(normalise_scheme_code("scheme_code").alias("scheme_code"))


def current_returns(
    deliveries: DataFrame, master: DataFrame, blocks: DataFrame | None = None
) -> DataFrame:
    """Return the latest price and return measures for each scheme in `master`.

    If given, `blocks` must hold the precomputed day blocks of only those schemes.
    """
    prices = select_lookback_prices(
        deliveries, only=select_scheme_codes(master), blocks=blocks
    )
    return compute_measures(compute_latest_lookbacks(prices))


def report(master: DataFrame, returns: DataFrame) -> DataFrame:
    """Build one report row per master entry with a matching scheme in `returns`."""
    entries = master.withColumn("scheme_code", normalise_scheme_code("scheme_code"))
    return lookup(entries, returns, "scheme_code").select("row_id", *REPORT_COLUMNS)
