"""Performance and risk metrics over each scheme's full price history.

Inputs have one price per scheme and date, so each window partition has at most one row per
calendar day. Functions that take `positive_prices` divide by the price and require `nav > 0`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.horizons import DAYS_PER_YEAR, annual_rate
from fundspark.operators.asof import lookback_window, with_calendar_slot
from fundspark.operators.series import compute_daily_returns, date_ordered_window

MIN_INSTALMENTS = 12

_NEWTON_STEPS = 100
_NEWTON_TOLERANCE = 1e-13
# Rounding error can keep the step size above the tolerance, so only a final step above this
# threshold counts as a failure to converge.
_NEWTON_FAILURE_THRESHOLD = 1e-9


def forward_fill_daily_prices(series: DataFrame) -> DataFrame:
    """Forward-fill prices to every calendar day between each series' first and last date."""
    days_to_next = F.datediff(
        F.lead("nav_date").over(date_ordered_window()), "nav_date"
    )
    return (
        series.withColumn("days", F.coalesce(days_to_next, F.lit(1)))
        .selectExpr("*", "explode(sequence(0, days - 1)) AS age")
        .selectExpr(
            "scheme_code",
            "date_add(nav_date, age) AS calendar_date",
            "nav_date",
            "nav",
            "age > 0 AS carried",
        )
    )


def compute_calendar_year_returns(series: DataFrame) -> DataFrame:
    """Compute each year's return from the last price before the year to the last price in it."""
    year_window = Window.partitionBy("scheme_code").orderBy("calendar_year")
    return (
        series.groupBy("scheme_code", F.year("nav_date").alias("calendar_year"))
        .agg(
            F.count("*").alias("price_count"),
            F.max("nav_date").alias("end_date"),
            F.max_by("nav", "nav_date").alias("end_nav"),
        )
        .select(
            "scheme_code",
            "calendar_year",
            "price_count",
            F.lag("end_date").over(year_window).alias("start_date"),
            F.lag("end_nav").over(year_window).alias("start_nav"),
            "end_date",
            "end_nav",
        )
        .withColumn("year_return", F.try_divide("end_nav", "start_nav") - 1)
    )


def rolling_returns(
    positive_prices: DataFrame, horizon_years: Sequence[int] = (1, 3, 5)
) -> DataFrame:
    """Summarise the annualised rolling returns ending on each date, per scheme and horizon."""
    lookback_cols = {
        f"past_{name}_{years}": F.last(name).over(lookback_window(12 * years))
        for years in horizon_years
        for name in ("nav_date", "nav")
    }
    stack_args = ", ".join(
        f"{n}, past_nav_date_{n}, past_nav_{n}" for n in horizon_years
    )
    return (
        with_calendar_slot(positive_prices)
        .withColumns(lookback_cols)
        .selectExpr(
            "*",
            f"stack({len(horizon_years)}, {stack_args}) AS (horizon_years, past_date, past_nav)",
        )
        .where("past_date IS NOT NULL")
        .withColumn(
            "rate",
            F.expr(annual_rate("nav / past_nav", "datediff(nav_date, past_date)")),
        )
        .groupBy("scheme_code", "horizon_years")
        .agg(
            F.count("*").alias("periods"),
            F.min("rate").alias("worst"),
            F.avg("rate").alias("average"),
            F.max("rate").alias("best"),
            F.expr("count_if(nav < past_nav) AS losing_periods"),
        )
    )


def compute_drawdowns(positive_prices: DataFrame) -> DataFrame:
    """Compute each scheme's maximum drawdown, peak/trough/recovery dates and current drawdown."""
    running_window = date_ordered_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    drawdown_struct = F.expr("if(drawdown < 0, struct(drawdown, nav_date, peak), NULL)")
    return (
        positive_prices.withColumn("peak", F.max("nav").over(running_window))
        .withColumn("drawdown", F.expr("nav / peak - 1"))
        .withColumn("worst", F.min(drawdown_struct).over(full_window))
        .selectExpr(
            "*",
            "worst.nav_date AS trough",
            "if(nav >= worst.peak, nav_date, NULL) AS high",
        )
        .groupBy("scheme_code")
        .agg(
            F.min("drawdown").alias("max_drawdown"),
            F.expr("max(high) FILTER (WHERE high < trough) AS peak_date"),
            F.max("trough").alias("trough_date"),
            F.expr("min(high) FILTER (WHERE high > trough) AS recovery_date"),
            F.max_by("drawdown", "nav_date").alias("current_drawdown"),
        )
    )


def yearly_volatility(positive_prices: DataFrame) -> DataFrame:
    """Compute the range and unannualised volatility of daily returns per scheme and year."""
    return (
        compute_daily_returns(positive_prices)
        .groupBy("scheme_code", F.year("nav_date").alias("calendar_year"))
        .agg(
            F.count("*").alias("return_count"),
            F.min("daily_return").alias("worst_day"),
            F.max("daily_return").alias("best_day"),
            F.stddev_samp("daily_return").alias("volatility"),
        )
    )


def _solve_growth_factor(years: Column, value: Column) -> Column:
    """Solve sum(g ** t for t in `years`) = `value` for g, where every t is positive.

    With x = ln g, the logarithm of the sum is increasing and convex, so Newton's method converges
    from any starting point. The log-sum-exp trick prevents overflow on extreme prices.
    """

    def newton_step(state: Column, _: Column) -> Column:
        max_exponent = F.greatest(
            state.x * F.array_max(years), state.x * F.array_min(years)
        )

        def add_term(acc: Column, t: Column) -> Column:
            term = F.exp(state.x * t - acc.largest)
            return F.struct(
                acc.largest,
                (acc.total + term).alias("total"),
                (acc.slope + t * term).alias("slope"),
            )

        def update_state(acc: Column) -> Column:
            delta = (
                (F.log(value) - acc.largest - F.log(acc.total)) * acc.total / acc.slope
            )
            return F.struct((state.x + delta).alias("x"), F.abs(delta).alias("move"))

        initial = F.struct(
            max_exponent.alias("largest"), F.expr("0d AS total"), F.expr("0d AS slope")
        )
        next_state = F.aggregate(years, initial, add_term, update_state)
        return F.when(state.move > _NEWTON_TOLERANCE, next_state).otherwise(state)

    def extract_root(state: Column) -> Column:
        not_converged = F.nanvl(state.move, F.lit(0.0)) > _NEWTON_FAILURE_THRESHOLD * (
            1 + F.abs(state.x)
        )
        error = F.raise_error(
            f"a monthly plan's rate did not settle in {_NEWTON_STEPS} steps"
        )
        return F.when(not_converged, error).otherwise(state.x)

    iterations = F.array_repeat(F.lit(0), _NEWTON_STEPS)
    return F.exp(
        F.aggregate(
            iterations, F.expr("struct(0d AS x, 1d AS move)"), newton_step, extract_root
        )
    )


def simulate_monthly_plans(positive_prices: DataFrame) -> DataFrame:
    """Compute the final value and annual growth factor of investing 1 at each month's first NAV."""
    monthly_prices = positive_prices.groupBy(
        "scheme_code", F.trunc("nav_date", "month")
    ).agg(
        F.min("nav_date").alias("bought_on"),
        F.min_by("nav", "nav_date").alias("bought_at"),
        F.max("nav_date").alias("closed_on"),
        F.max_by("nav", "nav_date").alias("closed_at"),
    )
    scheme_window = Window.partitionBy("scheme_code")
    # An instalment on the last date is worth 1 at any rate, so it is left out of the equation.
    held_filter = "FILTER (WHERE bought_on < nav_date)"
    return (
        monthly_prices.withColumns(
            {
                "nav_date": F.max("closed_on").over(scheme_window),
                "worth": F.max_by("closed_at", "closed_on").over(scheme_window)
                / F.col("bought_at"),
            }
        )
        .groupBy("scheme_code", "nav_date")
        .agg(
            F.count("*").alias("instalments"),
            F.sum("worth").alias("final_value"),
            F.expr(f"sum(worth) {held_filter} AS held_value"),
            F.expr(
                f"collect_list(datediff(nav_date, bought_on) / {DAYS_PER_YEAR}d) {held_filter} AS years"
            ),
        )
        .where(F.col("instalments") >= MIN_INSTALMENTS)
        .select(
            "scheme_code",
            "instalments",
            "nav_date",
            "final_value",
            _solve_growth_factor(F.col("years"), F.col("held_value")).alias(
                "growth_factor"
            ),
        )
    )
