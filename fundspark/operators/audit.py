"""Data quality checks on the price store: gaps, revisions, jumps, frozen prices and mismatches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.operators import day_blocks
from fundspark.operators.ordering import latest_per_key, partition_by_range
from fundspark.operators.series import (
    SERIES_KEY,
    get_series_endpoints,
    date_ordered_window,
    is_usable,
    lookup_prices,
    with_previous_price,
)
from fundspark.schemas import PRICES
from fundspark.session import pin

# A price change is a jump if the higher price is more than this many times the lower.
JUMP_FACTOR = 1.25

# A price is frozen once it has been published this many times in a row (one trading week).
MIN_FROZEN_RUN_LENGTH = 5


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    return latest_per_key(
        quotes.select(*SERIES_KEY, "feed_date", "nav"), SERIES_KEY, ["feed_date"]
    )


def find_ignored_corrections(quotes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return stored prices that differ from the latest feed quote for the same scheme and date."""
    latest_quotes = pin(_get_latest_quotes(quotes).withColumnRenamed("nav", "feed_nav"))
    stored_prices = lookup_prices(deliveries, latest_quotes).withColumnRenamed(
        "nav", "stored_nav"
    )
    return latest_quotes.join(stored_prices, SERIES_KEY).where("feed_nav != stored_nav")


def find_gaps(series: DataFrame) -> DataFrame:
    """Find gaps between a scheme's consecutive prices and count the market days missed in each.

    A market day is one on which over half of the active schemes have a price, so no holiday
    calendar is needed. The series are scanned once, to find the breaks between runs of days.
    """
    adjacent_dates = series.select(
        "scheme_code",
        "nav_date",
        F.lag("nav_date").over(date_ordered_window()).alias("earlier"),
        F.lead("nav_date").over(date_ordered_window()).alias("later"),
    )
    # A series also has a break before its first price and after its last, with one date null.
    break_before_sql = (
        "if(earlier IS NULL OR datediff(nav_date, earlier) > 1, nav_date, NULL)"
    )
    break_after_sql = "if(later IS NULL, nav_date, NULL)"
    breaks = pin(
        adjacent_dates.selectExpr(
            "scheme_code",
            f"stack(2, {break_before_sql}, earlier, nav_date, {break_after_sql}, nav_date, later)"
            " AS (found, before_date, after_date)",
        )
        .where("found IS NOT NULL")
        .drop("found")
    )
    # Safe to broadcast: at most one row per calendar day, regardless of the number of schemes.
    calendar = F.broadcast(_count_prior_market_days(breaks))
    gap_start_calendar = calendar.selectExpr(
        "date_sub(day, 1) AS before_date", "open_days"
    )
    return (
        breaks.join(gap_start_calendar, "before_date")
        .join(
            calendar.selectExpr("day AS after_date", "open_days AS open_by_end"),
            "after_date",
        )
        .selectExpr(*breaks.columns, "open_by_end - open_days AS missed_days")
        .where("missed_days > 0")
    )


def _count_prior_market_days(breaks: DataFrame) -> DataFrame:
    """Count the market days (`open_days`) before each `day` that starts or follows a price run."""
    events = breaks.selectExpr(
        "stack(2, after_date, 1, int(before_date IS NULL),"
        " date_add(before_date, 1), -1, -int(after_date IS NULL)) AS (day, priced, alive)"
    )
    day_window = Window.orderBy("day")
    is_market_day = F.sum("majority").over(day_window) > 0
    days_to_next_event = F.datediff(F.lead("day").over(day_window), "day")
    return (
        events.where("day IS NOT NULL")
        .groupBy("day")
        .agg(F.expr("sum(2 * priced - alive) AS majority"))
        .withColumn("stretch", F.when(is_market_day, days_to_next_event).otherwise(0))
        .select(
            "day",
            (F.sum("stretch").over(day_window) - F.col("stretch")).alias("open_days"),
        )
    )


def find_gap_fill_prices(
    deliveries: DataFrame,
    spans: DataFrame,
    fetched_prices: DataFrame,
    quotes: DataFrame,
) -> DataFrame:
    """Return prices for missing dates within a series, preferring fetched prices to feed quotes."""
    candidates = fetched_prices.selectExpr(
        *SERIES_KEY, "nav", "'fetch' AS source"
    ).unionByName(
        _get_latest_quotes(quotes).selectExpr(*SERIES_KEY, "nav", "'feed' AS source")
    )
    in_range_prices = pin(
        latest_per_key(candidates, SERIES_KEY, [F.col("source") == "fetch"])
        .join(spans, "scheme_code")
        .where("first_date < nav_date AND nav_date < last_date")
        .select(*candidates.columns)
    )
    # Filter the store first so that the full store is not on the build side of the anti join.
    return in_range_prices.join(
        lookup_prices(deliveries, in_range_prices), SERIES_KEY, "left_anti"
    )


def find_revisions(deliveries: DataFrame) -> DataFrame:
    """Find dates that were delivered with different prices and summarize the changes."""
    usable_deliveries = deliveries.where(is_usable())
    min_max_aggs = {"low_nav": "min(nav)", "high_nav": "max(nav)"}
    blocks = day_blocks.pack(usable_deliveries, "scheme_code", **min_max_aggs)
    revised_dates = pin(
        day_blocks.unpack(blocks, "scheme_code", *min_max_aggs).where(
            "low_nav < high_nav"
        )
    )
    runs = partition_by_range(
        usable_deliveries.join(revised_dates, SERIES_KEY, "left_semi"),
        [*SERIES_KEY, "arrival_id"],
    ).selectExpr(
        "*", "1L AS deliveries", "0L AS changes", "nav AS first_nav", "nav AS final_nav"
    )
    # A single date can have an unbounded number of deliveries, so aggregate in two stages: within
    # each slice first, so that only the per-slice summaries are merged in a single task.
    for group_key in ([*SERIES_KEY, "slice"], SERIES_KEY):
        previous_nav = F.lag("final_nav").over(
            Window.partitionBy(*group_key).orderBy("arrival_id")
        )
        runs = (
            runs.withColumn("changed", F.col("first_nav") != previous_nav)
            .groupBy(*group_key)
            .agg(
                F.min("arrival_id").alias("arrival_id"),
                F.sum("deliveries").alias("deliveries"),
                (F.sum("changes") + F.count_if("changed")).alias("changes"),
                F.min_by("first_nav", "arrival_id").alias("first_nav"),
                F.max_by("final_nav", "arrival_id").alias("final_nav"),
            )
        )
    return runs.drop("arrival_id").join(revised_dates, SERIES_KEY)


def find_price_jumps(
    positive_prices: DataFrame, factor: float = JUMP_FACTOR
) -> DataFrame:
    """Find jumps from the previous price. `reverted` marks one-day spikes that did not persist."""

    def is_jump(left_col: str, right_col: str):
        return (F.col(left_col) > factor * F.col(right_col)) | (
            F.col(right_col) > factor * F.col(left_col)
        )

    return (
        with_previous_price(positive_prices)
        .withColumn("next_nav", F.lead("nav").over(date_ordered_window()))
        .where(is_jump("nav", "previous_nav"))
        .withColumns(
            {
                "ratio": F.expr("nav / previous_nav"),
                "reverted": ~is_jump("next_nav", "previous_nav"),
            }
        )
        .drop("next_nav")
    )


def find_frozen_runs(
    series: DataFrame, min_prices: int = MIN_FROZEN_RUN_LENGTH
) -> DataFrame:
    """Find runs of at least `min_prices` consecutive equal prices, regardless of date gaps.

    A publisher that repeats its last price makes a scheme look up to date and risk-free. A run is
    `ongoing` if it reaches the end of its series. No shuffle is needed beyond the series' own.
    Nearly every run has length one, so each run is summarized from its last row instead of with a
    group-by.
    """
    date_window = date_ordered_window()
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)

    def value_at_run_start(column: str):
        return F.max(F.expr(f"if(nav <=> previous_nav, NULL, {column})")).over(
            cumulative_window
        )

    return (
        with_previous_price(series)
        .withColumns(
            {
                "position": F.row_number().over(date_window),
                "next_nav": F.lead("nav").over(date_window),
                "next_date": F.lead("nav_date").over(date_window),
            }
        )
        .withColumns(
            {
                "first_date": value_at_run_start("nav_date"),
                "first_position": value_at_run_start("position"),
            }
        )
        .where("next_date IS NULL OR nav IS DISTINCT FROM next_nav")
        .selectExpr(
            "scheme_code",
            "first_date",
            "if(nav = 0, 0d, nav) AS nav",
            "nav_date AS last_date",
            "position - coalesce(first_position, 1) + 1L AS price_count",
            "next_date IS NULL AS ongoing",
        )
        .where(F.col("price_count") >= min_prices)
    )


def summarize_refresh_changes(
    routes: DataFrame, written_prices: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return each routed scheme's added and changed counts and its latest price after a refresh."""
    old_prices = lookup_prices(before, written_prices).withColumnRenamed(
        "nav", "old_nav"
    )
    change_counts = (
        written_prices.join(old_prices, SERIES_KEY, "left")
        .groupBy("scheme_code")
        .agg(
            F.expr("count_if(old_nav IS NULL) AS prices_added"),
            F.expr("count_if(old_nav != nav) AS prices_changed"),
        )
    )
    latest_prices = get_series_endpoints(after, only=routes).selectExpr(
        "scheme_code", "last_date AS nav_date", "last_nav AS nav"
    )
    return (
        routes.selectExpr("scheme_code", "route", "last_date AS previous_date")
        .join(change_counts, "scheme_code", "left")
        .fillna({"prices_added": 0, "prices_changed": 0})
        .join(latest_prices, "scheme_code", "left")
    )


def _join_expected_and_stored(expected: DataFrame, stored: DataFrame) -> DataFrame:
    join_key = list(PRICES.key)
    return expected.selectExpr(*join_key, "nav AS expected").join(
        stored.selectExpr(*join_key, "nav AS stored"), join_key, "full"
    )


def reconcile(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the prices stored in the database with the expected prices, per fund."""
    return (
        _join_expected_and_stored(expected, stored)
        .groupBy("isin")
        .agg(
            F.expr("count_if(expected = stored) AS matching"),
            F.expr("count_if(expected != stored) AS differing"),
            F.expr("count_if(stored IS NULL) AS missing"),
            F.expr("count_if(expected IS NULL) AS extra"),
            F.expr("min(if(expected <=> stored, NULL, nav_date)) AS first_problem"),
        )
    )


def summarize_reload_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize each fund's rows before and after a full reload of the price table."""
    return (
        _join_expected_and_stored(after, before)
        .withColumn("kept_date", F.expr("if(expected IS NULL, NULL, nav_date)"))
        .groupBy("isin")
        .agg(
            F.count("stored").alias("rows_before"),
            F.count("expected").alias("rows_after"),
            F.expr("count_if(expected IS NULL) AS rows_lost"),
            F.min("kept_date").alias("first_date"),
            F.max("kept_date").alias("last_date"),
            F.max_by("expected", "kept_date").alias("last_nav"),
        )
    )
