"""Route series updates to the feed where possible, falling back to the history service."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.functions.values import date_literal, once
from fundspark.operators.series import MAX_GAP_DAYS

# The history service only accepts ranges under five years; this stays safely within the limit.
CHUNK_DAYS = 1819

# History service query string, formatted with the start date, end date and scheme code.
QUERY_FORMAT = "query_type=historical_period&from_date=%s&to_date=%s&sd_id=%s"


@dataclass(frozen=True)
class RefreshConfig:
    """Configuration for a price refresh.

    `max_gap_days` is the maximum number of days after a series' last date that a quote can be
    appended. Values above 1 save requests after weekends but can skip trading days.
    `history_days` is the number of days covered by a full download.
    """

    max_gap_days: int = MAX_GAP_DAYS
    history_days: int = 3650

    def can_append(self, quote_date: Column | str, last_date: Column | str) -> Column:
        return F.datediff(quote_date, last_date).between(1, self.max_gap_days)

    def history_start(self, run_date: dt.date | None) -> Column:
        return F.date_sub(date_literal(run_date), self.history_days)


DEFAULT_REFRESH_CONFIG = RefreshConfig()


def route_updates(
    codes: DataFrame,
    date_spans: DataFrame,
    quotes: DataFrame,
    run_date: dt.date | None,
    config: RefreshConfig = DEFAULT_REFRESH_CONFIG,
) -> DataFrame:
    """Assign each scheme code a `route`: "append", "full", "current" or "incremental".

    The "full" and "incremental" routes also get `fetch_from` and `fetch_to`. `quotes` must come
    from a single feed.
    """
    today = date_literal(run_date)
    route = (
        F.when(config.can_append("quote_date", "last_date"), "append")
        .when(F.isnull("last_date"), "full")
        .when(F.col("last_date") >= today, "current")
        .otherwise("incremental")
    )
    needs_fetch = F.col("route").isin("full", "incremental")
    start_date = F.coalesce(F.date_add("last_date", 1), config.history_start(run_date))
    feed_quotes = quotes.selectExpr(
        "scheme_code", "nav_date AS quote_date", "nav AS quote_nav"
    )
    return (
        codes.join(date_spans.select("scheme_code", "last_date"), "scheme_code", "left")
        .join(feed_quotes, "scheme_code", "left")
        .withColumn("route", route)
        .withColumns(
            {
                "fetch_from": F.when(needs_fetch, start_date),
                "fetch_to": F.when(needs_fetch, today),
            }
        )
    )


def get_fetch_ranges(routes: DataFrame) -> DataFrame:
    """Return the date range to fetch from the history service for each scheme that needs one."""
    return routes.where("fetch_from <= fetch_to").select(
        "scheme_code", "fetch_from", "fetch_to"
    )


def get_full_download_ranges(
    codes: DataFrame, run_date: dt.date, config: RefreshConfig = DEFAULT_REFRESH_CONFIG
) -> DataFrame:
    """Return the date range of a full download for every scheme code."""
    return codes.withColumns(
        {
            "fetch_from": config.history_start(run_date),
            "fetch_to": date_literal(run_date),
        }
    )


def plan_requests(ranges: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Split each range into contiguous, non-overlapping requests of at most `chunk_days` days."""
    offsets = f"sequence(0, datediff(fetch_to, fetch_from), {chunk_days})"
    query = F.format_string(
        QUERY_FORMAT,
        F.col("from_date").cast("string"),
        F.col("to_date").cast("string"),
        "scheme_code",
    )
    return (
        ranges.selectExpr("*", f"posexplode({offsets}) AS (chunk, days_in)")
        .selectExpr(
            "scheme_code",
            "chunk + 1 AS chunk_no",
            "date_add(fetch_from, days_in) AS from_date",
            f"least(date_add(fetch_from, days_in + {chunk_days - 1}), fetch_to) AS to_date",
        )
        .withColumn("query_string", query)
    )


def classify_quotes(
    quotes: DataFrame,
    date_spans: DataFrame,
    config: RefreshConfig = DEFAULT_REFRESH_CONFIG,
) -> DataFrame:
    """Assign each quote from successive feeds an `action`: "append", "late" or "backfill".

    Each append advances the scheme's last date, which becomes the `previous_date` that the next
    feed's quote is compared with. A scheme has one quote per feed, so the size of the aggregated
    array is bounded by the number of calendar days.
    """

    def append_last_date(acc: Column, quote: Column) -> Column:
        previous = F.element_at(acc, -1)
        updated = F.when(
            config.can_append(quote.nav_date, previous), quote.nav_date
        ).otherwise(previous)
        return F.concat(acc, F.array(updated))

    sorted_quotes = F.sort_array(
        F.collect_list(F.struct("feed_date", "nav_date", "nav"))
    )
    action = (
        F.when(config.can_append("nav_date", "previous_date"), "append")
        .when(F.expr("nav_date <= previous_date"), "late")
        .otherwise("backfill")
    )
    return (
        quotes.groupBy("scheme_code")
        .agg(sorted_quotes.alias("quotes"))
        .join(date_spans.select("scheme_code", "last_date"), "scheme_code", "left")
        .withColumn(
            "last_dates",
            once(F.aggregate("quotes", F.array("last_date"), append_last_date)),
        )
        .selectExpr(
            "scheme_code", "last_dates", "posexplode(quotes) AS (feed_no, quote)"
        )
        .selectExpr(
            "quote.feed_date",
            "scheme_code",
            "quote.nav_date",
            "quote.nav",
            "last_dates[feed_no] AS previous_date",
        )
        .withColumn("action", action)
    )
