"""Streams that apply daily feeds to the price store.

Each micro-batch contains a bounded number of complete feeds, in date order. The streams use the
price store as their state, so they see prices backfilled between batches. No watermark is used,
because lateness is relative to each scheme's own last date.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundspark.operators import feed, master, responses, routing
from fundspark.operators.ordering import get_max_date
from fundspark.operators.routing import DEFAULT_REFRESH_CONFIG, RefreshConfig
from fundspark.plans.refresh import FAILURES_BY_FEED, gather_prices, store_prices
from fundspark.session import pin, run_concurrently
from fundspark.sources.arriving_feeds import ArrivingFeeds
from fundspark.sources.batches import BatchTable
from fundspark.sources.remote import HistoryService
from fundspark.streaming.admission import start_in_feed_order
from fundspark.workspace import Workspace

_INGEST_STREAM_NAME = "feed_ingest"
_DAILY_CYCLE_STREAM_NAME = "daily_cycle"


def resolve_tracked_codes(master_entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the master list's tracked codes, backfilling missing ones from the latest feed."""
    latest_feed_df = feed.filter_by_feed_date(lines, get_max_date(lines, "feed_date"))
    return pin(
        master.tracked_codes(master.backfill_codes(master_entries, latest_feed_df))
    )


def ingest_decisions(workspace: Workspace) -> BatchTable:
    """Return the table that records the action `start_ingest` took for each tracked quote."""
    schema = (
        "feed_date date, scheme_code string, nav_date date, nav double, previous_date date,"
        " action string"
    )
    return BatchTable(
        workspace.spark,
        f"{workspace.stream_path(_INGEST_STREAM_NAME)}/decisions",
        schema,
    )


def backfill_requests(workspace: Workspace) -> BatchTable:
    """Return the table of schemes whose quote left too large a gap to append, by feed date."""
    schema = "feed_date date, scheme_code string, previous_date date"
    return BatchTable(
        workspace.spark,
        f"{workspace.stream_path(_INGEST_STREAM_NAME)}/backfill",
        schema,
    )


def _filter_tracked_quotes(lines: DataFrame, codes: DataFrame) -> DataFrame:
    return feed.extract_quotes(lines).join(codes, "scheme_code", "left_semi")


def start_ingest(
    workspace: Workspace,
    feeds: ArrivingFeeds,
    get_tracked_codes: Callable[[], DataFrame],
    config: RefreshConfig = DEFAULT_REFRESH_CONFIG,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append new quotes for tracked schemes, ignore late ones, and record gaps for backfill.

    `get_tracked_codes` is called for each batch, so list changes take effect without a restart.
    """

    def process_feeds(lines: DataFrame, feed_dates: list[dt.date]) -> None:
        codes, spans = run_concurrently(get_tracked_codes, workspace.store.spans)
        # Persist the decisions first for idempotency. A retried batch then finishes applying them,
        # instead of reclassifying its quotes against a store that may already contain them.
        label = f"{_INGEST_STREAM_NAME}-{feed_dates[0]}-{feed_dates[-1]}"
        classified_df = routing.classify_quotes(
            _filter_tracked_quotes(lines, codes), spans, config
        )
        decisions_df = ingest_decisions(workspace).add(classified_df, label)
        accepted_df = decisions_df.where("action = 'append'").withColumn(
            "source", F.lit("feed")
        )
        gaps_df = decisions_df.where("action = 'backfill'").drop(
            "nav_date", "nav", "action"
        )
        run_concurrently(
            lambda: workspace.store.add(accepted_df, feed_dates[-1], label),
            lambda: backfill_requests(workspace).add(gaps_df, label),
        )

    return start_in_feed_order(
        workspace, _INGEST_STREAM_NAME, feeds, process_feeds, trigger_interval
    )


def start_daily_cycle(
    workspace: Workspace,
    feeds: ArrivingFeeds,
    get_tracked_codes: Callable[[], DataFrame],
    service: HistoryService,
    config: RefreshConfig = DEFAULT_REFRESH_CONFIG,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Refresh the tracked series for each feed in order, using the feed date as the run date.

    Fetched prices dated after the run date are dropped, so catching up on old feeds gives the same
    result as running daily. A feed whose prices were already stored is never reapplied. The date
    ranges of its failed requests stay open for retry, and those requests are reported under
    `FAILURES_BY_FEED`.
    """
    store = workspace.store

    def refresh_prices(
        run_date: dt.date,
        codes: DataFrame,
        quotes: DataFrame,
        batch_service: HistoryService,
    ) -> None:
        routes = pin(
            routing.route_updates(codes, store.spans(), quotes, run_date, config)
        )
        prices, outcomes = gather_prices(routes, batch_service)
        failure_reports = {
            f"{FAILURES_BY_FEED}/feed_date={run_date}": responses.get_failed_requests(
                outcomes
            )
        }
        as_of_prices = prices.where(f"source = 'feed' OR nav_date <= DATE '{run_date}'")
        label = f"{_DAILY_CYCLE_STREAM_NAME}-{run_date}"
        run_concurrently(
            lambda: workspace.record(**failure_reports),
            lambda: store_prices(
                workspace, as_of_prices, outcomes, batch_service, run_date, label
            ),
        )

    def process_feeds(lines: DataFrame, feed_dates: list[dt.date]) -> None:
        codes, batch_service = run_concurrently(
            get_tracked_codes, service.for_many_fetches
        )
        quotes = pin(_filter_tracked_quotes(lines, codes))
        for feed_date in feed_dates:
            if not store.has_change(f"{_DAILY_CYCLE_STREAM_NAME}-{feed_date}"):
                refresh_prices(
                    feed_date,
                    codes,
                    feed.filter_by_feed_date(quotes, feed_date),
                    batch_service,
                )

    return start_in_feed_order(
        workspace, _DAILY_CYCLE_STREAM_NAME, feeds, process_feeds, trigger_interval
    )
