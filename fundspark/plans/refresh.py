"""Jobs that ingest prices into the store from the feed and the history service."""

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fundspark.functions.values import valid_code
from fundspark.operators import feed, master, responses, routing
from fundspark.operators.joins import lookup
from fundspark.operators.routing import DEFAULT_REFRESH_CONFIG, RefreshConfig
from fundspark.operators.series import SERIES_KEY, get_series_endpoints, lookup_prices
from fundspark.plans.master import build_from_registry
from fundspark.plans.result import JobResult
from fundspark.session import pin, checkpoint_with_metrics, run_concurrently
from fundspark.sources.remote import FeedService, HistoryService, LiveHistoryService
from fundspark.workspace import Workspace

# Name of the finding that holds the daily cycle's failed requests, by `feed_date`.
FAILURES_BY_FEED = "failed_requests_by_feed"


def gather_prices(
    routes: DataFrame, service: HistoryService
) -> tuple[DataFrame, DataFrame]:
    """Return the new prices for `routes`, tagged with their `source`, and the request outcomes.

    `routes` must already be materialised with `pin`.
    """
    outcomes = pin(service.fetch(routing.get_fetch_ranges(routes)))
    feed_prices = routes.where("route = 'append'").selectExpr(
        "scheme_code", "quote_date AS nav_date", "quote_nav AS nav", "'feed' AS source"
    )
    return feed_prices.unionByName(_extract_fetched_prices(outcomes)), outcomes


def store_prices(
    workspace: Workspace,
    prices: DataFrame,
    outcomes: DataFrame,
    service: HistoryService,
    run_date: dt.date | None = None,
    label: str | None = None,
) -> JobResult:
    """Append fetched prices to the store and update the open ranges from the request outcomes.

    No counts are collected when `label` is set, as those prices may already have been written.
    """
    observation = None if label else Observation()
    with workspace.open_ranges.updating(outcomes):
        written = workspace.store.add(prices, run_date, label, observation)
    service.finish()
    return JobResult(written, observation.get if observation else {})


def _extract_fetched_prices(outcomes: DataFrame) -> DataFrame:
    return responses.build_fetched_series(outcomes).withColumn("source", F.lit("fetch"))


def plan_routes(
    workspace: Workspace,
    entries: DataFrame,
    feed_lines: DataFrame,
    run_date: dt.date,
    config: RefreshConfig = DEFAULT_REFRESH_CONFIG,
) -> DataFrame:
    """Choose an update route for each listed scheme based on the store and `feed_lines`."""
    codes = master.tracked_codes(entries)
    date_spans = workspace.store.spans()
    return pin(
        routing.route_updates(
            codes, date_spans, feed.extract_quotes(feed_lines), run_date, config
        )
    )


def plan_download(
    workspace: Workspace,
    entries: DataFrame,
    feed_lines: DataFrame,
    run_date: dt.date,
    config: RefreshConfig = DEFAULT_REFRESH_CONFIG,
) -> DataFrame:
    """Return the requests a refresh would send, with each scheme's first `row_id` as `priority`."""
    backfilled = pin(master.backfill_codes(entries, feed_lines))
    routes = plan_routes(workspace, backfilled, feed_lines, run_date, config)
    priorities = backfilled.groupBy("scheme_code").agg(
        F.min("row_id").alias("priority")
    )
    return routing.plan_requests(routing.get_fetch_ranges(routes)).join(
        priorities, "scheme_code"
    )


def download_history(
    workspace: Workspace,
    requests: DataFrame,
    history_service: LiveHistoryService,
    run_date: dt.date,
) -> JobResult:
    """Download `requests`, resuming any interrupted run, and store the prices from all of them.

    Returns the request outcomes. Failed requests are recorded as "failed_requests" and their
    ranges stay open.
    """
    download = history_service.download(requests)
    outcomes = pin(download.outcomes())
    store_result, failure_counts = run_concurrently(
        lambda: store_prices(
            workspace,
            _extract_fetched_prices(outcomes),
            outcomes,
            history_service,
            run_date,
        ),
        lambda: workspace.record(
            failed_requests=responses.get_failed_requests(outcomes)
        ),
    )
    return JobResult(outcomes, download.counts | failure_counts | store_result.counts)


def download_day(
    workspace: Workspace,
    entries: DataFrame,
    run_date: dt.date,
    feed_service: FeedService,
    history_service: LiveHistoryService,
    config: RefreshConfig = DEFAULT_REFRESH_CONFIG,
) -> JobResult:
    """Download and save the feed and all responses a refresh needs, without updating the store.

    Returns every attempt made in this run. Requests that exhausted their retries are recorded as
    "failed_requests". Only those are resent by a later download or by the refresh.
    """
    feed_download = None
    if not workspace.feeds.has(run_date):
        feed_download = feed_service.download(run_date)
        workspace.feeds.land(feed_download.lines, [run_date])
    feed_lines = workspace.feeds.read([run_date])
    download = history_service.download(
        plan_download(workspace, entries, feed_lines, run_date, config)
    )
    failed = download.sent.where(
        f"attempt = {responses.MAX_ATTEMPTS} AND NOT succeeded"
    )
    counts = workspace.record(
        failed_requests=failed.selectExpr(*responses.REQUEST_KEY, "attempt AS attempts")
    )
    attempts = download.sent.selectExpr(
        "query_string AS request",
        "attempt",
        "succeeded",
        "answered_by AS response_id",
        "http_status",
        "bigint(length(body)) AS body_length",
    )
    if feed_download:
        attempt_exprs = ["'feed' AS request", "attempt", "succeeded", "http_status"]
        attempts = attempts.unionByName(
            feed_download.attempts.selectExpr(*attempt_exprs), True
        )
    return JobResult(attempts, download.counts | counts)


def refresh_history(
    workspace: Workspace,
    entries: DataFrame,
    feed_lines: DataFrame,
    run_date: dt.date,
    service: HistoryService,
    config: RefreshConfig = DEFAULT_REFRESH_CONFIG,
) -> JobResult:
    """Bring the series of every master entry up to date, and return the prices written."""
    routes = plan_routes(workspace, entries, feed_lines, run_date, config)
    return execute_routes(workspace, entries, routes, run_date, service)


def execute_routes(
    workspace: Workspace,
    entries: DataFrame,
    routes: DataFrame,
    run_date: dt.date,
    service: HistoryService,
) -> JobResult:
    """Run the appends and fetches planned by `plan_routes`, and return the prices written.

    Entries without a code and failed requests are recorded without blocking other schemes, and
    failed date ranges stay open. All prices are committed atomically at the end, so an interrupted
    run leaves the store unchanged.
    """
    prices, outcomes = gather_prices(routes, service)
    entries_without_code = entries.where(valid_code("scheme_code").isNull())
    failed = responses.get_failed_requests(outcomes)
    store_result, counts = run_concurrently(
        lambda: store_prices(workspace, prices, outcomes, service, run_date),
        lambda: workspace.record(
            entries_without_code=entries_without_code, failed_requests=failed
        ),
    )
    return store_result.with_counts(counts)


def retry_failed_requests(workspace: Workspace, service: HistoryService) -> JobResult:
    """Refetch every open range and store the results, superseding any existing prices.

    A refresh never revisits a failed range once a later price has arrived. Returns each request
    with its price change counts. Ranges that fail again are recorded as "ranges_still_open", and
    the next retry requests only those.
    """
    deliveries_before = workspace.store.deliveries()
    ranges = workspace.open_ranges.settle().toDF(
        "scheme_code", "fetch_from", "fetch_to"
    )
    outcomes, counts = checkpoint_with_metrics(
        service.fetch(ranges), requests=F.count("*")
    )
    counts |= store_prices(
        workspace, _extract_fetched_prices(outcomes), outcomes, service
    ).counts
    counts |= workspace.record(ranges_still_open=workspace.open_ranges.settle())
    return JobResult(
        responses.with_price_change_counts(outcomes, deliveries_before), counts
    )


def redownload_history(
    workspace: Workspace,
    entries: DataFrame,
    run_date: dt.date,
    service: HistoryService,
    config: RefreshConfig = DEFAULT_REFRESH_CONFIG,
    keep_if_empty: bool = False,
) -> JobResult:
    """Overwrite the store with a full download and return the new prices alongside `old_nav`.

    With `keep_if_empty`, an empty download is treated as an outage and the store is left unchanged.
    """
    deliveries_before = workspace.store.deliveries()
    codes = master.tracked_codes(entries)
    ranges = pin(routing.get_full_download_ranges(codes, run_date, config))
    outcomes = pin(service.fetch(ranges))
    fetched, counts = checkpoint_with_metrics(
        responses.build_fetched_series(outcomes), prices_written=F.count("*")
    )
    counts |= workspace.record(
        failed_requests=responses.get_failed_requests(outcomes),
        schemes_without_prices=ranges.select("scheme_code").join(
            fetched.select("scheme_code").distinct(), "scheme_code", "left_anti"
        ),
    )
    should_overwrite = counts["prices_written"] > 0 or not keep_if_empty
    if should_overwrite:
        with workspace.open_ranges.updating(outcomes):
            workspace.store.replace(fetched.selectExpr("0L AS arrival_id", "*"))
    service.finish()
    old_prices = lookup_prices(deliveries_before, fetched).withColumnRenamed(
        "nav", "old_nav"
    )
    comparison = fetched.join(old_prices, SERIES_KEY, "left")
    return JobResult(comparison, counts, published=should_overwrite)


def onboard_new_funds(
    workspace: Workspace,
    old_entries: DataFrame,
    feed_lines: DataFrame,
    run_date: dt.date,
    service: HistoryService,
    config: RefreshConfig = DEFAULT_REFRESH_CONFIG,
) -> JobResult:
    """Rebuild the master list from the registry, refresh it, and summarise each new entry's series.

    New funds that still have no price are recorded as "new_funds_without_prices".
    """
    deliveries_before = workspace.store.deliveries()
    master_result = build_from_registry(workspace, feed_lines)
    refresh_result = refresh_history(
        workspace, master_result.rows, feed_lines, run_date, service, config
    )
    new_entries = pin(master.find_new_entries(master_result.rows, old_entries))
    counts_before = get_series_endpoints(deliveries_before, new_entries).selectExpr(
        "scheme_code", "price_count AS prices_before"
    )
    endpoints_after = get_series_endpoints(workspace.store.deliveries(), new_entries)
    summary = pin(
        lookup(new_entries, counts_before, "scheme_code", "left")
        .transform(lookup, endpoints_after, "scheme_code", "left")
        .selectExpr(
            *master.ENTRY_COLUMNS,
            "coalesce(prices_before, 0) AS prices_before",
            "coalesce(price_count, 0) AS prices_after",
            "first_date",
            "last_date",
            "last_nav",
        )
    )
    counts = workspace.record(
        new_funds_without_prices=summary.where("prices_after = 0")
    )
    return JobResult(
        summary,
        master_result.counts | refresh_result.counts | counts,
        master_result.published,
    )
