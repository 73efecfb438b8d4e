"""Queries for refreshing price series."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.errors import RequestLimitError
from fundspark.operators import feed, responses, routing
from fundspark.operators.ordering import get_max_date, with_row_number
from fundspark.operators.responses import REQUEST_KEY
from fundspark.operators.series import get_date_spans, get_series_endpoints
from fundspark.plans import refresh
from fundspark.plans.daily import DailyRun
from fundspark.queries.inputs import InputTables
from fundspark.session import pin, checkpoint_with_metrics
from fundspark.sources.remote import RecordedFeed


def update_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Route each tracked scheme to a quote append, incremental fetch, full fetch or no update."""
    inputs = InputTables(spark, folder)
    spans_df = get_date_spans(inputs["price_history"])
    quotes_df = feed.extract_quotes(inputs.current_feed())
    routes_df = routing.route_updates(
        inputs.tracked_codes(), spans_df, quotes_df, inputs.run_date
    )
    return routes_df.drop("quote_nav")


def fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the requests that a refresh must send to the history service."""
    return routing.plan_requests(routing.get_fetch_ranges(update_routes(spark, folder)))


def live_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate the daily download with recorded responses, and return one row per attempt."""
    inputs = InputTables(spark, folder)
    history_service = inputs.rehearsal("api_responses")
    feed_source = RecordedFeed(inputs["feed_lines"])
    run_date = inputs.required_run_date()
    return refresh.download_day(
        inputs.workspace, inputs["master_list"], run_date, feed_source, history_service
    ).rows


def resumable_download(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a download that is interrupted halfway and then resumed.

    The first run replays the day's recorded responses, and the restart the next day's. Returns one
    row per planned request with its attempts per run, the run that succeeded and the price count.
    """
    inputs = InputTables(spark, folder)
    workspace = inputs.workspace
    run_date = inputs.run_date
    plan_df = pin(
        refresh.plan_download(
            workspace, inputs["master_list"], inputs.current_feed(), run_date
        )
    )
    limited_service = replace(
        inputs.rehearsal("api_responses"),
        max_requests=_count_first_half_requests(plan_df),
    )
    with suppress(RequestLimitError):
        refresh.download_history(workspace, plan_df, limited_service, run_date)
    in_first_run = f"wave <= {workspace.responses.wave_count()}"
    restart_result = refresh.download_history(
        workspace, plan_df, inputs.rehearsal("retry_responses"), run_date
    )

    run_label_sql = f"if({in_first_run}, 'first', 'restart')"
    attempts_df = (
        workspace.responses.added()
        .groupBy(*REQUEST_KEY)
        .agg(
            F.expr(f"int(count_if({in_first_run})) AS first_attempts"),
            F.expr(f"int(count_if(NOT {in_first_run})) AS restart_attempts"),
            F.expr(f"max({run_label_sql}) FILTER (WHERE succeeded) AS succeeded_in"),
            F.expr("max(answered_by) FILTER (WHERE succeeded) AS response_id"),
        )
    )
    request_counts_df = (
        responses.get_prices_by_request(restart_result.rows)
        .groupBy(*REQUEST_KEY)
        .count()
    )
    series_counts_df = get_series_endpoints(
        workspace.store.deliveries(), only=plan_df
    ).select("scheme_code", "price_count")
    return (
        plan_df.join(attempts_df, REQUEST_KEY)
        .join(request_counts_df, REQUEST_KEY, "left")
        .join(series_counts_df, "scheme_code", "left")
        .selectExpr(
            "scheme_code",
            "chunk_no",
            *attempts_df.drop(*REQUEST_KEY).columns,
            "coalesce(count, 0) AS price_count",
            "coalesce(price_count, 0) AS series_prices",
        )
    )


def _count_first_half_requests(plan_df: DataFrame) -> int:
    """Count the requests for the first half (rounded up) of the planned schemes."""
    schemes_df, metrics = checkpoint_with_metrics(
        plan_df.groupBy("priority").count(), schemes=F.count("*")
    )
    first_half_df = with_row_number(schemes_df, ["priority"]).where(
        f"2 * position <= {metrics['schemes']} + 1"
    )
    return first_half_df.agg(F.sum("count")).first()[0] or 0


def open_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges whose latest logged request failed, which a retry would fetch."""
    return InputTables(spark, folder).workspace.open_ranges.read()


def retry_failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Retry the open ranges with the next day's recorded responses; return one row per request."""
    inputs = InputTables(spark, folder)
    result = refresh.retry_failed_requests(
        inputs.workspace, inputs.rehearsal("retry_responses")
    )
    outcome_columns = [
        "attempts",
        "succeeded",
        "response_id",
        "prices_added",
        "prices_changed",
        "nav_sum",
    ]
    return result.rows.select(*REQUEST_KEY, *outcome_columns)


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report which recorded requests succeeded within three attempts."""
    return responses.summarise_outcomes(
        responses.outcomes(InputTables(spark, folder)["api_responses"])
    )


def fetched_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Extract typed price records from the accepted responses."""
    return responses.extract_price_records(
        responses.outcomes(InputTables(spark, folder)["api_responses"])
    )


def history_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run one refresh and return all stored prices, each with its `source`."""
    inputs = InputTables(spark, folder)
    refresh.refresh_history(
        inputs.workspace,
        pin(inputs.completed_master()),
        inputs.current_feed(),
        inputs.run_date,
        inputs.service(),
    )
    return inputs.workspace.store.prices_with_source()


def feed_outage_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scheme's refresh outcome when an outage forces a fallback to the previous feed."""
    inputs = InputTables(spark, folder)
    workspace = inputs.workspace
    feed_df = inputs["feed_lines"]
    run_date = inputs.required_run_date()
    previous_feed_date = get_max_date(
        feed_df.where(feed_df.feed_date < run_date), "feed_date"
    )
    workspace.feeds.land(feed_df, [previous_feed_date] if previous_feed_date else [])
    run = DailyRun(
        workspace,
        inputs["master_list"],
        run_date,
        inputs.service(),
        allow_feed_outage=True,
    )
    return run.refresh().rows


def history_redownload(spark: SparkSession, folder: str) -> DataFrame:
    """Redownload ten years of history for every tracked scheme, and compare with stored prices."""
    inputs = InputTables(spark, folder)
    return refresh.redownload_history(
        inputs.workspace, inputs.completed_master(), inputs.run_date, inputs.service()
    ).rows


def onboard_new_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Detect newly registered funds and backfill their price history."""
    inputs = InputTables(spark, folder)
    return refresh.onboard_new_funds(
        inputs.workspace,
        inputs["master_list"],
        inputs.current_feed(),
        inputs.run_date,
        inputs.service(),
    ).rows
