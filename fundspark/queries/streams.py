"""Queries that run a stream over all available data in a table and return its output."""

from pyspark.sql import DataFrame, SparkSession

from fundspark.operators.series import SERIES_KEY
from fundspark.queries.inputs import InputTables
from fundspark.streaming import feeds, monitors, returns


def stream_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tracked quote's outcome: appended, ignored as late, or sent to backfill."""
    inputs = InputTables(spark, folder)
    feed_source = inputs.arriving_feeds()
    scheme_codes = inputs.streamed_codes
    feeds.start_ingest(inputs.workspace, feed_source, scheme_codes).awaitTermination()
    return feeds.ingest_decisions(inputs.workspace).added()


def stream_daily_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run one refresh per feed and return the prices written, each with its latest feed date."""
    inputs = InputTables(spark, folder)
    feed_source = inputs.arriving_feeds()
    scheme_codes = inputs.streamed_codes
    feeds.start_daily_cycle(
        inputs.workspace, feed_source, scheme_codes, inputs.service()
    ).awaitTermination()
    changes_df = inputs.workspace.store.latest_changes()
    return changes_df.selectExpr(*SERIES_KEY, "nav", "source", "run_date AS feed_date")


def stream_returns_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered fund's latest price and returns, updated as prices arrive."""
    inputs = InputTables(spark, folder)
    price_stream = inputs.stream("price_history", in_any_order=True)
    returns.start_returns_refresh(
        inputs.workspace, price_stream, inputs["master_list"], inputs["funds"]
    ).awaitTermination()
    return inputs.workspace.table(returns.LIVE_RETURNS).read()


def stream_late_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per scheme, the prices dated after, on or before the latest date seen so far."""
    inputs = InputTables(spark, folder)
    monitors.start_late_prices(
        inputs.workspace, inputs.stream("price_history")
    ).awaitTermination()
    return inputs.workspace.table(monitors.LATE_PRICES).read()


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count history service attempts, timeouts, throttling and errors per five-minute window."""
    inputs = InputTables(spark, folder)
    attempt_stream = inputs.stream("api_responses", in_any_order=True)
    monitors.start_fetch_health(inputs.workspace, attempt_stream).awaitTermination()
    return inputs.workspace.table(monitors.FETCH_HEALTH).read()
