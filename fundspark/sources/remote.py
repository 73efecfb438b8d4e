"""Clients for the publisher's two services: the daily feed and per-scheme price history."""

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.errors import RequestLimitError, FeedUnavailableError
from fundspark.functions.values import date_literal
from fundspark.operators import feed, responses
from fundspark.operators.ordering import with_row_number
from fundspark.operators.responses import MAX_ATTEMPTS, REQUEST_KEY
from fundspark.operators.routing import plan_requests
from fundspark.session import pin, checkpoint_with_metrics
from fundspark.sources.http_client import (
    FEED_RETRY_POLICY,
    HISTORY_RETRY_POLICY,
    HttpClient,
)
from fundspark.sources.response_log import ResponseLog

log = logging.getLogger(__name__)

# Default number of requests per connection in a wave (request batch). This takes a few minutes.
WAVE_REQUESTS_PER_CONNECTION = 200
# Each wave reads whole Parquet pages of the queue, and a default-sized page would span many waves.
_QUEUE_PAGE_ROWS = 100


@dataclass(frozen=True)
class FeedDownload:
    """Downloaded feed lines, plus each `attempt` with its `http_status` and `succeeded` flag."""

    lines: DataFrame
    attempts: DataFrame


class FeedService(Protocol):
    def download(self, feed_date: dt.date) -> FeedDownload:
        """Download the feed, dated `feed_date`. Raises `FeedUnavailableError` if there is none."""


@dataclass(frozen=True)
class LiveFeed:
    """Downloads the feed from `url`. An error page is treated as a failed attempt."""

    spark: SparkSession
    url: str
    client: HttpClient

    def download(self, feed_date: dt.date) -> FeedDownload:
        request_df = self.spark.range(1).select(F.lit(self.url).alias("url"))
        attempts_df, metrics = checkpoint_with_metrics(
            self.client.download(request_df, FEED_RETRY_POLICY),
            feeds=F.count_if("succeeded"),
        )
        if not metrics["feeds"]:
            raise FeedUnavailableError(
                f"{MAX_ATTEMPTS} attempts got no feed from {self.url}"
            )
        response_df = attempts_df.where("succeeded").withColumn(
            "feed_date", date_literal(feed_date)
        )
        return FeedDownload(feed.lines_of(response_df), attempts_df)


@dataclass(frozen=True)
class RecordedFeed:
    """Replays recorded feed lines. Any date that has lines succeeds on the first attempt."""

    lines: DataFrame

    def download(self, feed_date: dt.date) -> FeedDownload:
        lines = feed.filter_by_feed_date(self.lines, feed_date)
        if lines.isEmpty():
            raise FeedUnavailableError(f"no feed is recorded for {feed_date}")
        attempt_exprs = ["1 AS attempt", "200 AS http_status", "true AS succeeded"]
        return FeedDownload(lines, lines.limit(1).selectExpr(*attempt_exprs))


class HistoryService(Protocol):
    def fetch(self, ranges: DataFrame) -> DataFrame:
        """Return the request outcomes for the `(scheme_code, fetch_from, fetch_to)` ranges."""

    def for_many_fetches(self) -> "HistoryService":
        """Return an equivalent service that precomputes any work shared between fetches."""
        return self

    def finish(self) -> None:
        """Mark the fetched prices as stored, so that later fetches send new requests."""


@dataclass(frozen=True)
class DownloadResult:
    """The attempts `sent` in this run and the successful responses `reused` from earlier runs."""

    sent: DataFrame
    reused: DataFrame
    counts: dict[str, int]

    def outcomes(self) -> DataFrame:
        last_attempts_df = self.sent.where(
            f"succeeded OR attempt = {MAX_ATTEMPTS}"
        ).unionByName(self.reused)
        return responses.outcomes_from_last_attempts(
            last_attempts_df.withColumn("response_id", F.col("answered_by"))
        )


@dataclass(frozen=True)
class LiveHistoryService(HistoryService):
    """Calls the history service in waves of `wave_size` requests, persisting each on completion.

    A restarted download skips requests that already have a successful response in `responses`. An
    interruption therefore loses at most one wave, and a failed task only its share of one. A run
    stops after `max_requests`, for example to respect a daily quota. Progress is tracked per `job`,
    so a retry job neither reuses nor resets the progress of an interrupted refresh.

    If `recordings` is set, the recorded attempts are replayed unchanged, including failures,
    instead of calling the service. This simulates a download without any network calls.
    """

    url: str
    client: HttpClient
    responses: ResponseLog
    recordings: DataFrame | None = None
    wave_size: int | None = None
    max_requests: int | None = None
    job: str = "refresh"

    def download(self, requests: DataFrame) -> DownloadResult:
        """Send the `requests` with no stored successful response, in `priority` order if given."""
        prior_wave_count = self.responses.wave_count()
        successes_df = self.responses.unused(self.job).where("succeeded")
        completed_df = successes_df.selectExpr(*REQUEST_KEY, "true AS is_done")
        flagged_df, counts = checkpoint_with_metrics(
            requests.join(completed_df, REQUEST_KEY, "left"),
            requests=F.count("*"),
            requests_skipped=F.count("is_done"),
        )
        pending_count = counts["requests"] - counts["requests_skipped"]
        self._send(flagged_df.where("is_done IS NULL"), pending_count)
        reused_df = successes_df.join(
            flagged_df.where("is_done"), REQUEST_KEY, "left_semi"
        )
        sent_df = self.responses.after(prior_wave_count)
        return DownloadResult(
            sent_df, reused_df, counts | {"requests_sent": pending_count}
        )

    def fetch(self, ranges: DataFrame) -> DataFrame:
        return self.download(plan_requests(ranges)).outcomes()

    def finish(self) -> None:
        self.responses.mark_used(self.job)

    def _send(self, requests: DataFrame, request_count: int) -> None:
        limit = (
            request_count
            if self.max_requests is None
            else min(request_count, self.max_requests)
        )
        wave_size = (
            self.wave_size or WAVE_REQUESTS_PER_CONNECTION * self.client.connections
        )
        queue_df = self._queue(requests) if limit else None
        for offset in range(0, limit, wave_size):
            end = min(offset + wave_size, limit)
            self._send_wave(queue_df.where(F.col("position").between(offset + 1, end)))
            log.info("%d of %d requests have ended", end, request_count)
        if limit == self.max_requests:
            raise RequestLimitError(
                f"{limit} of {request_count} requests were sent; run again to go on"
            )

    def _queue(self, requests: DataFrame) -> DataFrame:
        """Materialize the requests sorted by `position`, so each wave can skip the others' rows."""
        order_cols = [
            name for name in ("priority", *REQUEST_KEY) if name in requests.columns
        ]
        numbered_df = with_row_number(requests, order_cols).select(
            *REQUEST_KEY, "query_string", "position"
        )
        if self.recordings is not None:
            numbered_df = responses.with_recorded_responses(
                pin(numbered_df), self.recordings
            )
        return pin(numbered_df.sortWithinPartitions("position"), _QUEUE_PAGE_ROWS)

    def _send_wave(self, requests: DataFrame) -> None:
        wave = self.responses.wave_count() + 1
        response_id_expr = f"{wave << 40}L + (position - 1) * {MAX_ATTEMPTS} + attempt"
        requests = requests.withColumn(
            "url", F.concat(F.lit(f"{self.url}?"), "query_string")
        )
        answered_by_expr = response_id_expr
        if self.recordings is not None:
            requests = requests.withColumn(
                "recorded_ids", F.col("recorded.response_id")
            )
            answered_by_expr = "get(recorded_ids, attempt - 1)"
        attempts_df = self.client.download(requests, HISTORY_RETRY_POLICY).selectExpr(
            "*",
            f"{response_id_expr} AS response_id",
            f"{answered_by_expr} AS answered_by",
            f"{wave} AS wave",
        )
        output_df = attempts_df.drop("url", "position", "recorded_ids")
        self.responses.add(output_df.withColumn("job", F.lit(self.job)))


@dataclass(frozen=True)
class RecordedHistory(HistoryService):
    """Replays recorded attempts, returning every recorded request that overlaps a given range."""

    recorded: DataFrame
    to_outcomes: Callable[[DataFrame], DataFrame] = responses.outcomes

    def fetch(self, ranges: DataFrame) -> DataFrame:
        requested_df = ranges.withColumnRenamed("scheme_code", "wanted_code")
        overlap_condition = "scheme_code = wanted_code AND from_date <= fetch_to AND to_date >= fetch_from"
        return self.to_outcomes(
            self.recorded.join(requested_df, F.expr(overlap_condition), "left_semi")
        )

    def for_many_fetches(self) -> "RecordedHistory":
        return RecordedHistory(pin(self.to_outcomes(self.recorded)), lambda df: df)
