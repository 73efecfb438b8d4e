"""End-to-end pipelines from the daily feed to the report and the database.

A failure in one stage aborts the run before the next. Every stage publishes atomically and is
idempotent, so a failed run can be completed by rerunning it.
"""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fundspark.errors import JobAbortedError
from fundspark.operators import audit
from fundspark.operators.routing import DEFAULT_REFRESH_CONFIG, RefreshConfig
from fundspark.plans import master, refresh, report, sync
from fundspark.plans.result import JobResult
from fundspark.session import run_concurrently
from fundspark.sources import csv_files
from fundspark.sources.remote import HistoryService
from fundspark.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """Daily pipeline run for a workspace whose archive contains the raw feed for `run_date`.

    If that feed is missing the run aborts, unless `allow_feed_outage` is set. In that case it falls
    back to the latest earlier feed, if any, and fetches missing prices from the history service.
    """

    workspace: Workspace
    entries: DataFrame
    run_date: dt.date
    service: HistoryService
    rules: RefreshConfig = DEFAULT_REFRESH_CONFIG
    allow_feed_outage: bool = False

    def refresh(self) -> JobResult:
        """Backfill the master list's codes, refresh its series and return per-scheme changes."""
        store = self.workspace.store
        deliveries_before = store.deliveries()
        _, routes, refresh_result = self._up_to_refresh()
        changes = audit.summarize_refresh_changes(
            routes, refresh_result.rows, deliveries_before, store.deliveries()
        )
        return JobResult(changes, refresh_result.counts)

    def refresh_and_report(self) -> JobResult:
        """Backfill the master list's codes, refresh its series and publish the report."""
        return self._up_to_report()[-1]

    def daily(self, run_time: dt.datetime) -> JobResult:
        """Refresh and report, then read the archived report back and load it into the database."""
        report_result, _ = run_concurrently(
            self.refresh_and_report, self.workspace.database.prices.set_up
        )
        if not report_result.published:
            return report_result
        path = csv_files.archived_report_path(
            self.workspace.archive_path, self.run_date
        )
        archived_report = csv_files.read_report(
            self.workspace.spark, path, self.run_date
        )
        sync_result = sync.sync_daily(self.workspace, archived_report, run_time)
        return report_result.with_counts(sync_result.counts)

    def first_time_setup(self, run_time: dt.datetime) -> JobResult:
        """Refresh and report, then load all stored prices for the master list into the database."""
        entries, listed_blocks, report_result = self._up_to_report(keep_series=True)
        sync_result = sync.sync_history(
            self.workspace, entries, run_time, listed=listed_blocks
        )
        return sync_result.with_counts(report_result.counts)

    def _up_to_report(
        self, keep_series: bool = False
    ) -> tuple[DataFrame, DataFrame | None, JobResult]:
        """Run the pipeline through the report stage.

        Returns the backfilled master list, its day blocks if `keep_series` is set for reuse by a
        later stage, and the report result.
        """
        entries, _, refresh_result = self._up_to_refresh()
        listed_blocks = (
            sync.checkpoint_listed_blocks(self.workspace, entries)
            if keep_series
            else None
        )
        report_result = report.publish_report(
            self.workspace, entries, self.run_date, listed_blocks
        )
        return entries, listed_blocks, report_result.with_counts(refresh_result.counts)

    def _up_to_refresh(self) -> tuple[DataFrame, DataFrame, JobResult]:
        """Run the refresh and return the backfilled master list, routes and prices written."""
        workspace = self.workspace
        run_date = self.run_date
        feed_lines, outage_counts = self._feed()
        master_result = master.backfill_missing_codes(
            workspace, self.entries, feed_lines
        )
        if not master_result.counts["entries"]:
            raise JobAbortedError("the master list is empty")
        routes = refresh.plan_routes(
            workspace, master_result.rows, feed_lines, run_date, self.rules
        )
        refresh_result = refresh.execute_routes(
            workspace, master_result.rows, routes, run_date, self.service
        )
        return (
            master_result.rows,
            routes,
            refresh_result.with_counts(master_result.counts | outage_counts),
        )

    def _feed(self) -> tuple[DataFrame, dict]:
        feeds = self.workspace.feeds
        if not self.allow_feed_outage or feeds.has(self.run_date):
            return feeds.read([self.run_date]), {}
        fallback_dates = [day for day in feeds.dates() if day < self.run_date][-1:]
        fallback_label = fallback_dates[0].isoformat() if fallback_dates else None
        log.warning(
            "there is no feed of %s; standing in for it: %s",
            self.run_date,
            fallback_label or "none",
        )
        return feeds.read(fallback_dates), {
            "feed_outage": 1,
            "stand_in_feed": fallback_label,
        }
