"""Shared query inputs derived from a folder of tables."""

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fundspark.errors import JobAbortedError
from fundspark.operators import feed, master, series
from fundspark.operators.ordering import get_max_date
from fundspark.plans.daily import DailyRun
from fundspark.sources.arriving_feeds import ArrivingFeeds
from fundspark.sources.csv_files import read_master
from fundspark.sources.http_client import HttpClient
from fundspark.sources.remote import LiveHistoryService, RecordedHistory
from fundspark.sources.tables import read_table, stream_table, table_path
from fundspark.streaming.feeds import resolve_tracked_codes
from fundspark.workspace import Workspace

# Default timestamp for loaded rows, fixed so that results are comparable across runs.
RUN_TIME = dt.datetime(2026, 6, 1, 20)


class InputTables:
    """Reads input tables from a folder by name, e.g. `inputs["funds"]`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self._spark, self._folder, name)

    def stream(self, name: str, in_any_order: bool = False) -> DataFrame:
        return stream_table(self._spark, self._folder, name, in_any_order=in_any_order)

    def arriving_feeds(self) -> ArrivingFeeds:
        return ArrivingFeeds.in_table(self._spark, self._folder)

    def master_by_name(self) -> DataFrame:
        """Read the master list as the CLI commands do; the scheme code column may be missing."""
        return read_master(self._spark, table_path(self._folder, "master_list"))

    @cached_property
    def workspace(self) -> Workspace:
        return Workspace.scratch(self._spark, seed=self._folder)

    @cached_property
    def run_date(self) -> dt.date | None:
        """The date of the latest feed."""
        return get_max_date(self["feed_lines"], "feed_date")

    def required_run_date(self) -> dt.date:
        if self.run_date is None:
            raise JobAbortedError("there is no feed to run on")
        return self.run_date

    def current_feed(self) -> DataFrame:
        return feed.filter_by_feed_date(self["feed_lines"], self.run_date)

    def completed_master(self) -> DataFrame:
        return master.backfill_codes(self["master_list"], self.current_feed())

    def tracked_codes(self) -> DataFrame:
        return master.tracked_codes(self.completed_master())

    def streamed_codes(self) -> DataFrame:
        return resolve_tracked_codes(self["master_list"], self["feed_lines"])

    def series(self) -> DataFrame:
        return series.build_price_series(self["price_history"])

    def positive_series(self) -> DataFrame:
        return series.positive_series(self["price_history"])

    def fund_deliveries(self) -> DataFrame:
        return series.fund_deliveries(self["fund_navs"])

    def fund_series(self) -> DataFrame:
        return series.build_price_series(self.fund_deliveries(), "isin")

    def service(self) -> RecordedHistory:
        return RecordedHistory(self["api_responses"])

    def rehearsal(self, responses_table: str) -> LiveHistoryService:
        """Return a live history service that replays `responses_table` with delays disabled."""
        connections = self._spark.sparkContext.defaultParallelism
        client = HttpClient(wait=lambda _: None, connections=connections)
        return LiveHistoryService(
            "recorded:", client, self.workspace.responses, self[responses_table]
        )

    def run(self) -> DailyRun:
        """Land the latest feed in the workspace and return the `DailyRun` for its date."""
        run_date = self.required_run_date()
        self.workspace.feeds.land(self["feed_lines"], [run_date])
        return DailyRun(self.workspace, self["master_list"], run_date, self.service())
