"""Update mutual fund prices and returns, from daily feed ingestion to database load."""

import argparse
import datetime as dt
import json
import logging
import os
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fundspark import queries
from fundspark.errors import FeedUnavailableError, JobAbortedError
from fundspark.operators.routing import DEFAULT_REFRESH_CONFIG, RefreshConfig
from fundspark.plans import analysis, master, refresh, report, store, sync
from fundspark.plans.daily import DailyRun
from fundspark.plans.result import JobResult
from fundspark.schemas import FACTSHEETS, HOLDINGS
from fundspark.session import build_session, pin_scope
from fundspark.sources import csv_files, history_folder, jdbc, remote
from fundspark.sources.arriving_feeds import (
    FEEDS_PER_BATCH,
    ArrivingFeeds,
    read_latest_feed_file,
)
from fundspark.sources.http_client import HttpClient, http_get
from fundspark.sources.tables import read_table, stream_table
from fundspark.streaming import admission, feeds, monitors, returns
from fundspark.workspace import Workspace

log = logging.getLogger(__name__)

# A JDBC URL may contain a password, so it is read from the environment, not the command line.
JDBC_URL_ENV_VAR = "FUNDSPARK_JDBC_URL"

_UPLOADS = {
    "factsheets": (FACTSHEETS, "factsheet_uploads"),
    "holdings": (HOLDINGS, "holding_uploads"),
}
_STREAMS = ("feed-ingest", "daily-cycle", "returns", "late-prices", "fetch-health")


class CommandContext:
    """Lazy access to the inputs configured by the command-line options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.run_time = dt.datetime.now(dt.UTC)
        self.run_date = options.run_date or self.run_time.date()
        self.rules = RefreshConfig(options.max_gap_days, options.history_days)
        self.client = HttpClient(
            http_get,
            connections=options.connections,
            requests_per_second=options.requests_per_second,
        )

    def require(self, option: str) -> str:
        if not (value := getattr(self.options, option)):
            raise JobAbortedError(f"this command needs --{option.replace('_', '-')}")
        return value

    @cached_property
    def workspace(self) -> Workspace:
        options = self.options
        url = os.environ.get(JDBC_URL_ENV_VAR)
        database = None
        if url:
            database = jdbc.Connection(
                self.spark, url, batch_size=options.batch_size
            ).database()
        return Workspace(
            self.spark, self.require("root"), options.tables, options.master, database
        )

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.require("tables"), name)

    def stream(self, name: str, in_any_order: bool = False) -> DataFrame:
        max_files = self.options.files_per_batch if in_any_order else None
        return stream_table(
            self.spark, self.require("tables"), name, max_files, in_any_order
        )

    def arriving_feeds(self) -> ArrivingFeeds:
        feeds_per_batch = self.options.files_per_batch or FEEDS_PER_BATCH
        if folder := self.options.feed_folder:
            return ArrivingFeeds.in_text_files(self.spark, folder, feeds_per_batch)
        return ArrivingFeeds.in_table(
            self.spark, self.require("tables"), feeds_per_batch
        )

    def tracked_codes(self) -> DataFrame:
        folder = self.options.feed_folder
        feed_df = (
            read_latest_feed_file(self.spark, folder)
            if folder
            else self.table("feed_lines")
        )
        return feeds.resolve_tracked_codes(self.entries(), feed_df)

    def entries(self) -> DataFrame:
        return csv_files.read_master(self.spark, self.workspace.master_path)

    def feed_service(self) -> remote.FeedService:
        if self.options.tables and not self.options.feed_url:
            return remote.RecordedFeed(self.table("feed_lines"))
        return remote.LiveFeed(self.spark, self.require("feed_url"), self.client)

    def land_feed(self) -> DataFrame:
        """Return the run date's feed lines, downloading the feed only if it is not yet archived."""
        archive = self.workspace.feeds
        run_date = self.run_date
        if not archive.has(run_date):
            archive.land(self.feed_service().download(run_date).lines, [run_date])
        return archive.read([run_date])

    def live_history(
        self, job: str = remote.LiveHistoryService.job
    ) -> remote.LiveHistoryService:
        url = self.require("history_url")
        limits = {
            "wave_size": self.options.wave_size,
            "max_requests": self.options.max_requests,
        }
        return remote.LiveHistoryService(
            url, self.client, self.workspace.responses, job=job, **limits
        )

    def service(
        self, job: str = remote.LiveHistoryService.job
    ) -> remote.HistoryService:
        if self.options.tables and not self.options.history_url:
            return remote.RecordedHistory(self.table("api_responses"))
        return self.live_history(job)

    def run(self) -> DailyRun:
        master_df = self.entries()
        allow_outage = self.options.allow_feed_outage
        try:
            self.land_feed()
        except FeedUnavailableError:
            if not allow_outage:
                raise
        return DailyRun(
            self.workspace,
            master_df,
            self.run_date,
            self.service(),
            self.rules,
            allow_outage,
        )


def master_from_keywords(call: CommandContext) -> JobResult:
    """Build the master list from the schemes whose names match any of the given keywords."""
    keywords = call.options.keywords
    path = call.workspace.master_path
    return master.build_from_keywords(call.land_feed(), keywords, path)


def master_from_registry(call: CommandContext) -> JobResult:
    """Rebuild the master list from the funds in the registry."""
    return master.build_from_registry(call.workspace, call.land_feed())


def complete_master(call: CommandContext) -> JobResult:
    """Backfill missing scheme codes in the master list from the feed."""
    return master.backfill_missing_codes(
        call.workspace, call.entries(), call.land_feed()
    )


def suggest_codes(call: CommandContext) -> JobResult:
    """Suggest scheme codes by name for master entries and registered funds not in the feed."""
    return master.suggest_codes(call.workspace, call.entries(), call.land_feed())


def download(call: CommandContext) -> JobResult:
    """Download and archive the feed and missing price history, resuming any interrupted run."""
    workspace = call.workspace
    master_df = call.entries()
    run_date = call.run_date
    if call.options.store_prices:
        requests = refresh.plan_download(
            workspace, master_df, call.land_feed(), run_date, call.rules
        )
        return refresh.download_history(
            workspace, requests, call.live_history(), run_date
        )
    services = call.feed_service(), call.live_history()
    return refresh.download_day(workspace, master_df, run_date, *services, call.rules)


def refresh_and_report(call: CommandContext) -> JobResult:
    """Backfill the master list, refresh its price series and publish the returns report."""
    return call.run().refresh_and_report()


def daily(call: CommandContext) -> JobResult:
    """Refresh prices, publish the report and load it into the database."""
    return call.run().daily(call.run_time)


def setup(call: CommandContext) -> JobResult:
    """Refresh prices, publish the report and load all prices into the database."""
    return call.run().first_time_setup(call.run_time)


def onboard(call: CommandContext) -> JobResult:
    """Rebuild the master list from the registry and download prices for new funds."""
    return refresh.onboard_new_funds(
        call.workspace,
        call.entries(),
        call.land_feed(),
        call.run_date,
        call.service(),
        call.rules,
    )


def retry(call: CommandContext) -> JobResult:
    """Retry the dates whose requests failed in any previous run and store their prices."""
    return refresh.retry_failed_requests(call.workspace, call.service("retry"))


def redownload(call: CommandContext) -> JobResult:
    """Overwrite the entire price store with a fresh download."""
    master_df = complete_master(call).rows
    keep_if_empty = call.options.keep_if_empty
    service = call.service("redownload")
    return refresh.redownload_history(
        call.workspace, master_df, call.run_date, service, call.rules, keep_if_empty
    )


def publish_report(call: CommandContext) -> JobResult:
    """Publish the returns report from the price store or CSV files, without refreshing."""
    if not call.options.from_folder:
        return report.publish_report(call.workspace, call.entries(), call.run_date)
    price_files = history_folder.read_files(call.spark, call.options.from_folder)
    return report.publish_folder_report(call.workspace, call.entries(), price_files)


def adjusted_report(call: CommandContext) -> JobResult:
    """Publish a separate report of split-adjusted returns."""
    return report.publish_adjusted_report(call.workspace, call.entries())


def merged_history(call: CommandContext) -> JobResult:
    """Combine the price series of merged schemes, detecting mergers from the archived feeds."""
    archive = call.workspace.feeds
    return report.publish_merged_history(call.workspace, archive.read(archive.dates()))


def profiles(call: CommandContext) -> JobResult:
    """Publish one profile per registered fund: price, returns, terms and top holdings."""
    # Database prices are already unique per date, so the nav_id tie-breaker can be a constant.
    prices = call.workspace.database.prices.read().selectExpr("*", "0L AS nav_id")
    uploads = call.table("factsheet_uploads"), call.table("holding_uploads")
    return analysis.publish_profiles(call.workspace, prices, *uploads)


def month_ends(call: CommandContext) -> JobResult:
    """Backfill every scheme's returns as of each past month end."""
    result = report.backfill_month_ends(call.workspace)
    return result.with_counts({"month_end_rows": result.rows.count()})


def sync_database(call: CommandContext) -> JobResult:
    """Load the current report into the database, or with --historical all stored prices."""
    workspace, options = call.workspace, call.options
    if options.clear and options.in_batches:
        raise JobAbortedError(
            "a table is replaced in one step, so --clear cannot go --in-batches"
        )
    if options.historical and options.in_batches:
        master_df = call.entries()
        return sync.sync_history_in_batches(
            workspace, master_df, call.run_time, options.batch_size
        )
    if options.historical:
        return sync.sync_history(
            workspace, call.entries(), call.run_time, options.clear
        )
    if options.clear or options.in_batches:
        raise JobAbortedError("--clear and --in-batches need --historical")
    if options.since:
        archived_df = csv_files.read_archive(
            call.spark, workspace.archive_path, options.since
        )
        reports_df = archived_df.withColumnRenamed("position", "row_id")
        return sync.sync_daily(workspace, reports_df, call.run_time, one_by_one=True)
    path = options.report or workspace.report_path
    report_df = csv_files.read_report(call.spark, path, call.run_date)
    return sync.sync_daily(workspace, report_df, call.run_time)


def load_uploads(call: CommandContext) -> JobResult:
    """Load the uploaded factsheets or holdings that satisfy the database constraints."""
    spec, source_table = _UPLOADS[call.options.table]
    return sync.load_uploads(call.workspace, spec, call.table(source_table))


def import_prices(call: CommandContext) -> JobResult:
    """Import a folder of per-scheme CSV files into the price store."""
    price_files = history_folder.read_files(call.spark, call.options.folder)
    return store.import_files(call.workspace, price_files)


def export_prices(call: CommandContext) -> JobResult:
    """Export each stored price series to a separate CSV file."""
    return store.export_files(call.workspace, call.options.folder)


def compact(call: CommandContext) -> JobResult:
    """Compact the price store, deduplicating by scheme and date."""
    if call.options.price_table:
        return sync.rewrite_price_table(call.workspace)
    return store.compact(call.workspace)


def superseded(call: CommandContext) -> JobResult:
    """List the folders no longer referenced by any table, for manual cleanup."""
    return store.write_superseded_paths(call.workspace)


def repair_gaps(call: CommandContext) -> JobResult:
    """Backfill gaps in stored series from the workspace's archived feeds and API responses."""
    workspace = call.workspace
    feed_df = workspace.feeds.read(workspace.feeds.dates())
    return store.repair_gaps(
        workspace, feed_df, workspace.responses.added().where("succeeded")
    )


def watch(call: CommandContext) -> None:
    """Run a streaming query over incoming feed, price or API response files."""
    workspace = call.workspace
    trigger_interval = None if call.options.once else call.options.every
    match call.options.stream:
        case "feed-ingest":
            feed_source = call.arriving_feeds()
            get_codes = call.tracked_codes
            query = feeds.start_ingest(
                workspace, feed_source, get_codes, call.rules, trigger_interval
            )
        case "daily-cycle":
            feed_source = call.arriving_feeds()
            get_codes = call.tracked_codes
            query = feeds.start_daily_cycle(
                workspace,
                feed_source,
                get_codes,
                call.service(),
                call.rules,
                trigger_interval,
            )
        case "returns":
            funds = workspace.database.funds.read()
            prices = call.stream("price_history", in_any_order=True)
            query = returns.start_returns_refresh(
                workspace, prices, call.entries(), funds, trigger_interval
            )
        case "late-prices":
            prices = call.stream("price_history")
            rows_per_batch = call.options.rows_per_batch
            query = monitors.start_late_prices(
                workspace, prices, trigger_interval, rows_per_batch
            )
        case _:
            responses = call.stream("api_responses", in_any_order=True)
            query = monitors.start_fetch_health(workspace, responses, trigger_interval)
    if trigger_interval:
        call.spark.streams.awaitAnyTermination()
    query.awaitTermination()


def run_query(call: CommandContext) -> None:
    """Run a predefined query on the input tables and preview the result or save it as Parquet."""
    result_df = queries.get_query_registry()[call.options.name](
        call.spark, call.require("tables")
    )
    if call.options.output:
        result_df.write.parquet(call.options.output)
    else:
        result_df.show(truncate=False)


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add_arg = parser.add_argument_group("shared options").add_argument
    add_arg("--root", help="the workspace folder")
    add_arg("--tables", help="a folder of input tables, which also seeds the workspace")
    add_arg("--master", help="the master list, if it is not the workspace's own")
    add_arg("--run-date", type=dt.date.fromisoformat, help="default: today in UTC")
    add_arg(
        "--feed-url", help="where to download the feed; default: take it from --tables"
    )
    add_arg(
        "--history-url", help="the history service; default: the responses in --tables"
    )
    add_arg(
        "--connections",
        type=int,
        default=HttpClient.connections,
        help="parallel requests",
    )
    add_arg(
        "--requests-per-second",
        type=float,
        help="over all connections; default: no limit",
    )
    add_arg(
        "--wave-size",
        type=int,
        help="requests after which a download saves its progress",
    )
    add_arg(
        "--max-requests",
        type=int,
        help="stop a download after so many; the next run goes on",
    )
    add_arg(
        "--max-gap-days",
        type=int,
        default=DEFAULT_REFRESH_CONFIG.max_gap_days,
        help="for appending a quote",
    )
    add_arg(
        "--history-days",
        type=int,
        default=DEFAULT_REFRESH_CONFIG.history_days,
        help="of a full download",
    )
    add_arg(
        "--batch-size",
        type=int,
        default=jdbc.DEFAULT_BATCH_SIZE,
        help="rows per database batch",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fundspark",
        description=__doc__,
        epilog=f"Loads go to the database at ${JDBC_URL_ENV_VAR}, or else to Parquet tables.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    common_parser = _build_common_parser()

    def add_command(name: str, handler: Callable[[CommandContext], JobResult | None]):
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(handler=handler)
        return subparser.add_argument

    add_command("master-from-keywords", master_from_keywords)("keywords", nargs="+")
    add_command("master-from-registry", master_from_registry)
    add_command("complete-master", complete_master)
    add_command("suggest-codes", suggest_codes)
    add_arg = add_command("download", download)
    add_arg(
        "--store-prices", action="store_true", help="also write the prices to the store"
    )
    for name, handler in {
        "refresh": refresh_and_report,
        "daily": daily,
        "setup": setup,
    }.items():
        add_arg = add_command(name, handler)
        add_arg(
            "--allow-feed-outage",
            action="store_true",
            help="go on with the last feed kept",
        )
    add_command("onboard", onboard)
    add_command("retry", retry)
    add_arg = add_command("redownload", redownload)
    add_arg(
        "--keep-if-empty",
        action="store_true",
        help="keep the store if no price comes at all",
    )
    add_command("report", publish_report)(
        "--from-folder", help="a folder of per-scheme CSV files"
    )
    add_command("adjusted-report", adjusted_report)
    add_command("merged-history", merged_history)
    add_command("profiles", profiles)
    add_command("month-ends", month_ends)
    add_arg = add_command("sync", sync_database)
    add_arg("--report", help="the report to load, if not the workspace's current one")
    add_arg(
        "--since",
        type=dt.date.fromisoformat,
        help="load the archived reports from then, in turn",
    )
    add_arg("--historical", action="store_true", help="load all stored prices instead")
    add_arg(
        "--clear",
        action="store_true",
        help="with --historical: replace the price table",
    )
    add_arg(
        "--in-batches",
        action="store_true",
        help="with --historical: commit batch by batch",
    )
    add_command("load", load_uploads)("table", choices=_UPLOADS)
    add_command("import", import_prices)("folder")
    add_command("export", export_prices)("folder")
    add_arg = add_command("compact", compact)
    add_arg(
        "--price-table", action="store_true", help="rewrite that table's files instead"
    )
    add_command("superseded", superseded)
    add_command("repair-gaps", repair_gaps)
    add_arg = add_command("watch", watch)
    add_arg("stream", choices=_STREAMS)
    add_arg(
        "--feed-folder",
        help="where feeds arrive as text files with their date in the name",
    )
    add_arg("--every", default="1 minute", help="how often to look for new files")
    add_arg(
        "--files-per-batch",
        "--feeds-per-batch",
        type=int,
        help="at most so many in a batch",
    )
    add_arg(
        "--rows-per-batch",
        type=int,
        default=admission.MAX_ROWS_PER_BATCH,
        help="for late-prices",
    )
    add_arg("--once", action="store_true", help="stop after catching up")
    add_arg = add_command("query", run_query)
    add_arg("name", choices=queries.get_query_registry(), metavar="name")
    add_arg("--output", help="a new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its counts as JSON. Return 1 if it aborted or published nothing."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fundspark").setLevel(logging.INFO)
    spark = build_session()
    call = CommandContext(spark, options)
    try:
        with pin_scope(spark):
            result = options.handler(call)
        if options.root:
            call.workspace.tidy()
    except JobAbortedError as exc:
        log.error("stopped: %s", exc)
        return 1
    if result is None:
        return 0
    print(json.dumps(result.counts))
    if not result.published:
        log.error("there was nothing to publish, so earlier output stays as it was")
    return 0 if result.published else 1
