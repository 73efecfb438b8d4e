"""Storage layout for job data: one root folder on any file system that Spark can write to."""

import logging
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundspark.errors import JobAbortedError
from fundspark.schemas import (
    FUNDS,
    INPUT_SCHEMAS,
    PRICE_CHANGES_SCHEMA,
    PRICES,
    TableSpec,
)
from fundspark.session import scratch_path, run_concurrently
from fundspark.sources import files, live_folders
from fundspark.sources.batches import BatchTable
from fundspark.sources.change_log import ChangeLog
from fundspark.sources.database import Database, ParquetTable
from fundspark.sources.dated_table import DateBucketedTable
from fundspark.sources.feed_archive import FeedArchive
from fundspark.sources.open_ranges import OpenRanges
from fundspark.sources.price_store import PriceStore
from fundspark.sources.response_log import ResponseLog
from fundspark.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


class Workspace:
    """Access to the master list, feeds, price store, reports, tables and findings under `root`.

    `seed` is a read-only folder of input tables. Its price history, request log and database
    tables, if present, provide the initial contents of the corresponding workspace tables.
    `master_path` overrides the location of the master list. Loads write to `database`, which
    defaults to Parquet tables under `root`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: str | None = None,
        master_path: str | None = None,
        database: Database | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.master_path = master_path or f"{self.root}/master_list.csv"
        self.report_path = f"{self.root}/reports/current.csv"
        self.adjusted_report_path = f"{self.root}/reports/split_adjusted.csv"
        self.archive_path = f"{self.root}/reports/archive"
        self.month_ends_path = f"{self.root}/reports/month_ends"
        self.feeds = FeedArchive(spark, f"{self.root}/feeds")
        self.responses = ResponseLog(spark, f"{self.root}/responses")
        self.price_changes = ChangeLog(
            spark, f"{self.root}/price_changes", PRICE_CHANGES_SCHEMA
        )
        self.database = database or Database(self.table, side_by_side=True)
        self._seed = seed

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        seed: str | None = None,
        database: Database | None = None,
    ) -> "Workspace":
        """Create a temporary workspace in the session's checkpoint folder, for a trial run."""
        return cls(spark, scratch_path(spark, "workspace"), seed, database=database)

    @cached_property
    def store(self) -> PriceStore:
        return PriceStore(
            self.spark, f"{self.root}/prices", self._seeded("price_history")
        )

    @cached_property
    def open_ranges(self) -> OpenRanges:
        return OpenRanges(
            self.spark, f"{self.root}/open_ranges", self._seeded("request_log")
        )

    def table(self, spec: TableSpec) -> ParquetTable | DateBucketedTable:
        path = self._table_path(spec.name)
        seed_df = self._seeded(spec.name)
        # Treating a missing registry as empty would make a load skip every row.
        if spec is FUNDS and seed_df is None and not files.exists(self.spark, path):
            raise JobAbortedError(
                "there is no registry of funds in the workspace or its seed"
            )
        if spec.dated_by:
            change_log = self.price_changes if spec is PRICES else None
            return DateBucketedTable(self.spark, path, spec, seed_df, change_log)
        return ParquetTable(self.spark, path, spec, seed_df)

    def tidy(self) -> None:
        """Delete superseded folders written by this process that are at least two commits old.

        DataFrames read from a table before those commits may no longer be readable afterwards.
        """
        live_folders.discard_own_superseded(self.spark, self.root)

    def superseded(self) -> dict[str, int]:
        """Return the size in bytes of each folder no longer referenced by a table, keyed by path."""
        stream_paths = self._entries(f"{self.root}/streams")
        parents = [self.root, f"{self.root}/tables", *stream_paths]
        tables = [
            f"{self.root}/prices/spans",
            *(t for parent in parents for t in self._entries(parent)),
        ]
        paths = (
            f"{table}/{name}"
            for table in tables
            for name in live_folders.ManifestStore(self.spark, table).superseded()
        )
        return {path: files.get_size_bytes(self.spark, path) for path in sorted(paths)}

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically replace the derived table `name` and return the stored data."""
        return BatchTable(
            self.spark, self._table_path(name), df.schema.toDDL()
        ).replace(df)

    def published(self, name: str) -> DataFrame:
        """Read the latest complete snapshot of a derived table, such as "fund_profiles"."""
        path = self._table_path(name)
        if not (latest_snapshot := BatchTable(self.spark, path, schema="").base_name()):
            raise JobAbortedError(f"the table {name} has not been published")
        return self.spark.read.parquet(f"{path}/{latest_snapshot}").drop("partition")

    def stream_path(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def record(self, **findings: DataFrame) -> dict[str, int]:
        """Write each finding under its name, overwriting the previous run, and return row counts."""
        writes = (
            partial(self._write_finding, name, df) for name, df in findings.items()
        )
        return dict(zip(findings, run_concurrently(*writes), strict=True))

    def finding(self, name: str) -> DataFrame:
        """Read the rows a job flagged for manual review, such as "failed_requests"."""
        return self.spark.read.parquet(self._finding_path(name))

    def _write_finding(self, name: str, df: DataFrame) -> int:
        path = self._finding_path(name)
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.mode(
            "overwrite"
        ).parquet(path)
        count = observation.get["rows"]
        log.info("%s: %d rows in %s", name, count, path)
        return count

    def _entries(self, folder: str) -> list[str]:
        paths = (f"{folder}/{name}" for name in files.list_names(self.spark, folder))
        return [path for path in paths if files.is_folder(self.spark, path)]

    def _table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def _finding_path(self, name: str) -> str:
        return f"{self.root}/findings/{name}"

    def _seeded(self, name: str) -> DataFrame | None:
        if self._seed and name in INPUT_SCHEMAS:
            if files.exists(self.spark, table_path(self._seed, name)):
                return read_table(self.spark, self._seed, name)
        return None
