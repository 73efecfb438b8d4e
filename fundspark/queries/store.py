"""Queries that maintain and audit the price store."""

from pyspark.sql import DataFrame, SparkSession

from fundspark.operators import audit, feed, history_files, series
from fundspark.plans import store
from fundspark.queries.inputs import InputTables
from fundspark.sources import history_folder
from fundspark.workspace import Workspace


def history_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each per-scheme CSV file."""
    inputs = InputTables(spark, folder)
    return store.quarantine_files(inputs.workspace, inputs["history_files"]).rows


def history_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the per-scheme CSV files into a new store."""
    imported = store.import_files(
        Workspace.scratch(spark), InputTables(spark, folder)["history_files"]
    )
    return imported.rows.selectExpr(*series.SERIES_KEY, "nav", "source AS file_name")


def history_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each series to its own CSV file, then read the files back and summarize them."""
    workspace = InputTables(spark, folder).workspace
    export_path = f"{workspace.root}/export"
    store.export_files(workspace, export_path)
    return history_files.summarize_files(history_folder.read_files(spark, export_path))


def history_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the store to one valid price per scheme and date."""
    return store.compact(InputTables(spark, folder).workspace).rows


def series_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' size, endpoints and lag behind the latest feed."""
    inputs = InputTables(spark, folder)
    return series.compute_freshness(inputs["price_history"], inputs.run_date)


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the gaps in each series and count the market days missing from each gap."""
    return audit.find_gaps(InputTables(spark, folder).series())


def history_gap_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill gaps in the store from saved feeds and API responses; return the added prices."""
    inputs = InputTables(spark, folder)
    repaired = store.repair_gaps(
        inputs.workspace, inputs["feed_lines"], inputs["api_responses"]
    )
    return repaired.rows.select(*series.SERIES_KEY, "nav", "source")


def ignored_feed_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored prices that differ from the prices in the feeds."""
    inputs = InputTables(spark, folder)
    return audit.find_ignored_corrections(
        feed.extract_quotes(inputs["feed_lines"]), inputs["price_history"]
    )


def price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the dates for which the store received conflicting prices."""
    return audit.find_revisions(InputTables(spark, folder)["price_history"])


def price_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Find price changes that are large enough to distort returns."""
    return audit.find_price_jumps(InputTables(spark, folder).positive_series())


def frozen_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of unchanged prices per scheme, such as when a publisher repeats a stale price."""
    return audit.find_frozen_runs(InputTables(spark, folder).series())
