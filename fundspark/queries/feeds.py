"""Queries on the daily feeds and the master list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundspark.operators import feed, lineage, master, series
from fundspark.operators.ordering import with_row_number
from fundspark.plans import master as master_jobs
from fundspark.queries.inputs import InputTables
from fundspark.session import run_concurrently
from fundspark.sources import csv_files

# Fund house names that `master_from_keywords` searches for by default.
DEFAULT_KEYWORDS = ("orvaneth", "TESSILY", "élmaru", "K+R (Isle)")


def feed_land(spark: SparkSession, folder: str) -> DataFrame:
    """Archive each feed as raw text by feed date, and read the lines back."""
    inputs = InputTables(spark, folder)
    archive = inputs.workspace.feeds
    archive.land(inputs["feed_lines"])
    return archive.read_numbered(archive.dates())


def feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each feed line into typed fields, or report why it is not a valid quote."""
    return feed.classify_lines(InputTables(spark, folder)["feed_lines"])


def feed_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one quote per feed and scheme, taken from the last valid line."""
    return feed.extract_quotes(InputTables(spark, folder)["feed_lines"])


def feed_scheme_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the schemes added, removed, renamed or assigned different ISINs in each feed."""
    return feed.detect_scheme_changes(InputTables(spark, folder)["feed_lines"])


def isin_code_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map every ISIN seen in the feeds to its latest scheme code."""
    return feed.map_isins_to_codes(InputTables(spark, folder)["feed_lines"])


def scheme_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Group scheme codes into families connected by shared ISINs."""
    return lineage.find_scheme_families(InputTables(spark, folder)["feed_lines"])


def master_from_keywords(
    spark: SparkSession, folder: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Build the master list from the latest feed by matching keywords in scheme names."""
    inputs = InputTables(spark, folder)
    path = inputs.workspace.master_path
    return master_jobs.build_from_keywords(inputs.current_feed(), keywords, path).rows


def master_from_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Build the master list from the registered funds, with its row number as `position`."""
    inputs = InputTables(spark, folder)
    result = master_jobs.build_from_registry(inputs.workspace, inputs.current_feed())
    return with_row_number(result.rows, master_jobs.NAME_ORDER, ["feed_date"]).drop(
        "feed_date"
    )


def master_code_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the master list's missing scheme codes from the latest feed."""
    inputs = InputTables(spark, folder)
    master_df, feed_df = run_concurrently(inputs.master_by_name, inputs.current_feed)
    return master_jobs.backfill_missing_codes(inputs.workspace, master_df, feed_df).rows


def master_list_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the backfilled list to CSV for manual editing; read it back as the next run would."""
    inputs = InputTables(spark, folder)
    csv_files.write_master(
        inputs.completed_master(), inputs.workspace.master_path, ["row_id"]
    )
    return csv_files.read_master(spark, inputs.workspace.master_path)


def code_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest codes by name similarity for entries and registered funds not in the latest feed."""
    inputs = InputTables(spark, folder)
    master_df, feed_df = run_concurrently(inputs.master_by_name, inputs.current_feed)
    return master_jobs.suggest_codes(inputs.workspace, master_df, feed_df).rows


def master_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find master entries whose scheme code conflicts with the feeds."""
    inputs = InputTables(spark, folder)
    return master.find_code_conflicts(inputs["master_list"], inputs["feed_lines"])


def unmatched_isins(spark: SparkSession, folder: str) -> DataFrame:
    """Find registered funds that would be missing from a rebuilt master list."""
    inputs = InputTables(spark, folder)
    return master.find_unmatched_funds(inputs["feed_lines"], inputs["funds"])


def missing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Find master entries with no scheme code or no stored prices."""
    inputs = InputTables(spark, folder)
    usable_prices_df = inputs["price_history"].where(series.is_usable())
    return master.find_entries_without_prices(inputs["master_list"], usable_prices_df)
