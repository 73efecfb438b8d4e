"""Queries for the returns report."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundspark.functions.values import date_literal
from fundspark.operators import asof, returns
from fundspark.plans import report
from fundspark.queries.inputs import RUN_TIME, InputTables


def returns_report(
    spark: SparkSession, folder: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Return each tracked fund's latest price and its returns over eleven horizons."""
    inputs = InputTables(spark, folder)
    return report.publish_report(
        inputs.workspace, inputs["master_list"], run_time.date()
    ).rows


def refresh_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Complete the master list, refresh its price series and publish the report."""
    run = InputTables(spark, folder).run()
    run_date = date_literal(run.run_date).alias("run_date")
    return run.refresh_and_report().rows.select(
        "row_id", run_date, *returns.REPORT_COLUMNS
    )


def split_adjusted_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the split-adjusted report, with each scheme's split count and latest split."""
    inputs = InputTables(spark, folder)
    return report.publish_adjusted_report(inputs.workspace, inputs["master_list"]).rows


def merged_scheme_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build one price series per group of merged schemes, rescaling older schemes to newer ones."""
    inputs = InputTables(spark, folder)
    return report.publish_merged_history(inputs.workspace, inputs["feed_lines"]).rows


def folder_returns_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the returns report directly from per-scheme CSV files."""
    inputs = InputTables(spark, folder)
    master_df = inputs["master_list"]
    files_df = inputs["history_files"]
    return report.publish_folder_report(inputs.workspace, master_df, files_df).rows


def report_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the saved reports by run date and read them all back with typed columns."""
    inputs = InputTables(spark, folder)
    return report.archive_saved_reports(inputs.workspace, inputs["saved_reports"]).rows


def month_end_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every scheme's returns as of the last price of each past month."""
    return report.backfill_month_ends(InputTables(spark, folder).workspace).rows


def returns_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target date, the price used and the result of every return calculation."""
    return returns.trace_returns(InputTables(spark, folder)["price_history"])


def asof_price_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Join each uploaded factsheet to its scheme's price as of its last-updated date."""
    inputs = InputTables(spark, folder)
    lookups_df = inputs["factsheet_uploads"].selectExpr(
        "row_id", "scheme_code", "date(last_updated) AS target_date"
    )
    return asof.asof_join(lookups_df, inputs["price_history"])
