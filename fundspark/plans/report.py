"""Jobs that compute and publish returns reports."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.functions.values import date_literal
from fundspark.operators import (
    adjustments,
    history_files,
    lineage,
    loading,
    master,
    returns,
    series,
)
from fundspark.operators.joins import lookup
from fundspark.plans.result import JobResult
from fundspark.session import pin, checkpoint_with_metrics, run_concurrently
from fundspark.sources import csv_files
from fundspark.workspace import Workspace


def publish_report(
    workspace: Workspace,
    entries: DataFrame,
    run_date: dt.date,
    listed_blocks: DataFrame | None = None,
) -> JobResult:
    """Compute each master entry's returns from the store and write the current and dated reports.

    An empty report is not written. Entries with no row are recorded as "entries_not_reported".
    Pass the output of `sync.checkpoint_listed_blocks` as `listed_blocks` to avoid rescanning the
    store.
    """
    measures = returns.current_returns(
        workspace.store.deliveries(), entries, listed_blocks
    )
    report, counts = checkpoint_with_metrics(
        returns.report(entries, measures), report_rows=F.count("*")
    )
    unreported = master.find_unreported_entries(entries, report)

    def write_reports() -> None:
        if counts["report_rows"]:
            archive_path = workspace.archive_path
            dated_report = report.withColumn("run_date", date_literal(run_date))
            csv_files.archive_reports(dated_report, archive_path)
            csv_files.make_current(
                workspace.spark, archive_path, run_date, workspace.report_path
            )

    finding_counts, _ = run_concurrently(
        lambda: workspace.record(entries_not_reported=unreported), write_reports
    )
    return JobResult(
        report, counts | finding_counts, published=counts["report_rows"] > 0
    )


def publish_adjusted_report(workspace: Workspace, entries: DataFrame) -> JobResult:
    """Write a separate report with returns adjusted for unit splits.

    The splits are recorded as "splits_undone". The returned rows also include each scheme's
    `split_count` and `last_split_date`.
    """
    deliveries = workspace.store.deliveries()
    codes = returns.select_scheme_codes(entries)
    positive_prices = series.build_price_series(deliveries, only=codes).where("nav > 0")
    splits = pin(adjustments.detect_unit_splits(positive_prices))
    adjusted_prices = adjustments.adjust_for_splits(
        returns.select_lookback_prices(deliveries, only=codes), splits
    )
    base_report = returns.report(
        entries,
        returns.compute_measures(returns.compute_latest_lookbacks(adjusted_prices)),
    )
    split_stats = splits.groupBy("scheme_code").agg(
        F.count("*").alias("split_count"), F.max("split_date").alias("last_split_date")
    )
    report, counts = checkpoint_with_metrics(
        lookup(base_report, split_stats, "scheme_code", "left").fillna(
            {"split_count": 0}
        ),
        report_rows=F.count("*"),
    )
    if counts["report_rows"]:
        csv_files.write_report(report, workspace.adjusted_report_path)
    counts |= workspace.record(splits_undone=splits)
    return JobResult(report, counts, published=counts["report_rows"] > 0)


def publish_merged_history(workspace: Workspace, feed_lines: DataFrame) -> JobResult:
    """Merge the price series of each scheme family found in `feed_lines`.

    Publishes the merged series as the "merged_prices" table and their returns as "merged_returns".
    """
    merged = adjustments.merge_family_series(
        workspace.store.deliveries(), lineage.find_scheme_families(feed_lines)
    )
    merged = workspace.publish("merged_prices", merged)
    delivery_exprs = [
        "0L AS arrival_id",
        "family_code AS scheme_code",
        "nav_date",
        "nav",
    ]
    lookbacks = returns.compute_latest_lookbacks(
        returns.select_lookback_prices(merged.selectExpr(*delivery_exprs))
    )
    measures = returns.compute_measures(lookbacks).withColumnRenamed(
        "scheme_code", "family_code"
    )
    return JobResult(
        merged, {"families": workspace.publish("merged_returns", measures).count()}
    )


def publish_folder_report(
    workspace: Workspace, entries: DataFrame, files: DataFrame
) -> JobResult:
    """Write the current report directly from per-scheme CSV files, bypassing the store.

    Entries with no row are recorded as "entries_not_reported", with the status of their files.
    """
    measures = returns.compute_measures(
        returns.compute_latest_lookbacks(history_files.to_series(files))
    )
    report, counts = checkpoint_with_metrics(
        returns.report(entries, measures), report_rows=F.count("*")
    )
    if counts["report_rows"]:
        csv_files.write_report(report, workspace.report_path)
    reported_codes = master.tracked_codes(report)
    unused_files = history_files.with_scheme_code(files).join(
        reported_codes, "scheme_code", "left_anti"
    )
    statuses = (
        history_files.validate_files(unused_files)
        .groupBy("scheme_code")
        .agg(F.sort_array(F.collect_set("status")).alias("file_statuses"))
    )
    unreported = lookup(
        master.find_unreported_entries(entries, report), statuses, "scheme_code", "left"
    )
    counts |= workspace.record(entries_not_reported=unreported)
    return JobResult(report, counts, published=counts["report_rows"] > 0)


def archive_saved_reports(workspace: Workspace, reports: DataFrame) -> JobResult:
    """Cast the string columns of `reports`, archive them, and make the latest report current.

    Returns the whole archive.
    """
    typed_reports, counts = checkpoint_with_metrics(
        loading.cast_report_columns(reports), report_rows=F.count("*")
    )
    if not counts["report_rows"]:
        empty_df = typed_reports.selectExpr(
            "run_date", "row_id AS position", *csv_files.REPORT_HEADERS
        )
        return JobResult(empty_df, counts, published=False)
    spark = workspace.spark
    archive_path = workspace.archive_path
    csv_files.archive_reports(typed_reports, archive_path)
    latest_date = csv_files.archived_dates(spark, archive_path)[-1]
    csv_files.make_current(spark, archive_path, latest_date, workspace.report_path)
    return JobResult(
        loading.cast_report_columns(csv_files.read_archive(spark, archive_path)), counts
    )


def backfill_month_ends(workspace: Workspace) -> JobResult:
    """Write every scheme's historical month-end returns, overwriting only affected partitions."""
    month_end_returns = returns.compute_month_end_returns(workspace.store.series())
    (
        month_end_returns.hint("rebalance", "month_end")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_end")
        .parquet(workspace.month_ends_path)
    )
    written = workspace.spark.read.schema(month_end_returns.schema).parquet(
        workspace.month_ends_path
    )
    return JobResult(written.select(*month_end_returns.columns))
