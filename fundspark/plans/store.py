"""Jobs that maintain the price store: import, export, compaction and repair."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fundspark.operators import audit, feed, history_files, responses, series
from fundspark.plans.result import JobResult
from fundspark.session import pin, checkpoint_with_metrics, run_concurrently
from fundspark.sources import history_folder
from fundspark.sources.files import write_whole
from fundspark.workspace import Workspace


def quarantine_files(workspace: Workspace, files: DataFrame) -> JobResult:
    """Validate each per-scheme file and return the validation results.

    Invalid files are recorded in full as "quarantined_files", with their `status` as the reason.
    Their schemes are recorded as "schemes_to_download".
    """
    validated, counts = checkpoint_with_metrics(
        history_files.validate_files(files), files=F.count("*")
    )
    invalid_files = validated.where("status != 'ok'").drop("data_lines")
    counts |= workspace.record(
        quarantined_files=invalid_files.join(files, "file_name"),
        schemes_to_download=invalid_files.select("scheme_code").dropna().distinct(),
    )
    return JobResult(validated, counts)


def import_files(workspace: Workspace, files: DataFrame) -> JobResult:
    """Append the prices from all valid files to the store, with the file name as their `source`."""
    prices = history_files.to_series(files).withColumnRenamed("file_name", "source")
    observation = Observation()
    validation_result, written = run_concurrently(
        lambda: quarantine_files(workspace, files),
        lambda: workspace.store.add(prices, tally=observation),
    )
    return JobResult(written, validation_result.counts | observation.get)


def export_files(workspace: Workspace, folder: str) -> JobResult:
    """Write each series to `<folder>/<scheme code>.csv`, skipping unchanged files.

    Previously exported files whose scheme is no longer in the store are recorded as "stale_files".
    Delete them manually, or importing the folder will restore their schemes.
    """
    exported = history_folder.write_files(
        history_files.from_series(workspace.store.series()), folder
    )
    counts = exported.selectExpr(
        "count(*) AS files", "count_if(written) AS files_written"
    ).first()
    stale_counts = workspace.record(
        stale_files=history_folder.update_export_manifest(exported, folder)
    )
    return JobResult(exported, counts.asDict() | stale_counts)


def compact(workspace: Workspace) -> JobResult:
    """Rewrite the store with one valid price per scheme and date, sorting each series by date."""
    deliveries = workspace.store.deliveries()
    compacted = workspace.store.replace(series.compact(deliveries), deliveries.count())
    return JobResult(compacted, {"prices": compacted.count()})


def write_superseded_paths(workspace: Workspace) -> JobResult:
    """Write the paths of the folders that no table reads any more to `superseded.txt`, one a line.

    A job removes only what it wrote itself, so the folders of earlier runs are left to their owner.
    """
    size_by_path = workspace.superseded()
    listing = "".join(f"{path}\n" for path in size_by_path)
    write_whole(workspace.spark, f"{workspace.root}/superseded.txt", listing)
    folders = workspace.spark.createDataFrame(
        list(size_by_path.items()), "path string, bytes bigint"
    )
    return JobResult(
        folders, {"folders": len(size_by_path), "bytes": sum(size_by_path.values())}
    )


def repair_gaps(
    workspace: Workspace, feed_lines: DataFrame, attempts: DataFrame
) -> JobResult:
    """Fill gaps within series from archived feeds and responses. Existing prices are unchanged."""
    store = workspace.store
    fetched = responses.build_fetched_series(pin(responses.outcomes(attempts)))
    gap_fill_prices = audit.find_gap_fill_prices(
        store.deliveries(), store.spans(), fetched, feed.extract_quotes(feed_lines)
    )
    written = store.add(gap_fill_prices)
    return JobResult(written, {"prices_written": written.count()})
