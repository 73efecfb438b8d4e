"""CSV readers and writers for the master list and the returns report.

Both are sorted and written in parallel. If the path is an existing file or ends in `.csv`, the
part files are then merged into that file. Any other path becomes a folder of part files whose
names follow the row order. Both layouts are read by column name, and in parallel unless a field
contains a line break, which makes the files unsplittable.

A master list exported by another system may also be a Parquet table whose path ends in `.parquet`.
"""

import datetime as dt
import posixpath
import uuid
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.errors import JobAbortedError
from fundspark.functions.horizons import MEASURES
from fundspark.functions.values import date_literal
from fundspark.session import pin, scratch_folder
from fundspark.sources import files

# Maps each column name to its CSV header, in file order.
MASTER_HEADERS = {
    "isin": "ISIN",
    "scheme_code": "Scheme Code",
    "scheme_name": "Scheme Name",
}
REPORT_HEADERS = {
    "nav_date": "Date",
    "nav": "NAV",
    **{name: measure.header for name, measure in MEASURES.items()},
    "isin": "ISIN",
    "scheme_name": "Scheme Name",
    "scheme_code": "Scheme Code",
}

# RFC 4180 quoting. Surrounding whitespace is preserved, and missing values are left empty.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}


def _alias_to_headers(headers: Mapping[str, str]) -> list[str]:
    return [f"{name} AS `{header}`" for name, header in headers.items()]


def _is_file_path(spark: SparkSession, path: str) -> bool:
    return not files.is_folder(spark, path) and (
        path.endswith(".csv") or files.exists(spark, path)
    )


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    part_files = [
        name for name in files.list_names(spark, folder) if name.startswith("part-")
    ]
    part_files.sort(key=lambda name: int(name.split("-")[1]))
    return [f"{folder}/{name}" for name in part_files]


def _merge_part_files(
    spark: SparkSession, headers: Sequence[str], folder_of: Mapping[str, str]
) -> None:
    parts_by_path = {
        path: _list_part_files(spark, folder) for path, folder in folder_of.items()
    }
    files.concat_files(spark, ",".join(headers) + "\n", parts_by_path)


def _write(df: DataFrame, path: str, single_file: bool) -> None:
    writer = df.write.options(**_WRITE_OPTIONS)
    if not single_file:
        writer.mode("overwrite").csv(path)
        return
    with scratch_folder(df.sparkSession, "csv") as folder:
        writer.option("header", False).csv(folder)
        _merge_part_files(df.sparkSession, df.columns, {path: folder})


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    unbalanced_quotes_df = spark.read.text(path).where(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    )
    return spark.read.options(**_READ_OPTIONS).csv(
        path, multiLine=not unbalanced_quotes_df.isEmpty()
    )


def _read_raw_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumnsRenamed(MASTER_HEADERS)


def _open(spark: SparkSession, path: str, what: str) -> DataFrame:
    if not files.exists(spark, path):
        raise JobAbortedError(f"there is no {what} at {path}")
    try:
        raw_df = (
            _read_raw_parquet(spark, path)
            if _is_parquet_path(path)
            else _read_raw_csv(spark, path)
        )
    except (PySparkException, Py4JJavaError) as error:
        raise JobAbortedError(f"cannot read the {what} at {path}") from error
    if "ISIN" not in raw_df.columns:
        raise JobAbortedError(f"the {what} at {path} has no ISIN column")
    return raw_df


def _string_column_exprs(raw_df: DataFrame, headers: Mapping[str, str]) -> list[str]:
    return [
        f"string({f'`{header}`' if header in raw_df.columns else 'NULL'}) AS {name}"
        for name, header in headers.items()
    ]


def _select_with_row_id(
    raw_df: DataFrame, headers: Mapping[str, str], *partition_cols: str
) -> DataFrame:
    """Checkpoint the given columns as strings and add a 1-based `row_id` in file order."""
    indexed_df = pin(
        raw_df.selectExpr(
            *partition_cols,
            *_string_column_exprs(raw_df, headers),
            "struct(_metadata.file_path, _metadata.file_block_start) AS split",
            "monotonically_increasing_id() AS place",
        )
    )
    # Each split is read sequentially, so its IDs are consecutive and only need an offset.
    running_count = F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy("split")
    )
    offsets_df = (
        indexed_df.groupBy(*partition_cols, "split")
        .agg(F.count("*").alias("size"), F.max("place").alias("last"))
        .select("split", (running_count - F.col("last")).alias("shift"))
    )
    return indexed_df.join(offsets_df, "split").selectExpr(
        *partition_cols, "place + shift AS row_id", *headers
    )


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """Read and checkpoint the master list, so that its file can be safely replaced.

    The scheme code column is optional. If a Parquet list has a `row_id` column, it is preserved
    and defines the row order.
    """
    _recover_interrupted_swap(spark, path.rstrip("/"))
    raw_df = _open(spark, path, "master list")
    if _is_parquet_path(path) and "row_id" in raw_df.columns:
        return pin(
            raw_df.selectExpr(
                "bigint(row_id) AS row_id",
                *_string_column_exprs(raw_df, MASTER_HEADERS),
            )
        )
    return _select_with_row_id(raw_df, MASTER_HEADERS)


def write_master(
    entries: DataFrame, path: str, sort_columns: Sequence[Column | str]
) -> None:
    """Replace the master list.

    The list is maintained by hand and cannot be regenerated, so it is fully written to a staging
    path before being swapped in. The old list is backed up as `<path>.before-<time>`.
    """
    spark = entries.sparkSession
    path = path.rstrip("/")
    version = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{path}.draft-{version}"
    output_df = entries.orderBy(*sort_columns).selectExpr(
        *_alias_to_headers(MASTER_HEADERS)
    )
    if _is_parquet_path(path):
        output_df.toDF(*MASTER_HEADERS).write.parquet(staging_path)
    else:
        _write(output_df, staging_path, _is_file_path(spark, path))
    if files.exists(spark, path):
        files.rename(spark, path, f"{path}.before-{version}")
    files.rename(spark, staging_path, path)


def _recover_interrupted_swap(spark: SparkSession, path: str) -> None:
    """Move the staged list into place if `write_master` was interrupted between its two renames."""
    if files.exists(spark, path):
        return
    folder, name = posixpath.split(path)
    sibling_names = files.list_names(spark, folder or ".")
    for version in (
        entry.removeprefix(f"{name}.draft-") for entry in reversed(sibling_names)
    ):
        if f"{name}.before-{version}" in sibling_names:
            files.rename(spark, f"{path}.draft-{version}", path)
            return


def write_report(report: DataFrame, path: str) -> None:
    """Overwrite the current report, writing its 22 columns with rows in master list order."""
    output_df = report.orderBy("row_id").selectExpr(*_alias_to_headers(REPORT_HEADERS))
    _write(output_df, path, _is_file_path(report.sparkSession, path))


def read_report(spark: SparkSession, path: str, run_date: dt.date) -> DataFrame:
    """Read one report with string columns, as the loaders expect. Missing columns are null."""
    report = _select_with_row_id(_open(spark, path, "report"), REPORT_HEADERS)
    return report.select(
        "row_id", date_literal(run_date).alias("run_date"), *REPORT_HEADERS
    )


def archived_report_path(archive: str, run_date: dt.date) -> str:
    return f"{archive}/run_date={run_date.isoformat()}/report.csv"


def archive_reports(reports_df: DataFrame, archive: str) -> None:
    """Archive each report as one file in its `run_date` partition, overwriting only that date."""
    spark = reports_df.sparkSession
    sorted_df = reports_df.orderBy("run_date", "row_id")
    output_df = sorted_df.selectExpr("run_date", *_alias_to_headers(REPORT_HEADERS))
    with scratch_folder(spark, "csv") as folder:
        writer = output_df.write.options(**_WRITE_OPTIONS).option("header", False)
        writer.partitionBy("run_date").csv(folder)
        run_dates = files.list_partition_dates(spark, folder, "run_date")
        folder_by_path = {
            archived_report_path(archive, day): f"{folder}/run_date={day}"
            for day in run_dates
        }
        _merge_part_files(spark, output_df.columns[1:], folder_by_path)


def make_current(
    spark: SparkSession, archive: str, run_date: dt.date, path: str
) -> None:
    """Copy an archived report to `path`, byte for byte."""
    files.concat_files(spark, "", {path: [archived_report_path(archive, run_date)]})


def archived_dates(spark: SparkSession, archive: str) -> list[dt.date]:
    partition_dates = files.list_partition_dates(spark, archive, "run_date")
    return [
        day
        for day in partition_dates
        if files.exists(spark, archived_report_path(archive, day))
    ]


def read_archive(
    spark: SparkSession, archive: str, since: dt.date = dt.date.min
) -> DataFrame:
    """Read archived reports dated on or after `since` as strings, with a 1-based row `position`."""
    raw_df = _open(spark, archive, "report archive").where(
        F.col("run_date") >= date_literal(since)
    )
    numbered_df = _select_with_row_id(raw_df, REPORT_HEADERS, "run_date")
    return numbered_df.selectExpr(
        "date(run_date) AS run_date", "row_id AS position", *REPORT_HEADERS
    )
