"""Archive of raw daily feeds, stored as date-partitioned text so each is downloaded only once."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.errors import JobAbortedError
from fundspark.functions.values import split_lines
from fundspark.operators.ordering import collect_distinct_dates
from fundspark.session import empty_dataframe
from fundspark.sources import files

_LANDED_MARKER = "_LANDED"
_LINES_PER_FILE = 200_000

# Spark numbers part files by task, then by a file counter within the task.
_PART_FILE_PATTERN = r"\Apart-([0-9]+)-.*c([0-9]+)\.txt\z"
_FILES_PER_TASK = 1_000_000


class FeedArchive:
    """A landing folder with one `feed_date=<date>` partition of UTF-8 text per feed.

    A date counts as landed only once its marker file exists. The marker is written last.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def dates(self) -> list[dt.date]:
        partition_dates = files.list_partition_dates(
            self._spark, self._path, "feed_date"
        )
        return [day for day in partition_dates if self.has(day)]

    def has(self, day: dt.date) -> bool:
        return files.exists(self._spark, f"{self._folder(day)}/{_LANDED_MARKER}")

    def land(
        self, lines_df: DataFrame, days: Sequence[dt.date] | None = None
    ) -> list[dt.date]:
        """Write the feeds not yet landed, optionally limited to `days`, and return their dates.

        Partial output from an interrupted write is overwritten. Embedded newlines become spaces.
        """
        days = collect_distinct_dates(lines_df, "feed_date") if days is None else days
        new_days = [day for day in days if not self.has(day)]
        if new_days:
            (
                lines_df.where(F.col("feed_date").isin(new_days))
                .orderBy("feed_date", "line_id")
                .select(
                    "feed_date", F.translate("line_text", "\n", " ").alias("line_text")
                )
                .write.mode("overwrite")
                .options(
                    partitionOverwriteMode="dynamic", maxRecordsPerFile=_LINES_PER_FILE
                )
                .partitionBy("feed_date")
                .text(self._path)
            )
        for day in new_days:
            files.touch(self._spark, f"{self._folder(day)}/{_LANDED_MARKER}")
        return new_days

    def read(self, days: Sequence[dt.date]) -> DataFrame:
        """Read the lines of landed feeds, with a `line_id` that increases within each feed."""
        return self._lines(self._files(days)).selectExpr(
            f"file_no * {_LINES_PER_FILE} + index AS line_id", "feed_date", "line_text"
        )

    def read_numbered(self, days: Sequence[dt.date]) -> DataFrame:
        """Read the lines of landed feeds, with a consecutive, 1-based `line_no` per feed."""
        files_df = self._files(days)
        window = Window.partitionBy("feed_date").orderBy("file_no")
        offsets_df = files_df.selectExpr(
            "feed_date", "file_no", "size(lines) AS size"
        ).select(
            "feed_date",
            "file_no",
            (F.sum("size").over(window) - F.col("size")).alias("start"),
        )
        return (
            self._lines(files_df)
            .join(offsets_df, ["feed_date", "file_no"])
            .selectExpr("feed_date", "start + index + 1 AS line_no", "line_text")
        )

    def _folder(self, day: dt.date) -> str:
        return f"{self._path}/feed_date={day.isoformat()}"

    def _files(self, days: Sequence[dt.date]) -> DataFrame:
        """Return one row per part file. `wholetext` preserves line order and the byte order mark."""
        if not days:
            return empty_dataframe(
                self._spark, "feed_date date, file_no bigint, lines array<string>"
            )
        for day in days:
            if not self.has(day):
                raise JobAbortedError(f"the feed of {day} is not landed")
        task_id, file_counter = (
            F.regexp_extract("_metadata.file_name", _PART_FILE_PATTERN, group).cast(
                "bigint"
            )
            for group in (1, 2)
        )
        return (
            self._spark.read.schema("value string, feed_date date")
            .option("basePath", self._path)
            .text([self._folder(day) for day in days], wholetext=True)
            .select(
                "feed_date",
                (task_id * _FILES_PER_TASK + file_counter).alias("file_no"),
                split_lines("value").alias("lines"),
            )
        )

    @staticmethod
    def _lines(files_df: DataFrame) -> DataFrame:
        return files_df.selectExpr(
            "feed_date", "file_no", "posexplode(lines) AS (index, line_text)"
        )
