"""File sources for streams that must process feeds in date order, regardless of arrival order."""

import datetime as dt
import fnmatch
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.errors import JobAbortedError
from fundspark.operators import feed
from fundspark.sources import files
from fundspark.sources.batches import MAX_RETAINED_LABELS
from fundspark.sources.tables import read_table, stream_table

FEEDS_PER_BATCH = 16

_FEED_FILE_GLOB = "*[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9].txt"
_DATE_SUFFIX_LENGTH = len("yyyy-mm-dd.txt")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class ArrivingFeeds:
    """A stream of incoming feed `dates`, with a `lines_of` reader for the feeds of given dates."""

    dates: DataFrame
    lines_of: Callable[[Sequence[dt.date]], DataFrame]
    per_batch: int = FEEDS_PER_BATCH

    def __post_init__(self):
        # A replayed micro-batch uses the retained labels to detect feeds it has already applied.
        if not 1 <= self.per_batch <= MAX_RETAINED_LABELS:
            raise JobAbortedError(
                f"a batch takes from 1 to {MAX_RETAINED_LABELS} feeds"
            )

    @classmethod
    def in_table(
        cls, spark: SparkSession, folder: str, per_batch: int = FEEDS_PER_BATCH
    ) -> "ArrivingFeeds":
        """Stream feeds from the `feed_lines` table. All files of one feed must appear together."""

        def read_feed_lines(days: Sequence[dt.date]) -> DataFrame:
            return read_table(spark, folder, "feed_lines").where(
                F.col("feed_date").isin(days)
            )

        dates_df = stream_table(spark, folder, "feed_lines").select("feed_date")
        return cls(dates_df, read_feed_lines, per_batch)

    @classmethod
    def in_text_files(
        cls, spark: SparkSession, folder: str, per_batch: int = FEEDS_PER_BATCH
    ) -> "ArrivingFeeds":
        """Files such as `prices-2026-06-01.txt`, each one whole feed that is dated by its name."""
        reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files_df = reader.load(folder, pathGlobFilter=_FEED_FILE_GLOB)
        return cls(
            files_df.selectExpr(_feed_date_sql("path")),
            partial(_lines, spark, folder),
            per_batch,
        )


def read_latest_feed_file(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the feed with the latest date in `folder`."""
    file_names = fnmatch.filter(files.list_names(spark, folder), _FEED_FILE_GLOB)
    latest_suffix = max(name[-_DATE_SUFFIX_LENGTH:] for name in file_names)
    return _lines(spark, folder, [latest_suffix.removesuffix(".txt")])


def _feed_date_sql(path_column: str) -> str:
    return f"try_cast(substr({path_column}, -{_DATE_SUFFIX_LENGTH}, 10) AS date) AS feed_date"


def _lines(
    spark: SparkSession, folder: str, days: Sequence[dt.date | str]
) -> DataFrame:
    """Read feed lines, numbered by position in their split as large files are read in parallel."""
    glob_pattern = f"*{{{','.join(map(str, days))}}}.txt"
    lines_df = spark.read.text(folder, lineSep="\n", pathGlobFilter=glob_pattern)
    columns = [
        _feed_date_sql("_metadata.file_name"),
        "_metadata.file_block_start",
        "value AS line_text",
    ]
    return feed.with_line_ids(lines_df.selectExpr(*columns))
