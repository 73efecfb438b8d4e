"""Admission control that processes a backlog in date or id order, in bounded micro-batches.

Spark's file source orders files by modification time and can only split batches along that order,
so a backlog copied in any other order would be processed out of order. To avoid this, an admission
stream reads only the dates or ids of the pending files and groups them, oldest first, into
numbered *batch descriptors*. The main stream consumes one descriptor per micro-batch.

Late data is queued after the rows already admitted, because admitted batches cannot be reordered.
"""

import datetime as dt
import json
import threading
from collections.abc import Callable, Iterable
from contextlib import suppress
from itertools import batched, pairwise
from urllib.parse import unquote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundspark.operators.ordering import collect_distinct_dates
from fundspark.sources import files
from fundspark.sources.arriving_feeds import ArrivingFeeds
from fundspark.streaming import runner
from fundspark.workspace import Workspace

MAX_ROWS_PER_BATCH = 1 << 30


class BatchDescriptorLog:
    """Log of small JSON files, numbered from 0, each describing one batch of the stream `name`."""

    def __init__(self, workspace: Workspace, name: str):
        self._spark = workspace.spark
        self._path = f"{workspace.stream_path(name)}/tickets"
        files.make_folder(self._spark, self._path)

    def count(self) -> int:
        return sum(name.isdigit() for name in files.list_names(self._spark, self._path))

    def issue(self, descriptors: Iterable[dict]) -> None:
        for batch_id, descriptor in enumerate(descriptors, self.count()):
            files.write_whole(
                self._spark, self._place(batch_id), json.dumps(descriptor)
            )

    def read(self, batch_id: int) -> dict:
        return json.loads(files.read_text(self._spark, self._place(batch_id)))

    def as_table(self, schema: str) -> DataFrame:
        return self._spark.read.json(self._path, schema)

    def as_stream(self) -> DataFrame:
        return self._spark.readStream.option("maxFilesPerTrigger", 1).text(self._path)

    def _place(self, batch_id: int) -> str:
        return f"{self._path}/{batch_id:08d}"


def start_in_feed_order(
    workspace: Workspace,
    name: str,
    feeds: ArrivingFeeds,
    process_feeds: Callable[[DataFrame, list[dt.date]], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Like `runner.start`, but pass each batch's feed lines and dates to `process_feeds`.

    Each feed date is admitted only once.
    """
    descriptor_log = BatchDescriptorLog(workspace, name)

    def admit_batch(dates_df: DataFrame, _batch_id: int) -> None:
        new_dates = set(collect_distinct_dates(dates_df, "feed_date"))
        if descriptor_log.count():
            admitted_df = descriptor_log.as_table("days array<date>").selectExpr(
                "explode(days) AS day"
            )
            new_dates -= set(collect_distinct_dates(admitted_df, "day"))
        descriptor_log.issue(
            {"days": dates}
            for dates in batched(map(str, sorted(new_dates)), feeds.per_batch)
        )

    def process_descriptor(descriptor: dict, _batch_id: int) -> None:
        feed_dates = list(map(dt.date.fromisoformat, descriptor["days"]))
        process_feeds(feeds.lines_of(feed_dates), feed_dates)

    return _start_linked_streams(
        workspace, name, feeds.dates, admit_batch, process_descriptor, trigger_interval
    )


def start_in_id_order(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    rows_per_batch: int = MAX_ROWS_PER_BATCH,
) -> StreamingQuery:
    """Like `runner.start`, for a plain Parquet file stream whose first column is a unique id.

    Each batch covers an id range of at most approximately `rows_per_batch` rows.
    """
    descriptor_log = BatchDescriptorLog(workspace, name)
    id_col = F.col(stream_df.columns[0])

    def admit_batch(ids_df: DataFrame, batch_id: int) -> None:
        last_descriptor = (
            descriptor_log.read(count - 1) if (count := descriptor_log.count()) else {}
        )
        if last_descriptor.get("admitted_in") == batch_id:
            ids_df = ids_df.where(F.col("id") > last_descriptor["ids"][1])
        descriptor_log.issue(
            id_range | {"admitted_in": batch_id}
            for id_range in _compute_id_ranges(ids_df, rows_per_batch)
        )

    def process_descriptor(descriptor: dict, batch_id: int) -> None:
        source_df = workspace.spark.read.schema(stream_df.schema).parquet(
            *descriptor["files"]
        )
        process_batch(source_df.where(id_col.between(*descriptor["ids"])), batch_id)

    arrivals_df = stream_df.select(id_col.alias("id"), "_metadata.file_path")
    return _start_linked_streams(
        workspace, name, arrivals_df, admit_batch, process_descriptor, trigger_interval
    )


def _compute_id_ranges(ids_df: DataFrame, rows_per_batch: int) -> list[dict]:
    """Split the ids into ranges of similar row count, each with the `files` that overlap it.

    Collects one row per file to the driver.
    """
    file_stats = (
        ids_df.groupBy("file_path")
        .agg(F.min("id"), F.max("id"), F.count("*"))
        .collect()
    )
    if not file_stats:
        return []
    _, min_ids, max_ids, counts = zip(*file_stats)
    num_ranges = -(-sum(counts) // rows_per_batch)
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = (
        ids_df.agg(F.percentile_approx("id", quantiles, 100 * num_ranges)).first()[0]
        if quantiles
        else []
    )

    def get_overlapping_files(lower: int, upper: int) -> list[str]:
        return [
            unquote(path)
            for path, min_id, max_id, _ in file_stats
            if min_id <= upper and max_id > lower
        ]

    ranges = pairwise(sorted({min(min_ids) - 1, *boundaries, max(max_ids)}))
    return [
        {"ids": [lower + 1, upper], "files": get_overlapping_files(lower, upper)}
        for lower, upper in ranges
    ]


def _start_linked_streams(
    workspace: Workspace,
    name: str,
    arrivals_df: DataFrame,
    admit_batch: Callable[[DataFrame, int], None],
    process_descriptor: Callable[[dict, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the admission and main queries, and return the main one.

    With a `trigger_interval`, both keep running and each stops when the other terminates.
    """
    descriptor_log = BatchDescriptorLog(workspace, name)

    def process_batch(_batch_df: DataFrame, batch_id: int) -> None:
        # Spark may read descriptors with the same timestamp in any order, so look up by batch id.
        process_descriptor(descriptor_log.read(batch_id), batch_id)

    admission_query = runner.start(
        workspace,
        f"{name}/admission",
        arrivals_df,
        admit_batch,
        trigger_interval,
        writes_tables=False,
    )
    if not trigger_interval:
        admission_query.awaitTermination()
    main_query = runner.start(
        workspace, name, descriptor_log.as_stream(), process_batch, trigger_interval
    )
    if trigger_interval:
        for pair in ((main_query, admission_query), (admission_query, main_query)):
            threading.Thread(target=_propagate_stop, args=pair, daemon=True).start()
    return main_query


def _propagate_stop(leader: StreamingQuery, follower: StreamingQuery) -> None:
    """Stop `follower` once `leader` terminates.

    Any error remains on the leader query, and `spark.streams.awaitAnyTermination` still raises it.
    """
    with suppress(StreamingQueryException):
        leader.awaitTermination()
    follower.stop()
