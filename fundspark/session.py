"""Spark session setup and checkpointing of intermediate results to a shared directory."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fundspark.errors import JobAbortedError
from fundspark.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A task needs a few hundred megabytes to sort, join or aggregate this many price rows.
ROWS_PER_TASK = 1_000_000

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when doing so introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each sort and aggregation first zeroes a whole memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # A daily run compiles more than the 100 classes Spark caches, and the next run reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_temporary_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "temporary_pins", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("fundspark")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def default_task_count(spark: SparkSession) -> int:
    """Return the task count for work Spark cannot size: shuffle partitions if set, else cores."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


def min_tasks_for_rows(size: int) -> int:
    return -(-size // ROWS_PER_TASK)


def task_count_for_rows(spark: SparkSession, size: int) -> int:
    """Return `default_task_count`, or more if `size` rows would exceed `ROWS_PER_TASK` per task."""
    return max(default_task_count(spark), min_tasks_for_rows(size))


def repartition_by_row_count(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """Repartition `rows` by `key` into enough partitions for the `size` rows they represent.

    Spark sizes partitions by compressed bytes, a poor estimate for rows that are expanded
    later, and it never creates more partitions than the session's shuffle partition count.
    """
    if size <= ROWS_PER_TASK:
        return rows.repartition(*key)
    return rows.repartition(task_count_for_rows(rows.sparkSession, size), *key)


@cache
def _get_local_checkpoint_dir() -> str:
    """Return the fallback checkpoint directory for local sessions, deleted when Python exits."""
    temp_dir = tempfile.mkdtemp(prefix="fundspark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the checkpoint directory, which all executors can access."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise JobAbortedError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = _get_local_checkpoint_dir()
    app_id = spark.sparkContext.applicationId
    return f"{checkpoint_dir.rstrip('/')}/fundspark-{app_id}/{name}-{uuid.uuid4().hex}"


def pin(rows: DataFrame, page_rows: int | None = None) -> DataFrame:
    """Checkpoint `rows` as Parquet in the checkpoint directory and read the result back.

    The checkpoint survives executor loss and truncates the lineage. Spark also gets its actual
    size, so later joins broadcast it only if it is below the session's threshold. Use a small
    `page_rows` for sorted data that is read in narrow ranges, since filters skip only whole pages.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "pinned")
    options = {"parquet.page.row.count.limit": page_rows} if page_rows else {}
    rows.write.mode("errorifexists").options(**options).parquet(path)
    if (checkpoint_paths := _temporary_checkpoints.get()) is not None:
        checkpoint_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return pin(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def pin_scope(spark: SparkSession, keep: bool = False) -> Iterator[None]:
    """On exit, delete only the checkpoints that `pin` created inside the block.

    A nested block with `keep=True` retains its checkpoints, for results that are cached longer.
    """
    checkpoint_paths: list[str] = []
    token = _temporary_checkpoints.set(None if keep else checkpoint_paths)
    try:
        yield
    finally:
        _temporary_checkpoints.reset(token)
        for path in checkpoint_paths:
            fs, hadoop_path = files.locate(spark, path)
            fs.delete(hadoop_path, True)


def checkpoint_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of `compute` and delete its intermediate checkpoints."""
    caller_context = copy_context()
    with pin_scope(spark):
        return caller_context.run(pin, compute())


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a unique path in the checkpoint directory and delete it on exit."""
    path = scratch_path(spark, name)
    try:
        yield path
    finally:
        fs, hadoop_path = files.locate(spark, path)
        fs.delete(hadoop_path, True)


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Errors are raised only after all finish."""
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)
