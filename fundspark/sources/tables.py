"""Readers for input tables at `<folder>/<name>.parquet`, each a single file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from fundspark.schemas import INPUT_SCHEMAS

BATCH_BYTES = 1 << 35


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int | None = None,
    in_any_order: bool = False,
) -> DataFrame:
    """Read the table as a file stream that picks up new files as they arrive.

    If the job accepts rows `in_any_order`, micro-batches are limited to `BATCH_BYTES`.
    Order-sensitive jobs must see the dates or ids of all pending files, and use those to limit
    their own batches. `files_per_batch` limits micro-batches by file count instead.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif in_any_order:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    # The file source requires a folder or a glob. Using a glob also matches a single-file table.
    return reader.parquet(table_path(folder, f"{{{name}}}"))
