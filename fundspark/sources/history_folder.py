"""Read and write a flat folder of per-scheme CSV files as `(file_name, content)` rows."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.errors import JobAbortedError
from fundspark.session import pin
from fundspark.sources import files
from fundspark.sources.batches import BatchTable


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in `folder`. `content` is null for files that are not valid UTF-8."""
    if not files.exists(spark, folder):
        raise JobAbortedError(f"there is no folder of price files at {folder}")
    scan_df = spark.read.format("binaryFile").load(folder)
    non_empty_df = scan_df.selectExpr(
        "_metadata.file_name", "try_validate_utf8(string(content)) AS content"
    )
    empty_df = (
        _list_input_files(scan_df)
        .join(non_empty_df, "file_name", "left_anti")
        .withColumn("content", F.lit(""))
    )
    return non_empty_df.unionByName(empty_df)


def update_export_manifest(exported_df: DataFrame, folder: str) -> DataFrame:
    """Add `exported_df` to the folder's manifest and return the stale files.

    A file is stale if an earlier export wrote it and it still exists, but its scheme no longer has
    a series. Files that no export wrote are never reported.
    """
    spark = exported_df.sparkSession
    current_df = exported_df.select("file_name")
    manifest = BatchTable(spark, f"{folder}/_manifest", "file_name string")
    existing_df = _list_input_files(spark.read.format("binaryFile").load(folder))
    tracked_df = (
        manifest.base()
        .join(existing_df, "file_name", "left_semi")
        .union(current_df)
        .distinct()
    )
    return manifest.replace(tracked_df).join(current_df, "file_name", "left_anti")


def _list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the `file_name` of each input file of `scan_df`, including empty files Spark skips."""
    spark = scan_df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(input_files, encoder).toDF(), spark
    )
    return paths_df.select(F.substring_index("value", "/", -1).alias("file_name"))


def write_files(contents_df: DataFrame, folder: str) -> DataFrame:
    """Write new and changed files to `folder` and return a `written` flag for each file.

    Spark's writers can neither name files nor skip unchanged ones, so tasks write them directly.
    Each file is moved into place only once complete, and task retries are idempotent.
    """
    files.touch(contents_df.sparkSession, f"{folder}/_EXPORT")
    uri = files.resolve_uri(contents_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"

        def write_if_changed(name: str, content: bytes) -> bool:
            path = f"{root}/{name}"
            if arrow_fs.get_file_info(path).size == len(content):
                with arrow_fs.open_input_stream(path) as existing_file:
                    if existing_file.readall() == content:
                        return False
            with arrow_fs.open_output_stream(temp_path) as output:
                output.write(content)
            arrow_fs.move(temp_path, path)
            return True

        for batch in batches:
            names = batch["file_name"]
            written = [
                write_if_changed(name.as_py(), content.as_py().encode())
                for name, content in zip(names, batch["content"], strict=True)
            ]
            yield pa.record_batch(
                {"file_name": names, "written": pa.array(written, pa.bool_())}
            )

    return pin(
        contents_df.mapInArrow(write_partition, "file_name string, written boolean")
    )
