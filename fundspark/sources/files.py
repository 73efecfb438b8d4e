"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import datetime as dt
import posixpath
import re
import shutil
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _get_jvm_class(spark: SparkSession, name: str):
    """Look up a Hadoop class by fully qualified name, since resolving each package is slow."""
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_jvm_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = locate(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = locate(spark, path)
    return hadoop_fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    hadoop_fs, hadoop_path = locate(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)
    )


def list_partition_dates(
    spark: SparkSession, folder: str, column: str
) -> list[dt.date]:
    """Return the dates of a folder's `<column>=<date>` partitions, oldest first."""
    parts = (name.partition("=") for name in list_names(spark, folder))
    return [dt.date.fromisoformat(value) for name, _, value in parts if name == column]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders, unless the file already exists."""
    hadoop_fs, hadoop_path = locate(spark, path)
    hadoop_fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    hadoop_fs, hadoop_path = locate(spark, path)
    hadoop_fs.mkdirs(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    hadoop_fs, hadoop_path = locate(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file. Return None if it is missing, as can happen during an overwrite."""
    hadoop_fs, hadoop_path = locate(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return None
    try:
        with closing(hadoop_fs.open(hadoop_path)) as source:
            return source.readAllBytes().decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileNotFoundException":
            raise
        return None


def write_whole(
    spark: SparkSession, path: str, text: str, parts: Sequence[str] = ()
) -> None:
    """Write `text` followed by the streamed contents of the `parts` files to a single file.

    Output goes to a temporary file, which is renamed over `path` only once it is complete.
    """
    (folder, name), temp_name = posixpath.split(path), f".draft-{uuid.uuid4().hex}"
    # Bypass Hadoop for local files: it may spawn a process per file, which slows table commits.
    if not parts and (local_folder := _resolve_local_folder(spark, folder or ".")):
        local_folder.mkdir(parents=True, exist_ok=True)
        (local_folder / temp_name).write_bytes(text.encode())
        (local_folder / temp_name).replace(local_folder / name)
        return
    temp_path = posixpath.join(folder, temp_name)
    hadoop_fs, hadoop_path = locate(spark, temp_path)
    # Skip the local checksum file, which would make the output unreadable after a manual edit.
    raw_fs = (
        hadoop_fs.getRawFileSystem()
        if hadoop_fs.getUri().getScheme() == "file"
        else hadoop_fs
    )
    with closing(raw_fs.create(hadoop_path, False)) as output:
        output.write(text.encode())
        for part in parts:
            part_fs, part_path = locate(spark, part)
            with closing(part_fs.open(part_path)) as source:
                source.transferTo(output)
    _replace(spark, temp_path, path)


@lru_cache(maxsize=64)
def _resolve_local_folder(spark: SparkSession, folder: str) -> Path | None:
    """Return the local path Spark resolves `folder` to, or None if it is not local."""
    hadoop_fs, hadoop_path = locate(spark, folder)
    uri = hadoop_fs.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def concat_files(
    spark: SparkSession, text: str, parts_of: Mapping[str, Sequence[str]]
) -> None:
    """Like `write_whole` for each path and its parts, but in parallel with one task per path.

    Each task attempt writes its own temporary file, which the driver only renames. Tasks use
    PyArrow; if they cannot access a file's folder or parts, it falls back to `write_whole`.
    """

    def write_temp_file(uris: list[str]) -> str | None:
        try:
            locations = [fs.FileSystem.from_uri(uri) for uri in uris]
            if any(
                arrow_fs.get_file_info(p).type == fs.FileType.NotFound
                for arrow_fs, p in locations
            ):
                return None
        except (OSError, pa.ArrowException):
            return None
        (arrow_fs, folder), *parts = locations
        name = f".draft-{uuid.uuid4().hex}"
        with arrow_fs.open_output_stream(f"{folder}/{name}") as output:
            output.write(text.encode())
            for part_fs, part_path in parts:
                with part_fs.open_input_stream(part_path, compression=None) as source:
                    shutil.copyfileobj(source, output)
        return name

    folders = [posixpath.dirname(path) or "." for path in parts_of]
    tasks = []
    for folder, parts in zip(folders, parts_of.values()):
        make_folder(spark, folder)
        tasks.append([resolve_uri(spark, path) for path in (folder, *parts)])
    temp_names = (
        spark.sparkContext.parallelize(tasks, len(tasks) or 1)
        .map(write_temp_file)
        .collect()
    )
    for (path, parts), folder, temp_name in zip(
        parts_of.items(), folders, temp_names, strict=True
    ):
        if temp_name:
            _replace(spark, posixpath.join(folder, temp_name), path)
        else:
            write_whole(spark, path, text, parts)


def _replace(spark: SparkSession, draft: str, path: str) -> None:
    hadoop_fs, hadoop_path = locate(spark, path)
    rename_enum = _get_jvm_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    src_and_dst = map(
        hadoop_fs.makeQualified, (_get_jvm_class(spark, "Path")(draft), hadoop_path)
    )
    _get_jvm_class(spark, "FileUtil").rename(hadoop_fs, *src_and_dst, options)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    hadoop_fs, hadoop_path = locate(spark, path)
    if not hadoop_fs.rename(hadoop_path, locate(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified, absolute path that includes its file system."""
    hadoop_fs, hadoop_path = locate(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve `path` as Spark would and return it as a PyArrow-compatible URI."""
    hadoop_fs, hadoop_path = locate(spark, path)
    return re.sub(
        r"\As3a://",
        "s3://",
        hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString(),
    )
