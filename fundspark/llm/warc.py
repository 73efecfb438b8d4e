"""Write web archives as WACZ (ZIP) packages from Spark tasks, and read them with range reads.

    archive/data.warc.gz   individually gzipped records, in an uncompressed (STORED) ZIP member
    indexes/index.cdxj     one line per record, sorted, with its offset and length in that member
    pages/pages.jsonl      one line per page
    datapackage.json       the size and SHA-256 of the three files above

The reader loads the ZIP central directory from the end of a package, adds the archive member's data
offset to the index offsets, and fetches only the requested records. Nothing is extracted, and any
number of tasks can read the same package concurrently.
"""

import datetime as dt
import hashlib
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundspark.llm import zip_directory
from fundspark.llm.warc_records import (
    Capture,
    Page,
    parse_index_line,
    parse_record,
    encode_target_uri,
)
from fundspark.llm.zip_directory import CorruptArchiveError
from fundspark.operators.joins import lookup
from fundspark.session import pin, pin_scope, default_task_count
from fundspark.sources import files

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_PAGES = "pages/pages.jsonl"
_PAGES_HEADER = {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

_CATALOG_SCHEMA = "name string, records long, bytes long"
_INDEX_SCHEMA = (
    "package string, offset long, length long, url string, timestamp string, mime string,"
    " digest string"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long,"
    " refers_to_record string, payload_bytes long, payload_digest string, digest_matches boolean"
)

# Salt the join key so that duplicates of one payload are spread over this many buckets.
_NUM_SALT_BUCKETS = 4096
# Coalesce nearby records into reads of up to this size, as a request costs more than a small gap.
_READ_BYTES, _MAX_GAP = 1 << 22, 1 << 12
_BATCH_ROWS, _BATCH_BYTES = 4096, 1 << 22


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 0,
    package_bytes: int = 1 << 30,
    package_records: int = 1 << 17,
    compression_level: int = 4,
) -> None:
    """Write one WARC record per `(page_id, url, html)` row to packages in a new or empty `folder`.

    The payload is `html` encoded as UTF-8, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the lowest ID becomes a response record and
    the others become revisit records. Rows tied on that ID are all responses, and null IDs sort
    last. A null or empty URL becomes about:blank. Other columns are ignored, and empty input
    produces no packages.

    A package rolls over at `package_bytes` or `package_records`. It is committed only once the
    folder's catalog lists it, so orphan files from failed or retried tasks are never read.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = files.resolve_uri(spark, f"{folder}/packages")
    captured_at_utc = (
        captured_at.astimezone(dt.UTC) if captured_at.tzinfo else captured_at
    )
    timestamp = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"

    def iter_captures(batches: Iterable[pa.RecordBatch]) -> Iterator[Capture]:
        for batch in batches:
            for row, payload in zip(
                batch.drop_columns("payload").to_pylist(), batch["payload"]
            ):
                original = row["original"] and Page(**row["original"])
                yield Capture(
                    Page(row["page_id"], row["url"]),
                    payload.as_py(),
                    timestamp,
                    original,
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        captures = iter_captures(batches)
        for first_capture in captures:
            name = f"{uuid.uuid4().hex}.wacz"
            filesystem.create_dir(root)
            with filesystem.open_output_stream(
                f"{root}/{name}", buffer_size=1 << 20
            ) as file:
                write_options = package_bytes, package_records, compression_level
                record_count = _write_package(
                    file, chain([first_capture], captures), *write_options
                )
                catalog_entry = {
                    "name": name,
                    "records": record_count,
                    "bytes": file.tell(),
                }
            yield pa.RecordBatch.from_pylist([catalog_entry])

    with pin_scope(spark):
        deduplicated = _deduplicate_payloads(pages, min_revisit_bytes)
        deduplicated.mapInArrow(write_partition, _CATALOG_SCHEMA).write.parquet(
            f"{folder}/catalog"
        )


def summarize_written_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List each `package` that `write_packages` wrote to `folder`, with `records` and `bytes`."""
    uri_prefix = F.lit(files.resolve_uri(spark, f"{folder}/packages") + "/")
    catalog = spark.read.schema(_CATALOG_SCHEMA).parquet(f"{folder}/catalog")
    return catalog.select(
        F.concat(uri_prefix, "name").alias("package"), "records", "bytes"
    )


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list every *.wacz `package` in `folder`, from any writer, without opening it."""
    reader = spark.read.options(pathGlobFilter="*.wacz", recursiveFileLookup=True)
    paths = reader.format("binaryFile").load(folder)
    return paths.selectExpr(
        "regexp_replace(_metadata.file_path, '^s3a:', 's3:') AS package"
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per index entry of each `package` URI, with the record's byte range in it.

    Filter or join these rows, e.g. on `url`, to select the records that `read_records` fetches.
    Reading fails if a package has no index or its archives are not STORED (uncompressed) members.
    """
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["package"].to_pylist())
        for entries in batched(
            chain.from_iterable(map(_read_index_entries, uris)), _BATCH_ROWS
        ):
            yield pa.RecordBatch.from_pylist(entries, schema)

    # Set the partition count explicitly, as AQE cannot tell that each row represents a whole file.
    repartitioned = packages.select("package").repartition(
        default_task_count(packages.sparkSession)
    )
    return repartitioned.mapInArrow(read_partition, _INDEX_SCHEMA)


def read_records(entries: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the record at each `(package, offset, length)`. Only those columns are shuffled.

    `payload_bytes` and `payload_digest` describe the full payload, even for a revisit record, whose
    `payload` is null and whose `refers_to` is the original's `page_id`. `digest_matches` indicates
    whether the payload matches the record's declared digest. A malformed record raises an error
    that identifies its package.
    """
    schema_ddl = (
        f"{_RECORD_SCHEMA}, payload binary" if with_payloads else _RECORD_SCHEMA
    )
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (location for batch in batches for location in batch.to_pylist())
        rows, buffered_bytes = [], 0
        for uri, package_locations in groupby(locations, itemgetter("package")):
            for record in _read_records_at_offsets(uri, package_locations):
                rows.append(record)
                buffered_bytes += len(record["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        entries.select("package", "offset", "length")
        .repartitionByRange(
            default_task_count(entries.sparkSession), "package", "offset"
        )
        .sortWithinPartitions("package", "offset")
        .mapInArrow(read_partition, schema_ddl)
    )


def resolve_revisit_payloads(records: DataFrame) -> DataFrame:
    """Fill each revisit's `payload` from the record it refers to, or null if not in `records`.

    Only the referenced payloads are shuffled.
    """
    full_records = records.where("payload IS NOT NULL")
    revisits = records.where("payload IS NULL")
    referenced_ids = revisits.select("refers_to_record").distinct()
    originals = full_records.selectExpr("record_id AS refers_to_record", "payload")
    referenced_payloads = originals.join(
        referenced_ids, "refers_to_record", "left_semi"
    ).distinct()
    return full_records.unionByName(
        lookup(
            revisits.drop("payload"), referenced_payloads, "refers_to_record", "left"
        )
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its `payload` and the `original` page it duplicates, or null.

    Originals are selected by digest rather than by payload, first within each salt bucket (`lane`)
    and then across a digest's buckets. Only duplicated digests are joined back, so the pages are
    shuffled only if there are too many of those to broadcast.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    join_keys = {
        "digest": F.unhex(F.sha2("payload", 256)),
        "lane": F.pmod(F.hash("page_id"), _NUM_SALT_BUCKETS),
    }
    keyed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    ).withColumns(join_keys)
    digest_window = Window.partitionBy("digest")
    duplicates = pin(
        keyed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(*join_keys)
        .agg(
            F.expr("min(struct(isnull(page_id), page_id, url)) AS first"),
            F.expr("count(*) AS n"),
        )
        .withColumns(
            {
                "first": F.min("first").over(digest_window),
                "n": F.sum("n").over(digest_window),
            }
        )
        .where("n > 1")
        .selectExpr(*join_keys, "struct(first.page_id, first.url) AS original")
    )
    original_expr = "if(page_id <=> original.page_id, NULL, original) AS original"
    return keyed_pages.join(duplicates, list(join_keys), "left").selectExpr(
        "page_id", "url", "payload", original_expr
    )


def _write_package(
    file: pa.NativeFile,
    captures: Iterator[Capture],
    max_bytes: int,
    max_records: int,
    compression_level: int,
) -> int:
    """Write captures until the package is full or none remain, and return the number written."""
    index_lines = []
    page_lines = [json.dumps(_PAGES_HEADER)]
    size = 0
    digest = hashlib.sha256()
    with zipfile.ZipFile(file, "w") as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for capture in captures:
                record, uri = capture.record(compression_level), encode_target_uri(
                    capture.page.url
                )
                archive.write(record)
                digest.update(record)
                index_lines.append(
                    capture.index_line(posixpath.basename(_ARCHIVE), size, len(record))
                )
                page_lines.append(json.dumps({"url": uri, "ts": capture.captured_at}))
                size += len(record)
                if size >= max_bytes or len(index_lines) >= max_records:
                    break
        resources = [_build_resource_entry(_ARCHIVE, size, digest.hexdigest())]
        text_files = {
            _INDEX: "".join(sorted(index_lines)),
            _PAGES: "\n".join(page_lines) + "\n",
        }
        for path, text in text_files.items():
            package.writestr(
                path, data := text.encode(), zipfile.ZIP_DEFLATED, compression_level
            )
            resources.append(
                _build_resource_entry(path, len(data), hashlib.sha256(data).hexdigest())
            )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _build_resource_entry(path: str, size: int, sha256: str) -> dict:
    name = posixpath.basename(path)
    return {"name": name, "path": path, "hash": f"sha256:{sha256}", "bytes": size}


@contextmanager
def _open_package(uri: str) -> Iterator[pa.NativeFile]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, EOFError, OSError, zlib.error) as error:
            error.add_note(f"while reading the package {uri}")
            raise


def _read_index_entries(uri: str) -> Iterator[dict]:
    with _open_package(uri) as file:
        members = zip_directory.members(file)
        archives = {m.name: m for m in members if m.name.startswith("archive/")}
        data_offsets = {
            name: zip_directory.read_data_offset(file, m)
            for name, m in archives.items()
        }
        indexes = [m for m in members if m.name.startswith("indexes/")]
        if not (indexes := [m for m in indexes if m.name.endswith(_INDEX_SUFFIXES)]):
            raise CorruptArchiveError("there is no index")
        lines = (line for index in indexes for line in _lines(file, index))
        for entry in filter(None, map(parse_index_line, lines)):
            archive = archives.get(f"archive/{entry['filename']}")
            offset, length = int(entry["offset"]), int(entry["length"])
            if archive is None or archive.method != zip_directory.STORED:
                raise CorruptArchiveError(
                    f"{entry['filename']} is missing, or is not stored as it is"
                )
            if not 0 <= offset <= offset + length <= archive.size:
                raise CorruptArchiveError(f"the index points outside {archive.name}")
            absolute_offset = data_offsets[archive.name] + offset
            yield entry | {"package": uri, "offset": absolute_offset, "length": length}


def _lines(file: pa.NativeFile, member: zip_directory.ZipMember) -> Iterator[bytes]:
    chunks = zip_directory.contents(file, member)
    partial_line = b""
    if member.name.endswith(".gz"):
        chunks = zip_directory.inflate(chunks, zip_directory.GZIP)
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_records_at_offsets(uri: str, locations: Iterable[dict]) -> Iterator[dict]:
    byte_ranges = (
        (location["offset"], location["offset"] + location["length"])
        for location in locations
    )
    with _open_package(uri) as file:
        for group in _group_nearby_ranges(byte_ranges):
            read_start, read_end = group[0][0], max(end for _, end in group)
            data = zip_directory.read_range(file, read_start, read_end - read_start)
            yield from (
                parse_record(data[start - read_start : end - read_start])
                for start, end in group
            )


def _group_nearby_ranges(
    byte_ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted `(start, end)` byte ranges so that each group is fetched with a single read."""
    group = []
    for start, end in byte_ranges:
        if group and (
            start - group[-1][1] > _MAX_GAP or end - group[0][0] > _READ_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group
