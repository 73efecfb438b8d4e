"""Tests for WACZ web archive packages. All pages, URLs and corrupt inputs are synthetic."""

import base64
import datetime as dt
import gzip
import hashlib
import io
import json
import random
import shutil
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from fundspark.llm import warc, zip_directory
from fundspark.llm.warc_records import parse_record
from fundspark.llm.zip_directory import CorruptArchiveError
from tests.llm.corpus import PAGES_SCHEMA, collect_records
from tests.support import make_df, values

CAPTURED_AT = dt.datetime(2026, 6, 1, 22, tzinfo=dt.timezone(dt.timedelta(hours=2)))
EDGE_CASE_PAGES = [
    (5, "https://www.shop.example/a?x=1", "<p>same</p>"),
    (-3, "https://shop.example/b c\r\nWARC-Type: forged", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (11, "https://é.example/", None),
    (10, "", ""),
    (
        12,
        "mailto:none",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00PK\x05\x06 é\U0001f600",
    ),
    (2**62, "https://long.example", random.Random(0).randbytes(3_000_000).hex()),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_zip(contents, comment=b"", method=zipfile.ZIP_STORED):
    with zipfile.ZipFile(output := io.BytesIO(), "w", method) as package:
        package.comment = comment
        for name, data in contents.items():
            package.writestr(name, data)
    return output.getvalue()


def make_plain_record(payload, stated=None):
    """Build an uncompressed third-party WARC 1.0 record with a folded and a lowercase header."""
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n\thttps://other.example/\r\n"
        f"WARC-Payload-Digest: sha1:{stated or digest(payload)}\r\nContent-Length: {len(payload)}"
    )
    return header.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def index_line(filename, offset, length):
    location = json.dumps(
        {"url": "u", "filename": filename, "offset": offset, "length": length}
    )
    return f"example,other)/ 20200101000000 {location}\n".encode()


@pytest.fixture
def round_trip(spark, tmp_path):
    def write_and_read(pages_df, **options):
        warc.write_packages(
            pages_df,
            output_dir := str(tmp_path / "web archive"),
            CAPTURED_AT,
            **options,
        )
        return warc.read_records(
            warc.read_index(warc.summarize_written_packages(spark, output_dir))
        )

    return write_and_read


@pytest.fixture(scope="module")
def odd_archive(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("odd"))
    clashing_columns = {
        name: F.lit("own")
        for name in ("payload", "digest", "Lane", "original", "first")
    }
    pages_df = (
        make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES)
        .withColumns(clashing_columns)
        .repartition(2)
    )
    warc.write_packages(pages_df, output_dir, CAPTURED_AT, package_records=2)
    return output_dir


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 100, -1])
@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_reads_central_directory_written_by_zipfile(monkeypatch, zip64_limit, method):
    """A low limit forces some or all sizes and offsets into ZIP64 fields."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    monkeypatch.setattr(zip_directory, "_CHUNK_BYTES", 64)
    contents = {"empty": b"", "a/é.txt": b"ab" * 500, "late": b"x"}
    file = pa.BufferReader(make_zip(contents, b"PK\x05\x06" + bytes(40), method))
    members = zip_directory.members(file)
    assert {
        m.name: b"".join(zip_directory.contents(file, m)) for m in members
    } == contents
    assert [m.size for m in members] == [0, 1000, 1]


def test_reads_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as output:
        output.seek(5 << 30)
        with zipfile.ZipFile(output, "w") as package:
            package.writestr("far", b"contents")
    with pa.OSFile(output.name) as file:
        (member,) = zip_directory.members(file)
        assert member.header_offset == 5 << 30
        assert (
            file.read_at(8, zip_directory.read_data_offset(file, member)) == b"contents"
        )


def test_reads_member_count_above_16_bit_limit():
    file = pa.BufferReader(make_zip({str(i): b"" for i in range(66_000)}))
    assert len(zip_directory.members(file)) == 66_000


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: b"",
        lambda data: data[:-1],
        lambda data: data[9:],
        lambda data: data.replace(b"PK\x03\x04", b"junk"),
        lambda data: data.replace(b"contents", b"Contents"),
    ],
)
def test_rejects_corrupt_zip_file(damage):
    file = pa.BufferReader(damage(make_zip({"name": b"contents"})))
    with pytest.raises(CorruptArchiveError):
        for member in zip_directory.members(file):
            list(zip_directory.contents(file, member))


def test_edge_case_pages_round_trip_byte_for_byte(spark, odd_archive, tiny_batches):
    packages_df = warc.summarize_written_packages(spark, odd_archive)
    assert values(packages_df.selectExpr("max(records)", "sum(records)")) == [
        (2, len(EDGE_CASE_PAGES))
    ]
    records_df = warc.resolve_revisit_payloads(
        warc.read_records(warc.read_index(packages_df))
    )
    rows_by_page_id = {row["page_id"]: row for row in collect_records(records_df)}
    for page_id, _, html in EDGE_CASE_PAGES:
        row, payload = rows_by_page_id[page_id], (html or "").encode()
        original_id = {5: -3, 9: -3, 11: 10}.get(page_id)
        assert row["payload"] == payload
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(payload),
            digest(payload),
        )
        assert (row["record_type"], row["refers_to"], row["digest_matches"]) == (
            ("revisit", original_id, None) if original_id else ("response", None, True)
        )
    assert (
        rows_by_page_id[-3]["url"]
        == "https://shop.example/b%20c%0D%0AWARC-Type:%20forged"
    )
    assert rows_by_page_id[9]["url"] == rows_by_page_id[10]["url"] == "about:blank"


def test_packages_are_readable_with_standard_tools(odd_archive):
    index_lines, warc_bytes = [], b""
    for path in Path(odd_archive, "packages").iterdir():
        with zipfile.ZipFile(path) as package:
            assert (
                package.getinfo("archive/data.warc.gz").compress_type
                == zipfile.ZIP_STORED
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                data = package.read(resource["path"])
                assert resource["hash"] == f"sha256:{hashlib.sha256(data).hexdigest()}"
            index_lines += package.read("indexes/index.cdxj").decode().splitlines()
            warc_bytes += gzip.decompress(package.read("archive/data.warc.gz"))
    assert any(
        line.startswith("example,shop)/a?x=1 20260601200000 {") for line in index_lines
    )
    assert (
        warc_bytes.count(b"WARC-Date: 2026-06-01T20:00:00Z\r\n")
        == len(index_lines)
        == len(EDGE_CASE_PAGES)
    )
    assert warc_bytes.count(b"<p>same</p>") == 1


def test_fetches_record_with_single_range_read(spark, odd_archive, monkeypatch):
    index_df = warc.read_index(warc.summarize_written_packages(spark, odd_archive))
    (entry,) = collect_records(index_df.where("url = 'mailto:none'"))
    reads = []
    original_read_range = zip_directory.read_range
    monkeypatch.setattr(
        zip_directory,
        "read_range",
        lambda file, *span: reads.append(span) or original_read_range(file, *span),
    )
    assert [
        row["page_id"]
        for row in warc._read_records_at_offsets(entry["package"], [entry])
    ] == [12]
    assert reads == [(entry["offset"], entry["length"])]


def test_deduplicates_payload_shared_by_most_pages(spark, round_trip, as_if_large):
    pages = [(i, f"https://h.example/{i}", "hot" * (i > 1)) for i in range(900)]
    records_df = round_trip(
        make_df(spark, PAGES_SCHEMA, pages), min_revisit_bytes=1, package_bytes=20_000
    )
    assert values(records_df.groupBy("record_type", "refers_to").count()) == [
        ("response", None, 3),
        ("revisit", 2, 897),
    ]


def test_handles_duplicate_and_null_page_ids(spark, round_trip):
    pages = [
        (1, "u", "a"),
        (1, "u", "a"),
        (None, "u", "a"),
        (1, "v", "b"),
        (None, "w", "c"),
    ]
    records_df = warc.resolve_revisit_payloads(
        round_trip(make_df(spark, PAGES_SCHEMA, pages))
    )
    assert values(records_df, "payload", "page_id", "refers_to") == [
        (b"a", 1, None),
        (b"a", 1, None),
        (b"a", None, 1),
        (b"b", 1, None),
        (b"c", None, None),
    ]


def test_ignores_orphaned_package_and_rejects_existing_output_dir(
    spark, round_trip, tmp_path
):
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, "u", "a")])
    records_df = round_trip(pages_df)
    (package,) = tmp_path.glob("*/packages/*")
    shutil.copy(package, package.with_name("left-behind.wacz"))
    assert records_df.count() == 1
    with pytest.raises(FileExistsError):
        round_trip(pages_df)


def test_reads_third_party_package_with_two_archives_and_gzipped_index(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", -1)
    first = make_plain_record(b"one")
    second = make_plain_record(b"two", stated=digest(b"other"))
    third = gzip.compress(make_plain_record(b"three"))
    index_blocks = [
        b"!meta 0 {}\n" + index_line("a.warc", 0, len(first)),
        index_line("a.warc", len(first), len(second))
        + index_line("b.warc.gz", 0, len(third)),
    ]
    contents = {
        "indexes/index.cdx.gz": b"".join(map(gzip.compress, index_blocks)),
        "archive/a.warc": first + second,
        "archive/b.warc.gz": third,
    }
    (tmp_path / "their crawl.wacz").write_bytes(make_zip(contents))
    records_df = warc.read_records(
        warc.read_index(warc.find_packages(spark, str(tmp_path)))
    )
    assert values(records_df, "payload", "digest_matches") == [
        (b"one", True),
        (b"three", True),
        (b"two", False),
    ]
    assert set(values(records_df, "record_type", "url")) == {
        ("resource", "https://other.example/")
    }


@pytest.mark.parametrize(
    ("index", "method", "complaint"),
    [
        ({}, zipfile.ZIP_STORED, "no index"),
        (
            {"indexes/i.cdxj": index_line("a.warc", 0, 9)},
            zipfile.ZIP_DEFLATED,
            "not stored",
        ),
        (
            {"indexes/i.cdxj": index_line("a.warc", 9, 999)},
            zipfile.ZIP_STORED,
            "outside",
        ),
    ],
)
def test_error_names_package_that_does_not_support_range_reads(
    spark, tmp_path, index, method, complaint
):
    contents = {"archive/a.warc": make_plain_record(b"one"), **index}
    (tmp_path / "bad.wacz").write_bytes(make_zip(contents, method=method))
    with pytest.raises(PythonException, match=f"(?s){complaint}.*bad.wacz"):
        warc.read_index(warc.find_packages(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("raw", [b"", b"<html>", make_plain_record(b"cut off")[:-6]])
def test_rejects_incomplete_record(raw):
    with pytest.raises(CorruptArchiveError):
        parse_record(raw)
