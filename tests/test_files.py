"""Test file I/O for the master list, reports, feeds and per-scheme price files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fundspark import queries
from fundspark.errors import JobAbortedError
from fundspark.operators import feed as feed_text
from fundspark.operators import history_files
from fundspark.plans import master, report, store
from fundspark.sources import (
    arriving_feeds,
    csv_files,
    feed_archive,
    files,
    history_folder,
)
from tests.support import (
    configured,
    read_csv_rows,
    day,
    append_input_file,
    failing,
    make_df,
    values,
)

PRICES_SCHEMA = "scheme_code string, nav_date date, nav double, source string"
FEED_LINES = [
    (1, "2026-06-01", "2;ISIN_B;-;Zeta Alpha Fund;10;01-Jun-2026"),
    (2, "2026-06-01", '1;-;ISIN_A; Alpha, "One" ;N.A.;01-Jun-2026'),
    (3, "2026-06-01", "3;ISIN_C;-;Alpha Direct;10;01-Jun-2026"),
]
REPORT_HEADER = (
    "Date,NAV,1D_Abs,1M_Abs,3M_Abs,6M_Abs,YTD_Abs,1Y_Abs,1Y_CAGR,2Y_Abs,2Y_CAGR,3Y_Abs,3Y_CAGR,"
    "5Y_Abs,5Y_CAGR,10Y_Abs,10Y_CAGR,Inception_Abs,Inception_CAGR,ISIN,Scheme Name,Scheme Code"
).split(",")


def test_keyword_master_list_keeps_feed_order_and_is_unchanged_when_nothing_matches(
    spark, workspace
):
    feed_df = make_df(spark, "feed_lines", FEED_LINES)
    path = workspace.master_path
    assert master.build_from_keywords(feed_df, ["ALPHA"], path).published
    assert not master.build_from_keywords(feed_df, [], path).published
    assert read_csv_rows(path) == (
        ["ISIN", "Scheme Code", "Scheme Name"],
        [["ISIN_B", "2", "Zeta Alpha Fund"], ["ISIN_A", "1", ' Alpha, "One" ']],
    )


def test_missing_or_empty_registry_writes_no_master_list(spark, workspace):
    feed_df = make_df(spark, "feed_lines", FEED_LINES)
    with pytest.raises(JobAbortedError, match="registry"):
        master.build_from_registry(workspace, feed_df)
    Path(workspace.root, "tables", "funds").mkdir(parents=True)
    assert not master.build_from_registry(workspace, feed_df).published
    assert not Path(workspace.master_path).exists()


def test_code_backfill_of_hand_edited_master_list_is_idempotent(spark, workspace):
    path = Path(workspace.master_path)
    feed_df = make_df(spark, "feed_lines", FEED_LINES)
    original = "\ufeffScheme Name,ISIN\r\nSecond,ISIN_B\r\nFirst,ISIN_A\r\n".encode()
    path.parent.mkdir()
    path.write_bytes(original)
    for expected_filled in (2, 0):
        result = master.backfill_missing_codes(
            workspace, csv_files.read_master(spark, str(path)), feed_df
        )
        assert result.counts["codes_filled"] == expected_filled
    assert read_csv_rows(path)[1] == [
        ["ISIN_B", "2", "Second"],
        ["ISIN_A", "1", "First"],
    ]
    assert [
        backup.read_bytes() for backup in path.parent.glob("master_list.csv.before-*")
    ] == [original]

    path.write_text(f"{path.read_text()}ISIN_C,3,Added by hand\n")
    assert csv_files.read_master(spark, str(path)).count() == 3


@pytest.mark.usefixtures("as_if_large")
def test_master_list_written_by_multiple_tasks_preserves_order(spark, tmp_path):
    rows = [(i, f" {-i}\t", None, f"line\nbreak, é {i}") for i in range(1, 60)]
    folder = tmp_path / "list"
    file = tmp_path / "list.csv"
    for path in (folder, file):
        csv_files.write_master(
            make_df(spark, "master_list", rows[::-1]), str(path), ["row_id"]
        )
        assert values(csv_files.read_master(spark, str(path))) == rows
    assert len(list(folder.glob("part-*"))) > 1
    assert file.is_file() and read_csv_rows(file) == read_csv_rows(folder)
    assert sorted(tmp_path.iterdir()) == [folder, file]


@pytest.mark.usefixtures("as_if_large")
def test_part_files_are_concatenated_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        files, "write_whole", lambda *_: pytest.fail("joined in the application")
    )
    reports_df = spark.range(60).selectExpr(
        "id AS row_id",
        "date_add(date'2026-06-01', int(id % 2)) AS run_date",
        *(f"string(id) AS {name}" for name in csv_files.REPORT_HEADERS),
    )
    folder = tmp_path / "odd name, 100%"
    archive_path = str(folder / "archive")
    current_path = folder / "report.csv"
    csv_files.write_report(reports_df.limit(0), str(current_path))
    assert read_csv_rows(current_path) == (REPORT_HEADER, [])
    csv_files.archive_reports(reports_df, archive_path)
    for first_id, run_date in enumerate(map(day, ["2026-06-01", "2026-06-02"])):
        csv_files.make_current(spark, archive_path, run_date, str(current_path))
        assert read_csv_rows(current_path) == (
            REPORT_HEADER,
            [[str(n)] * 22 for n in range(first_id, 60, 2)],
        )
        assert (
            current_path.read_bytes()
            == Path(csv_files.archived_report_path(archive_path, run_date)).read_bytes()
        )
    assert not list(folder.rglob(".*"))


def test_concatenates_part_files_on_hadoop_only_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.parts.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    (tmp_path / "part").write_text("row\n")
    files.concat_files(
        spark, "head\n", {str(tmp_path / "whole"): ["viewfs://parts/in/part"] * 2}
    )
    assert (tmp_path / "whole").read_text() == "head\nrow\nrow\n"


def test_large_master_lists_and_feeds_are_read_in_parallel_preserving_order(
    spark, tmp_path
):
    row_ids = range(1, 301)
    (tmp_path / "list.csv").write_text(
        "ISIN\r\n" + "".join(f'"a, ""{n}"""\r\n' for n in row_ids)
    )
    quotes = "".join(f"{n % 2};-;-;Fund;{n};1-Jun-2026\r\n" for n in row_ids)
    (tmp_path / "prices-2026-06-01.txt").write_text(quotes)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        master_df = csv_files.read_master(spark, str(tmp_path / "list.csv"))
        assert len(master_df.inputFiles()) > 3
        assert values(master_df, "row_id", "isin") == [
            (n, f'a, "{n}"') for n in row_ids
        ]
        lines_df = arriving_feeds.read_latest_feed_file(spark, str(tmp_path))
        assert lines_df.select(F.spark_partition_id()).distinct().count() > 3
        assert values(feed_text.extract_quotes(lines_df), "nav") == [(299.0,), (300.0,)]


@pytest.mark.parametrize(("renames", "isin"), [(0, "OLD"), (1, "NEW")])
def test_master_list_survives_interrupted_overwrite(spark, workspace, renames, isin):
    def write_master_list(isin):
        master_df = make_df(spark, "master_list", [(1, isin)])
        csv_files.write_master(master_df, workspace.master_path, ["row_id"])

    write_master_list("OLD")
    with failing(files, "rename", after_calls=renames):
        write_master_list("NEW")
    assert values(csv_files.read_master(spark, workspace.master_path), "isin") == [
        (isin,)
    ]


@pytest.mark.parametrize("content", [None, "", "Some,Other\n1,2\n"])
def test_unreadable_master_list_aborts_job(spark, tmp_path, content):
    path = tmp_path / "list.csv"
    if content is not None:
        path.write_text(content)
    with pytest.raises(JobAbortedError, match="master list"):
        csv_files.read_master(spark, str(path))


def test_report_overwrites_only_its_run_date(spark, workspace):
    master_df = make_df(
        spark, "master_list", [(1, "ISIN_A", "1.0", "A"), (2, "ISIN_B", "2", "B")]
    )
    assert not report.publish_report(workspace, master_df, day("2026-05-31")).published
    assert not Path(workspace.report_path).exists()
    for run_date, nav in [
        ("2026-06-01", 1.0),
        ("2026-06-02", 2.0),
        ("2026-06-02", 3.0),
    ]:
        workspace.store.add(
            make_df(spark, PRICES_SCHEMA, [("1", "2026-06-01", nav, "feed")])
        )
        report.publish_report(workspace, master_df, day(run_date))

    archive_df = csv_files.read_archive(spark, workspace.archive_path)
    assert values(archive_df, "run_date", "nav") == [
        (day("2026-06-01"), "1.0"),
        (day("2026-06-02"), "3.0"),
    ]
    assert read_csv_rows(workspace.report_path) == (
        REPORT_HEADER,
        [["2026-06-01", "3.0", *[""] * 15, "0.0", "0.0", "ISIN_A", "A", "1"]],
    )
    assert values(workspace.finding("entries_not_reported"), "row_id", "reason") == [
        (2, "no_history")
    ]


def test_latest_saved_report_becomes_current(spark, workspace):
    rows = [
        (7, "2026-05-12", None, " 2e0 "),
        (3, "2026-05-12"),
        (1, "2026-05-11", None, "1"),
    ]
    archived_df = report.archive_saved_reports(
        workspace, make_df(spark, "saved_reports", rows)
    ).rows
    assert values(archived_df, "run_date", "position", "nav") == [
        (day("2026-05-11"), 1, 1.0),
        (day("2026-05-12"), 1, None),
        (day("2026-05-12"), 2, 2.0),
    ]
    archived_path = Path(
        csv_files.archived_report_path(workspace.archive_path, day("2026-05-12"))
    )
    assert Path(workspace.report_path).read_bytes() == archived_path.read_bytes()
    assert read_csv_rows(archived_path) == (
        REPORT_HEADER,
        [[""] * 22, ["", "2.0", *[""] * 20]],
    )


def test_folder_report_records_file_statuses_for_missing_entries(spark, workspace):
    master_df = make_df(spark, "master_list", [(i, "ISIN", str(i)) for i in (1, 2, 3)])
    price_files = [
        ("1.csv", "Date,NAV\n2026-01-01,4\n2026-01-02,5\n"),
        ("2.csv", "Day,Price\n"),
    ]
    report.publish_folder_report(
        workspace, master_df, make_df(spark, "history_files", price_files)
    )
    (report_row,) = read_csv_rows(workspace.report_path)[1]
    assert report_row[:3] == ["2026-01-02", "5.0", "0.25"]
    assert values(
        workspace.finding("entries_not_reported"), "row_id", "file_statuses"
    ) == [(2, ["bad_header"]), (3, None)]


def test_report_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "report.csv"
    path.write_text("ISIN,1M_CAGR,NAV,1M_Abs\nISIN_A,9,10.5,0.01\n")
    report_df = csv_files.read_report(spark, str(path), day("2026-06-01"))
    assert values(report_df, "isin", "nav", "abs_1m", "abs_10y") == [
        ("ISIN_A", "10.5", "0.01", None)
    ]


def test_feed_landing_is_atomic_and_landed_feeds_are_immutable(spark, workspace):
    def land_feed(text):
        return workspace.feeds.land(
            make_df(spark, "feed_lines", [(1, "2026-06-01", text)])
        )

    with failing(files, "touch"):
        land_feed("stopped")
    assert workspace.feeds.dates() == []
    with pytest.raises(JobAbortedError):
        workspace.feeds.read([day("2026-06-01")])
    assert land_feed("whole") == [day("2026-06-01")]
    assert land_feed("again") == []
    assert values(workspace.feeds.read(workspace.feeds.dates()), "line_text") == [
        ("whole",)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_multi_file_feed_preserves_line_order(spark, workspace, monkeypatch):
    monkeypatch.setattr(feed_archive, "_LINES_PER_FILE", 3)
    lines = [text for i in range(12) for text in (f"\ufeff{i}\r", "", " ")]
    workspace.feeds.land(
        make_df(
            spark,
            "feed_lines",
            [(line_id, "2026-06-01", text) for line_id, text in enumerate(lines)],
        )
    )
    feed_dates = workspace.feeds.dates()
    assert values(
        workspace.feeds.read_numbered(feed_dates), "line_no", "line_text"
    ) == list(enumerate(lines, 1))
    assert [
        text
        for _, text in values(workspace.feeds.read(feed_dates), "line_id", "line_text")
    ] == lines


def test_export_round_trips_and_rewrites_only_changed_schemes(
    spark, workspace, tmp_path
):
    folder = tmp_path / "price files é"
    prices = [
        ("1", "2026-01-02", 0.1 + 0.2),
        ("1", "2026-01-01", 1e-9),
        ("2", "2026-01-01", 2e22),
    ]
    workspace.store.add(
        make_df(spark, PRICES_SCHEMA, [*prices, ("../up", "2026-01-01", 1.0)])
    )
    counts = store.export_files(workspace, str(folder)).counts
    assert counts == {"files": 2, "files_written": 2, "stale_files": 0}
    assert (
        folder / "1.csv"
    ).read_text() == "Date,NAV\n2026-01-01,1.0E-9\n2026-01-02,0.30000000000000004\n"
    reloaded_df = history_files.to_series(history_folder.read_files(spark, str(folder)))
    assert values(reloaded_df.drop("file_name")) == sorted(
        (c, day(d), nav) for c, d, nav in prices
    )

    stat_before = (folder / "1.csv").stat()
    workspace.store.add(make_df(spark, PRICES_SCHEMA, [("2", "2026-01-01", 3e22)]))
    counts = store.export_files(workspace, str(folder)).counts
    assert counts == {"files": 2, "files_written": 1, "stale_files": 0}
    assert (folder / "1.csv").stat().st_mtime_ns == stat_before.st_mtime_ns


def test_export_reports_only_its_own_stale_files_until_deleted(
    spark, workspace, tmp_path
):
    folder = tmp_path / "export"

    def export_and_get_stale_files(*codes):
        prices = [(0, code, "2026-01-01", 1.0) for code in codes]
        workspace.store.replace(make_df(spark, "price_history", prices))
        store.export_files(workspace, str(folder))
        return values(workspace.finding("stale_files"))

    assert export_and_get_stale_files("1", "2", "3") == []
    (folder / "9.csv").write_text("put here by someone else")
    assert export_and_get_stale_files("1") == [("2.csv",), ("3.csv",)]
    (folder / "2.csv").unlink()
    assert export_and_get_stale_files("1") == [("3.csv",)]


def test_malformed_files_are_quarantined_in_full(spark, workspace, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    # The corruption in these files is synthetic.
    (folder / "1.csv").write_text("NAV,Date\n5,2026-01-01\nN.A.,2026-01-02\n")
    (folder / "2.csv").write_text("Date,NAV\n2026-01-01,5\n2026-01-\n")
    (folder / "3.csv").write_bytes(b"\xff\xfe\x00")
    (folder / "4.csv").touch()
    store.import_files(workspace, history_folder.read_files(spark, str(folder)))
    assert values(workspace.store.series()) == [("1", day("2026-01-01"), 5.0)]
    assert values(
        workspace.finding("quarantined_files"), "file_name", "status", "content"
    ) == [
        ("2.csv", "bad_date", (folder / "2.csv").read_text()),
        ("3.csv", "unreadable", None),
        ("4.csv", "unreadable", ""),
    ]
    assert values(workspace.finding("schemes_to_download")) == [("2",), ("3",), ("4",)]


def test_parquet_master_list_is_read_by_column_name_and_round_trips(spark, tmp_path):
    append_input_file(tmp_path, "feed_lines", [(1, "2026-06-01", "7;B;-;b;1;-")])
    path = str(tmp_path / "master_list.parquet")
    master_df = make_df(spark, "note string, isin string", [("x", "B"), ("y", "A")])
    master_df.coalesce(1).write.parquet(path)
    backfilled_df = queries.feeds.master_code_backfill(spark, str(tmp_path))
    assert values(backfilled_df) == [
        (1, "B", "7", None, "filled"),
        (2, "A", None, None, "unresolved"),
    ]
    csv_files.write_master(backfilled_df, path, ["row_id"])
    assert values(csv_files.read_master(spark, path)) == values(
        backfilled_df.drop("status")
    )


def test_unreadable_parquet_master_list_aborts_backfill(spark, tmp_path):
    append_input_file(tmp_path, "feed_lines", [])
    # This corruption is synthetic.
    (tmp_path / "master_list.parquet").write_text("not a table")
    with pytest.raises(JobAbortedError, match="cannot read the master list"):
        queries.feeds.master_code_backfill(spark, str(tmp_path))
