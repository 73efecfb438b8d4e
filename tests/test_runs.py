"""End-to-end CLI tests using a small set of synthetic funds."""

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fundspark import cli
from fundspark.plans import sync
from fundspark.plans.refresh import FAILURES_BY_FEED
from fundspark.session import empty_dataframe
from fundspark.sources import csv_files
from fundspark.workspace import Workspace
from tests.support import read_csv_rows, day, append_input_file, failing, values

OLD, NEW, UNREGISTERED, RETIRED = (f"ZZ000000000{number}" for number in range(1, 5))


@pytest.fixture
def tables(tmp_path):
    tables_dir = tmp_path / "tables"
    records = [{"date": "2026-05-29", "nav": 20}, {"date": "2026-06-01", "nav": "25"}]
    body = json.dumps({"data": {"nav_groups": [{"historical_records": records}]}})
    rows_by_table = {
        "price_history": [(1, "1", "2026-05-29", 10.0), (2, "3", "2026-06-01", 5.0)],
        "feed_lines": [
            (1, "2026-06-01", f"1;{OLD};-;Old Fund;11;01-Jun-2026"),
            (2, "2026-06-01", f"2;{NEW};-;New Fund;25;01-Jun-2026"),
        ],
        "api_responses": [(1, "2", "2026-01-01", "2026-06-01", None, 200, body)],
        "funds": [
            (isin, "Fund", "Debt", None, "House") for isin in (OLD, NEW, RETIRED)
        ],
        "fund_navs": [(1, RETIRED, "2020-01-01", 1.0)],
    }
    for name, rows in rows_by_table.items():
        append_input_file(tables_dir, name, rows)
    return tables_dir


@pytest.fixture
def workspace(spark, tmp_path, tables):
    master_path = tmp_path / "funds.csv"
    master_path.write_text(f"ISIN,Scheme Code\n{OLD},1.0\n{NEW},\n{UNREGISTERED},3\n")
    return Workspace(spark, str(tmp_path / "workspace"), str(tables), str(master_path))


@pytest.fixture
def run(workspace, tables):
    path_args = [
        "--root",
        workspace.root,
        "--tables",
        str(tables),
        "--master",
        workspace.master_path,
    ]
    return lambda *args: cli.main(
        [args[0], "--run-date", "2026-06-01", *args[1:], *path_args]
    )


def read_loaded_prices(workspace):
    return values(workspace.database.prices.read(), "isin", "nav")


def test_daily_run_recovers_after_two_failures(workspace, run, capsys):
    with failing(csv_files, "make_current"):
        run("daily")
    assert read_loaded_prices(workspace) == [(RETIRED, 1.0)]
    with failing(sync, "upsert_returns"):
        run("daily")
    assert run("daily") == 0

    counts = json.loads(capsys.readouterr().out)
    assert (counts["returns_inserted"], counts["returns_unregistered"]) == (2, 1)
    assert workspace.store.deliveries().count() == workspace.store.series().count() == 5
    assert read_loaded_prices(workspace) == [(OLD, 11.0), (NEW, 25.0), (RETIRED, 1.0)]
    assert values(
        workspace.database.returns.read(), "isin", "return_since_inception"
    ) == [
        (OLD, pytest.approx(0.1)),
        (NEW, 0.25),
    ]
    assert values(workspace.finding("rejected_report_rows"), "isin", "target") == [
        (UNREGISTERED, "prices"),
        (UNREGISTERED, "returns"),
    ]
    assert Path(workspace.master_path).is_file()
    assert [row[1] for row in read_csv_rows(workspace.master_path)[1]] == [
        "1",
        "2",
        "3",
    ]
    assert workspace.feeds.dates() == [day("2026-06-01")]


def test_setup_loads_full_history_and_clear_deletes_other_rows(workspace, run):
    history = [(OLD, 10.0), (OLD, 11.0), (NEW, 20.0), (NEW, 25.0)]
    assert run("setup") == 0
    assert read_loaded_prices(workspace) == [*history, (RETIRED, 1.0)]
    assert workspace.database.returns.read().isEmpty()
    assert run("sync", "--historical", "--clear") == 0
    assert read_loaded_prices(workspace) == history


@pytest.mark.parametrize("options", [[], ["--in-batches", "--batch-size", "1"]])
def test_historical_load_records_rejected_prices_and_skipped_entries(
    workspace, tables, run, options
):
    append_input_file(tables, "price_history", [(3, "1", "2026-05-28", -1.0)])
    assert run("sync", "--historical", *options) == 0
    assert read_loaded_prices(workspace) == [(OLD, 10.0), (RETIRED, 1.0)]
    assert values(workspace.finding("rejected_prices"), "isin", "nav", "reason") == [
        (OLD, -1.0, "out_of_range"),
        (UNREGISTERED, 5.0, "unregistered"),
    ]
    assert values(workspace.finding("entries_not_loaded"), "isin", "reason") == [
        (NEW, "no_code")
    ]
    if options:
        ledger_df = workspace.finding("committed_batches")
        batch_stats = values(ledger_df, "batch_no", "rejected", "table_keys")
        assert batch_stats == [(1, 1, 1), (2, 0, 2), (3, 1, 2)]


def test_feed_outage_fails_refresh_unless_allowed(workspace, run, capsys):
    assert run("complete-master") == 0
    assert run("refresh", "--run-date", "2026-06-02") == 1
    assert run("refresh", "--run-date", "2026-06-02", "--allow-feed-outage") == 0
    counts = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert (counts["feed_outage"], counts["stand_in_feed"]) == (1, "2026-06-01")
    assert workspace.feeds.dates() == [day("2026-06-01")]
    assert values(workspace.store.changes(), "source", "nav") == [
        ("feed", 11.0),
        ("fetch", 20.0),
        ("fetch", 25.0),
    ]


def test_sync_defaults_to_daily_and_requires_report(workspace, run):
    assert run("sync") == 1
    assert run("report") == 0
    assert run("sync", "--clear") == 1
    assert run("sync") == 0
    assert read_loaded_prices(workspace) == [(OLD, 10.0), (RETIRED, 1.0)]


def test_sync_replays_archived_reports_in_order_and_logs_changes(
    workspace, tables, run
):
    for day_num in (1, 2, 3):
        append_input_file(
            tables, "price_history", [(2 + day_num, "1", "2026-05-29", float(day_num))]
        )
        assert run("report", "--run-date", f"2026-06-0{day_num}") == 0
    assert run("sync", "--since", "2026-06-02") == 0
    assert values(workspace.price_changes.read(), "run_date", "old_nav", "nav") == [
        (day("2026-06-02"), None, 2.0),
        (day("2026-06-03"), 2.0, 3.0),
    ]


def test_clear_requires_valid_prices_and_readable_registry(workspace, tables, run):
    Path(workspace.master_path).write_text(f"ISIN,Scheme Code\n{UNREGISTERED},3\n")
    assert run("sync", "--historical", "--clear") == 1
    # Simulate a corrupt registry file.
    (tables / "funds.parquet" / "000.parquet").write_text("not a table")
    with pytest.raises((PySparkException, Py4JJavaError)):
        run("sync", "--historical", "--clear")
    assert read_loaded_prices(workspace) == [(RETIRED, 1.0)]


def test_empty_master_list_aborts_run(workspace, run):
    Path(workspace.master_path).write_text("ISIN,Scheme Code,Scheme Name\n")
    assert run("refresh") == 1
    assert not Path(workspace.root, "prices").exists()


def test_onboarding_rebuilds_master_list_sorted_by_name(workspace, run):
    assert run("onboard") == 0
    assert read_csv_rows(workspace.master_path)[1] == [
        [NEW, "2", "New Fund"],
        [OLD, "1", "Old Fund"],
    ]
    assert values(workspace.finding("funds_not_listed")) == [(RETIRED,)]


def test_onboarding_reports_new_funds_without_prices(workspace, tables, run):
    append_input_file(
        tables,
        "feed_lines",
        [(3, "2026-06-01", f"4;{RETIRED};-;Revived;N.A.;01-Jun-2026")],
    )
    assert run("onboard") == 0
    assert values(workspace.finding("new_funds_without_prices"), "isin") == [(RETIRED,)]


def test_redownload_overwrites_price_store(workspace, run):
    assert run("redownload") == 0
    assert values(workspace.store.series(), "scheme_code", "nav") == [
        ("2", 20.0),
        ("2", 25.0),
    ]
    assert values(workspace.finding("schemes_without_prices")) == [("1",), ("3",)]

    Path(workspace.master_path).write_text(f"ISIN,Scheme Code\n{OLD},1\n")
    assert run("redownload", "--keep-if-empty") == 1
    assert workspace.store.series().count() == 2
    assert run("redownload") == 0
    assert workspace.store.series().isEmpty()


def test_rerun_overwrites_covered_month_ends(spark, workspace, run, tmp_path):
    import_dir = tmp_path / "files"
    import_dir.mkdir()
    (import_dir / "1.csv").write_text("Date,NAV\n2026-05-30,12\n")
    assert run("month-ends") == run("import", str(import_dir)) == run("month-ends") == 0
    assert values(
        spark.read.parquet(workspace.month_ends_path), "month_end", "nav"
    ) == [
        (day("2026-05-31"), 12.0),
        (day("2026-06-30"), 5.0),
    ]


def test_gap_repair_from_landed_feeds_is_idempotent(workspace, tables, run, capsys):
    append_input_file(tables, "price_history", [(3, "1", "2026-06-02", 12.0)])
    assert (
        run("complete-master")
        == run("repair-gaps")
        == run("compact")
        == run("repair-gaps")
        == 0
    )
    counts = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert (counts[1], counts[3]) == ({"prices_written": 1}, {"prices_written": 0})
    repaired_df = workspace.store.series().where("scheme_code = '1'")
    assert values(repaired_df, "nav") == [(10.0,), (11.0,), (12.0,)]


def test_daily_cycle_fills_missing_codes_and_records_all_failures(
    workspace, tables, run
):
    append_input_file(
        tables, "feed_lines", [(3, "2026-06-02", f"2;{NEW};-;New Fund;26;02-Jun-2026")]
    )
    append_input_file(
        tables, "api_responses", [(2, "2", "2020-01-01", "2020-12-31", None, 503, "")]
    )
    assert run("watch", "daily-cycle", "--once", "--files-per-batch", "1") == 0
    assert values(workspace.store.changes(), "scheme_code", "nav") == [
        ("1", 11.0),
        ("2", 20.0),
        ("2", 25.0),
        ("2", 26.0),
    ]
    assert values(
        workspace.finding(FAILURES_BY_FEED), "feed_date", "scheme_code", "from_date"
    ) == [(day("2026-06-01"), "2", day("2020-01-01"))]

    records = [{"date": "2020-03-02", "nav": 7}, {"date": "2026-06-01", "nav": 99}]
    body = json.dumps({"data": {"nav_groups": [{"historical_records": records}]}})
    append_input_file(
        tables, "api_responses", [(3, "2", "2020-01-01", "2020-12-31", None, 200, body)]
    )
    assert run("retry") == 0
    backfilled_df = workspace.store.series().where("scheme_code = '2'")
    assert values(backfilled_df, "nav") == [(7.0,), (20.0,), (26.0,), (99.0,)]
    assert workspace.open_ranges.read().isEmpty()


def test_download_resumes_in_next_run_after_reaching_quota(
    workspace, run, monkeypatch, capsys
):
    records = [{"date": "2026-06-01", "nav": 8}]
    body = json.dumps({"data": {"nav_groups": [{"historical_records": records}]}})
    monkeypatch.setattr(cli, "http_get", lambda url, timeout: (200, body))
    options = [
        "--history-url",
        "https://prices.example",
        "--requests-per-second",
        "1000",
    ]
    exit_codes = [
        run("download", "--store-prices", "--max-requests", "2", *options)
        for _ in range(2)
    ]
    counts = json.loads(capsys.readouterr().out)
    assert (exit_codes, counts["requests_skipped"], counts["requests_sent"]) == (
        [1, 0],
        2,
        1,
    )
    assert values(workspace.store.changes(), "scheme_code", "nav") == [("2", 8.0)]


def test_suggest_codes_does_not_modify_master_list(workspace, run):
    master_csv = f"ISIN,Scheme Name\n{UNREGISTERED},fund OLD\n"
    Path(workspace.master_path).write_text(master_csv)
    assert run("suggest-codes") == 0
    assert values(workspace.finding("code_suggestions"), "isin", "suggested_code") == [
        (UNREGISTERED, "1"),
        (RETIRED, None),
    ]
    assert Path(workspace.master_path).read_text() == master_csv


def test_commands_publish_derived_tables(tables, run, capsys):
    for name in ("factsheet_uploads", "holding_uploads"):
        append_input_file(tables, name, [])
    assert run("adjusted-report") == run("merged-history") == run("profiles") == 0
    assert [json.loads(line) for line in capsys.readouterr().out.splitlines()] == [
        {"report_rows": 2, "splits_undone": 0},
        {"families": 2},
        {"profiles": 3},
    ]


def test_watch_and_query_commands(spark, workspace, run, tmp_path):
    feed_dir = tmp_path / "inbox"
    feed_dir.mkdir()
    for day_num in (1, 2):
        text = f"Title\r\n1;{OLD};-;Old Fund;1{day_num};{day_num}-Jun-2026\r\n"
        (feed_dir / f"prices-2026-06-0{day_num}.txt").write_text(text)
        assert (
            run("watch", "feed-ingest", "--once", "--feed-folder", str(feed_dir)) == 0
        )
    assert values(workspace.store.changes(), "run_date", "nav") == [
        (day("2026-06-01"), 11.0),
        (day("2026-06-02"), 12.0),
    ]
    assert run("query", "feed_quotes", "--output", str(tmp_path / "quotes")) == 0
    assert spark.read.parquet(str(tmp_path / "quotes")).count() == 2
