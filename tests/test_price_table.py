"""Test the I/O, change logging and file cleanup of price table loads."""

import datetime as dt
import json
import random
import re
from contextlib import closing
from itertools import islice
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fundspark import cli
from fundspark.errors import JobAbortedError
from fundspark.plans import sync
from fundspark.queries.inputs import RUN_TIME
from fundspark.schemas import PRICES
from fundspark.sources import dated_table, files, live_folders
from fundspark.sources.batches import BatchTable
from fundspark.sources.buckets import BucketSpec
from fundspark.sources.change_log import ChangeLog
from fundspark.sources.live_folders import ManifestStore
from fundspark.workspace import Workspace
from tests.support import (
    CODEGEN_CONF,
    configured,
    day,
    append_input_file,
    failing,
    make_df,
    get_physical_plan,
    values,
)

A = "ZZ0000000001"
B = "ZZ0000000002"
C = "ZZ0000000003"
D1, D2, D3, D4 = (day(f"2026-01-0{number}") for number in range(1, 5))


def grid(spark, num_funds, days, nav="1"):
    """Generate a price for each of `num_funds` funds on each epoch day in the range `days`."""
    return spark.range(num_funds * len(days), numPartitions=1).selectExpr(
        f"concat('F', id % {num_funds}) AS isin",
        f"date_from_unix_date(int({days.start} + id div {num_funds})) AS nav_date",
        f"double({nav}) AS nav",
        *(f"CAST(NULL AS timestamp_ntz) AS {name}" for name in PRICES.insert_only),
    )


def get_prices_path(workspace):
    return Path(workspace.root, "tables", PRICES.name)


def count_rows_on_disk(workspace):
    return sum(
        pq.read_metadata(path).num_rows
        for path in get_prices_path(workspace).rglob("*.parquet")
    )


def count_rows_scanned(df):
    """Return the number of rows the Parquet reader decodes to compute `df`."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture
def written_plans():
    """Capture the physical plan of every bucketed write."""
    plans, original_write = [], BucketSpec.write

    def spy(bucket_spec, df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(bucket_spec, df, path)

    with mock.patch.object(BucketSpec, "write", spy):
        yield plans


@pytest.fixture
def seeded(spark, tmp_path):
    """Return a workspace whose seed prices contain a duplicate key, and four reports to load."""
    folder = tmp_path / "tables"
    append_input_file(
        folder, "funds", [(isin, "Fund", "Debt", None, "House") for isin in (A, B, C)]
    )
    seed_rows = [
        (7, A, D1, 5.0),
        (3, A, D1, 4.0),
        (4, B, D1, float("nan")),
        (5, C, D1, 0.0),
    ]
    append_input_file(folder, "fund_navs", seed_rows)
    report_rows = [
        *[(D1, A, D1, "5"), (D1, B, D1, "1"), (D1, B, D1, "2"), (D1, C, D1, "-0")],
        *[(D2, A, D1, "6"), (D2, A, D2, "7")],
        (D3, A, D2, "7.0"),
        (D4, A, D1, "5"),
    ]
    columns = ("run_date", "isin", "nav_date", "nav")
    rows = [
        dict(zip(columns, map(str, row)), row_id=i)
        for i, row in enumerate(report_rows, 1)
    ]
    workspace = Workspace(spark, str(tmp_path / "it's here"), str(folder))
    return workspace, make_df(spark, "saved_reports", rows)


def test_daily_load_reads_and_writes_about_one_day_of_data(
    spark, workspace, written_plans
):
    table = workspace.table(PRICES)
    table.replace(grid(spark, 2000, range(100)))

    table.upsert(grid(spark, 2000, range(100, 101)))
    assert (
        count_rows_on_disk(workspace) == 202_000 and "FileScan" not in written_plans[-1]
    )
    table.upsert(grid(spark, 2000, range(40, 41)))
    assert count_rows_on_disk(workspace) == 202_000
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        table.upsert(grid(spark, 1, range(40, 41), nav="2"))
    assert count_rows_on_disk(workspace) == 204_000

    for plan in written_plans[-2:]:
        assert "EqualTo(nav_date,1970-02-10)" in plan.partition("PushedFilters")[2]
    # Each day has 2,000 rows, and the Parquet pages at its boundaries are read in full.
    assert count_rows_scanned(table.read(days=[61])) <= 3 * 2000
    assert count_rows_scanned(table.read(days=[5, 33, 61, 90])) <= 4 * 3 * 2000
    assert values(table.read().groupBy("nav").count()) == [(2.0, 1), (1.0, 201_999)]
    assert "Exchange" not in get_physical_plan(table.read())


def test_reading_many_noncontiguous_days_stays_within_jit_method_limit(
    spark, workspace, capsys
):
    table = workspace.table(PRICES)
    days = [epoch_day for epoch_day in range(900) if epoch_day % 6 < 2]
    table.replace(grid(spark, 2, range(900)))
    with configured(spark, CODEGEN_CONF):
        result_df = table.read(days)
        result_df.explain("codegen")
        assert values(result_df, F.unix_date("nav_date")) == sorted(
            (epoch_day,) for epoch_day in days * 2
        )
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


def test_stored_prices_are_never_shuffled(spark, workspace, written_plans, as_if_large):
    table = workspace.table(PRICES)
    table.replace(grid(spark, 5, range(10)))
    table.upsert(grid(spark, 2, range(2, 12), nav="2"))

    _, changes_plan, copy_plan, merge_plan = written_plans
    assert [
        plan.count("Exchange") for plan in (changes_plan, copy_plan, merge_plan)
    ] == [1, 0, 0]
    assert all(
        "Bucketed: true" in plan for plan in (changes_plan, copy_plan, merge_plan)
    )
    assert values(table.read().groupBy("nav").count()) == [(2.0, 20), (1.0, 34)]
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(("said_rows", "passes"), [(0, 2), (100, 1)])
def test_upsert_that_doubles_the_table_gives_same_result_in_one_pass(
    spark, workspace, written_plans, said_rows, passes
):
    table = workspace.table(PRICES)
    updates_df = grid(spark, 2, range(2, 52), nav="id % 2")
    table.replace(grid(spark, 3, range(4)))
    table.upsert(updates_df, extent=dated_table.RowStats(range(2, 52), said_rows))
    assert [plan.count("Exchange") for plan in written_plans[1:]] == [1, 0][:passes]
    assert values(
        table.read_with_actions(updates_df).groupBy("action", "nav").count()
    ) == [
        ("inserted", 0.0, 48),
        ("inserted", 1.0, 48),
        ("untouched", 1.0, 8),
        ("updated", 0.0, 2),
        ("updated", 1.0, 2),
    ]


def test_historical_load_reads_store_once_and_writes_only_changes(
    spark, seeded, written_plans
):
    workspace, _ = seeded
    workspace.store.replace(
        make_df(spark, "price_history", [(1, "1", d, 5.0) for d in (D1, D2, D3)])
    )
    master_df = make_df(spark, "master_list", [(1, A, "1")])
    for _ in range(2):
        result = sync.sync_history(workspace, master_df, RUN_TIME)
        assert (result.counts["prices_upserted"], count_rows_on_disk(workspace)) == (
            3,
            3 + 2,
        )
    assert not any("arrival_id" in plan for plan in written_plans)


def test_random_upserts_and_deletes_match_dict_model(spark, workspace, monkeypatch):
    monkeypatch.setattr(dated_table, "_FOLDERS_PER_SIZE", 3)
    monkeypatch.setattr(dated_table, "_MAX_PUSHED_RANGES", 2)
    rng, table, expected = random.Random(1), workspace.table(PRICES), {}
    dates = [
        dt.date(1969, 12, 25) + dt.timedelta(offset)
        for offset in (0, 3, 6, 7, 8, 20, 9000)
    ]
    keys = [(isin, date) for isin in "ABC" for date in dates]
    for i in range(12):
        timestamp = dt.datetime(2026, 1, 1, i)
        rows = [
            (*key, rng.choice([1.0, 2.0]), timestamp, timestamp)
            for key in rng.sample(keys, 5)
        ]
        deleted_keys = rng.sample(keys, 2) if i % 4 == 3 else []
        deletes_df = (
            make_df(spark, "isin string, nav_date date", deleted_keys)
            if deleted_keys
            else None
        )
        table.upsert(make_df(spark, PRICES.schema, rows), deletes_df)
        workspace.tidy()
        expected = {
            key: row for key, row in expected.items() if key not in deleted_keys
        }
        expected |= {
            row[:2]: (*row[:3], *expected.get(row[:2], row)[3:]) for row in rows
        }
        assert values(table.read()) == sorted(expected.values())


@pytest.mark.parametrize("batches_per_bucket", [32, 1])
def test_bad_row_leaves_earlier_batches_committed(
    spark, workspace, monkeypatch, batches_per_bucket
):
    monkeypatch.setattr(
        dated_table, "_BATCHES_PER_WRITE_AND_BUCKET", batches_per_bucket
    )
    table, committed = workspace.table(PRICES), []
    batches_df = grid(spark, 3, range(1, 81)).withColumn(
        "batch_no", F.unix_date("nav_date")
    )
    invalid_df = batches_df.withColumn(
        "nav", F.expr("if(batch_no = 8 AND isin = 'F1', nav / 0, nav)")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        committed.extend(table.upsert_batches(invalid_df, 80))
    assert committed == [1, 2, 3, 4, 5, 6, 7]
    assert values(table.read()) == values(grid(spark, 3, range(1, 8)))


def test_commit_runs_no_spark_job_and_failure_preserves_earlier_commits(
    spark, workspace
):
    table = workspace.table(PRICES)
    tracker = spark.sparkContext.statusTracker()
    batches_df = grid(spark, 3, range(1, 81)).withColumn(
        "batch_no", F.unix_date("nav_date")
    )
    with closing(table.upsert_batches(batches_df, 80)) as commits:
        next(commits)
        last_job_id = max(tracker.getJobIdsForGroup())
        assert list(islice(commits, 40)) == list(range(2, 42))
        assert max(tracker.getJobIdsForGroup()) == last_job_id
        with failing(files, "write_whole"):
            next(commits)
    assert values(table.read()) == values(grid(spark, 3, range(1, 42)))
    assert list(table.upsert_batches(batches_df, 80)) == list(range(1, 81))
    assert values(table.read()) == values(batches_df.drop("batch_no"))
    assert "Exchange" not in get_physical_plan(table.read())


def test_local_commit_bypasses_hadoop_filesystem(spark, workspace):
    table = workspace.table(PRICES)
    batches_df = grid(spark, 3, range(1, 21)).withColumn(
        "batch_no", F.unix_date("nav_date")
    )
    with closing(table.upsert_batches(batches_df, 20)) as commits:
        next(commits)
        with mock.patch.object(files, "locate", wraps=files.locate) as locate_spy:
            assert list(islice(commits, 10)) == list(range(2, 12))
    assert locate_spy.call_count == 0
    assert values(table.read()) == values(grid(spark, 3, range(1, 12)))


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_locally_written_file_is_readable_through_hadoop(spark, tmp_path, scheme):
    path = f"{scheme}{tmp_path}/100% new/record"
    for text in ("first", "second"):
        files.write_whole(spark, path, text)
        assert files.read_text(spark, path) == text
    assert [entry.name for entry in (tmp_path / "100% new").iterdir()] == ["record"]


def test_duplicate_seed_key_resolves_to_latest_row_before_and_after_setup(seeded):
    table = seeded[0].table(PRICES)
    for _ in range(2):
        assert values(table.read().where(F.col("isin") == A), "nav") == [(5.0,)]
        table.set_up()


@pytest.mark.parametrize(
    ("owner", "step", "after_calls"),
    [(ChangeLog, "draft", 1), (ManifestStore, "commit", 2), (files, "rename", 1)],
)
def test_changes_are_logged_exactly_once_after_interrupted_commit(
    seeded, owner, step, after_calls
):
    workspace, reports_df = seeded
    with failing(owner, step, after_calls, once_done=True):
        sync.sync_latest_prices(workspace, reports_df, RUN_TIME, one_by_one=True)
    for _ in range(2):
        rerun = sync.sync_latest_prices(
            workspace, reports_df, RUN_TIME, one_by_one=True
        )
    assert (rerun.counts["loads"], rerun.counts["loads_skipped"]) == (0, 4)

    change_log_df = workspace.spark.read.parquet(workspace.price_changes.path)
    assert values(
        change_log_df, "run_date", "row_id", "change", F.expr("string(old_nav)"), "nav"
    ) == [
        (D1, 3, "corrected", "NaN", 2.0),
        (D2, 5, "corrected", "5.0", 6.0),
        (D2, 6, "inserted", None, 7.0),
        (D4, 8, "corrected", "6.0", 5.0),
    ]


def test_same_day_report_correction_is_logged_as_later_load(seeded):
    workspace, reports_df = seeded
    for nav in ("8", "8", "9"):
        report_df = reports_df.where("row_id = 6").withColumn("nav", F.lit(nav))
        sync.sync_daily(workspace, report_df, RUN_TIME)
    changes_df = (
        workspace.price_changes.read()
        .orderBy("load")
        .select("run_date", "old_nav", "nav")
    )
    assert changes_df.collect() == [(D2, None, 8.0), (D2, 8.0, 9.0)]


def test_200_daily_loads_keep_folder_count_and_storage_overhead_bounded(
    spark, workspace
):
    """Each load also resends an old price; every tenth load corrects a previous-day price."""
    table = workspace.table(PRICES)
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        table.replace(grid(spark, 20, range(1)))
    for load_day in range(1, 201):
        resent_day = load_day - 1 if load_day % 10 == 0 else 0
        resent_df = grid(
            spark, 1, range(resent_day, resent_day + 1), nav="2" if resent_day else "1"
        )
        updates_df = grid(spark, 20, range(load_day, load_day + 1)).union(resent_df)
        table.upsert(updates_df, extent=dated_table.RowStats([load_day, resent_day]))
        workspace.tidy()

    assert len(list(get_prices_path(workspace).glob("0*"))) <= 32
    assert count_rows_on_disk(workspace) <= 1.2 * 4020
    with mock.patch.object(files, "locate", wraps=files.locate) as locate_spy:
        reloaded_df = workspace.table(PRICES).read()
    assert locate_spy.call_count == 3
    assert get_physical_plan(reloaded_df).count("FileScan") == 1
    assert values(reloaded_df.groupBy("nav").count()) == [(2.0, 20), (1.0, 4000)]


def test_superseded_folders_from_other_runs_are_listed_but_not_deleted(
    spark, workspace, monkeypatch, capsys
):
    def publish():
        return Path(
            workspace.publish("trial", spark.range(1)).inputFiles()[0]
        ).parent.name

    other_run_folders = [publish(), publish()]
    monkeypatch.setattr(live_folders, "_written_here", {})
    current_run_folders = [publish(), publish(), publish()]
    workspace.tidy()
    table_path = Path(workspace.root, "tables", "trial")
    assert sorted(path.name for path in table_path.glob("0*")) == [
        *other_run_folders,
        *current_run_folders[1:],
    ]

    assert cli.main(["superseded", "--root", workspace.root]) == 0
    assert json.loads(capsys.readouterr().out)["folders"] == 2
    superseded_paths = Path(workspace.root, "superseded.txt").read_text().splitlines()
    assert superseded_paths == [str(table_path / name) for name in other_run_folders]
    assert all(Path(path).is_dir() for path in superseded_paths)


def test_compaction_changes_bucket_count_and_preserves_prices(spark, workspace):
    workspace.table(PRICES).replace(grid(spark, 9, range(9)))
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert cli.main(["compact", "--price-table", "--root", workspace.root]) == 0
    workspace.table(PRICES).upsert(grid(spark, 9, range(9)))
    assert len(workspace.table(PRICES).read().inputFiles()) == 3
    assert values(workspace.table(PRICES).read()) == values(grid(spark, 9, range(9)))


def test_interrupted_manifest_update_falls_back_to_previous_version(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for num_rows in (1, 2, 3):
        table.replace(spark.range(num_rows))
    (tmp_path / "_LIVE-1").unlink()
    assert table.base().count() == 2


def test_legacy_layout_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "00000001-base").mkdir()
    with pytest.raises(JobAbortedError, match="older layout"):
        BatchTable(spark, str(tmp_path), "id bigint").base()
