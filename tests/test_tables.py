"""Tests for the price store and for file-backed and database-backed keyed tables."""

import datetime as dt
from contextlib import closing
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.plans import store
from fundspark.schemas import PRICES
from fundspark.sources import batches, files
from fundspark.workspace import Workspace
from tests.support import day, failing, make_df, get_physical_plan, values

OLD = dt.datetime(2026, 3, 8, 2, 30)
NEW = dt.datetime(2026, 6, 1, 20)
DATE = day("2026-06-01")
HASH_PARTITIONED_PRICES = replace(PRICES, dated_by=None)
DELIVERY_SCHEMA = "scheme_code string, nav_date date, nav double, source string"


@pytest.fixture
def prices(spark):
    def build_prices(timestamp, **navs):
        rows = [(isin, DATE, nav, timestamp, timestamp) for isin, nav in navs.items()]
        return make_df(spark, PRICES.schema, rows)

    return build_prices


def test_upsert_merges_batches_from_interrupted_load(spark, workspace, prices):
    table = workspace.table(PRICES)
    earlier_date = day("2020-01-02")
    table.replace(prices(OLD, A=1.0, B=2.0))
    source_rows = [("A", earlier_date, 7.0, OLD, OLD), ("B", DATE, 8.0, NEW, NEW)]
    next(
        table.upsert_batches(
            make_df(spark, PRICES.schema, source_rows).selectExpr("*", "1 batch_no"), 2
        )
    )
    table.upsert(prices(NEW, B=9.0))
    actions_df = table.read_with_actions(prices(NEW, B=9.0))
    assert values(actions_df, "isin", "nav_date", "nav", "created_at", "action") == [
        ("A", earlier_date, 7.0, OLD, "untouched"),
        ("A", DATE, 1.0, OLD, "untouched"),
        ("B", DATE, 9.0, OLD, "updated"),
    ]


def test_daily_upsert_writes_only_that_day_and_read_avoids_shuffle(
    spark, workspace, prices
):
    table = workspace.table(PRICES)
    dates = [DATE + dt.timedelta(offset) for offset in range(-700, 40)]
    table.upsert(
        make_df(spark, PRICES.schema, [("A", date, 1.0, OLD, OLD) for date in dates])
    )
    with failing(files, "write_whole"):
        table.upsert(prices(NEW, STOPPED=9.0))
    table.upsert(prices(NEW, A=2.0, B=3.0))

    latest_dir = max(table.read().inputFiles()).rpartition("/")[0]
    assert spark.read.parquet(latest_dir).count() == 2
    assert "Exchange" not in get_physical_plan(table.read())
    actions_df = table.read_with_actions(prices(NEW, A=2.0, B=3.0))
    assert values(actions_df.groupBy("action", "nav").count()) == [
        ("inserted", 3.0, 1),
        ("untouched", 1.0, len(dates) - 1),
        ("updated", 2.0, 1),
    ]


def test_patches_write_only_changed_rows_until_compaction(
    spark, workspace, prices, monkeypatch
):
    monkeypatch.setattr(batches, "_MAX_ADDED_BATCHES", 2)
    table = workspace.table(replace(HASH_PARTITIONED_PRICES, hash_partitions=2))
    table.replace(prices(OLD, **{f"F{i}": 0.0 for i in range(50)}))
    for nav in (1.0, 2.0):
        table.patch(prices(NEW, F7=nav))
    patch_paths = map(str, Path(workspace.root, "tables", PRICES.name).glob("*-added"))
    assert values(spark.read.parquet(*patch_paths), "nav") == [(1.0,), (2.0,)]
    table.patch(prices(NEW, F8=3.0))
    assert "Exchange" not in get_physical_plan(table.read())
    assert values(table.read().groupBy("nav").count()) == [
        (2.0, 1),
        (3.0, 1),
        (0.0, 48),
    ]


def test_upsert_is_idempotent_per_label(workspace, prices):
    table = workspace.table(HASH_PARTITIONED_PRICES)
    for nav, label in [(1.0, "a"), (2.0, "b"), (3.0, "c"), (9.0, "a")]:
        table.upsert(prices(NEW, A=nav), label=label)
    assert values(table.read(), "nav") == [(3.0,)]


def test_store_compaction_rewrites_only_affected_years(spark, workspace, monkeypatch):
    monkeypatch.setattr(batches, "_MAX_ADDED_BATCHES", 2)
    earlier_date = day("2020-01-01")
    initial_rows = [(9, "1", date, 1.0) for date in (earlier_date, DATE)]
    workspace.store.replace(make_df(spark, "price_history", initial_rows))
    for nav in (2.0, 3.0):
        workspace.store.add(
            make_df(spark, DELIVERY_SCHEMA, [("1", DATE, nav, "fetch")])
        )
    workspace.store.add(make_df(spark, DELIVERY_SCHEMA, [("2", DATE, 4.0, "feed")]))

    (compacted_path,) = Path(workspace.root, "prices").glob("*-folded")
    assert values(spark.read.parquet(str(compacted_path)), "nav_date", "nav") == [
        (DATE, 3.0)
    ]
    assert workspace.store.deliveries().count() == 3
    assert values(workspace.store.prices_with_source(), "nav", "source") == [
        (4.0, "feed"),
        (3.0, "fetch"),
        (1.0, "stored"),
    ]
    spans_df = Workspace(spark, workspace.root).store.spans()
    assert values(spans_df) == [("1", earlier_date, DATE), ("2", DATE, DATE)]
    assert all("/spans/" in path for path in spans_df.inputFiles())


def test_store_returns_latest_prices_before_and_after_compaction(spark, workspace):
    def add_prices(*navs):
        rows = [(code, DATE, nav, "fetch") for code, nav in zip("12", navs)]
        workspace.store.add(make_df(spark, DELIVERY_SCHEMA, rows))

    add_prices(1.0, 1.0)
    add_prices(2.0, 2.0)
    assert values(store.compact(workspace).rows, "nav", "versions") == [
        (2.0, 2),
        (2.0, 2),
    ]
    add_prices(3.0)
    assert values(workspace.store.series(), "scheme_code", "nav") == [
        ("1", 3.0),
        ("2", 2.0),
    ]
    assert workspace.store.deliveries().count() == 3

    spans_df = Workspace(spark, workspace.root).store.spans()
    assert values(spans_df) == [("1", DATE, DATE), ("2", DATE, DATE)]
    assert all("/spans/" in path for path in spans_df.inputFiles())
