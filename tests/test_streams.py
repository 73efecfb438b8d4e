"""Tests for streaming jobs with multiple micro-batches and mid-batch failure recovery."""

import datetime as dt
import itertools
import os
import random
import time
from bisect import bisect
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from fundspark.functions.horizons import HORIZONS
from fundspark.operators import lateness
from fundspark.operators import returns as figures
from fundspark.operators.ordering import latest_per_key
from fundspark.operators.series import SERIES_KEY
from fundspark.queries import sql
from fundspark.queries.inputs import InputTables
from fundspark.sources import batches, files
from fundspark.sources.arriving_feeds import FEEDS_PER_BATCH, ArrivingFeeds
from fundspark.sources.database import ParquetTable
from fundspark.sources.price_store import PriceStore
from fundspark.sources.tables import stream_table
from fundspark.streaming import feeds, monitors, returns
from fundspark.streaming.admission import start_in_feed_order
from tests.support import (
    assert_same_table,
    day,
    append_input_file,
    failing,
    make_df,
    get_physical_plan,
    run_sql,
    values,
)


@pytest.fixture
def inputs(spark, awkward_folder):
    return InputTables(spark, awkward_folder)


@pytest.fixture
def arriving(spark, awkward_folder, tmp_path):
    """Return a factory that streams an edge-case table, one micro-batch per `batch_key` value."""

    def build_stream(table_name, batch_key):
        rows = sorted(
            pq.read_table(Path(awkward_folder, f"{table_name}.parquet")).to_pylist(),
            key=batch_key,
        )
        for _, batch in itertools.groupby(rows, batch_key):
            append_input_file(tmp_path, table_name, batch)
        for mtime, path in enumerate(
            sorted(tmp_path.glob(f"{table_name}.parquet/*")), 1
        ):
            os.utime(path, (mtime, mtime))
        return stream_table(spark, str(tmp_path), table_name, files_per_batch=1)

    return build_stream


@pytest.fixture
def expected(awkward_folder):
    return lambda name: run_sql(awkward_folder, sql.load_statement(name))


def stop_and_resume(start_query, target, write_method):
    """Fail the query after a write in its second batch, before Spark commits, then restart it."""
    with failing(target, write_method, after_calls=1, once_done=True):
        start_query().awaitTermination()
    resumed_query = start_query()
    resumed_query.awaitTermination()
    assert (
        resumed_query.recentProgress[0].batchId
        == 1
        < resumed_query.lastProgress.batchId
    )


def test_feed_ingest(spark, awkward_folder, inputs, expected):
    workspace = inputs.workspace
    codes = inputs.streamed_codes
    feed_source = ArrivingFeeds.in_table(spark, awkward_folder, per_batch=2)
    stop_and_resume(
        lambda: feeds.start_ingest(workspace, feed_source, codes), PriceStore, "add"
    )

    decisions_df = feeds.ingest_decisions(workspace).added()
    assert_same_table(decisions_df, expected("stream_feed_ingest"))
    price_cols = [*SERIES_KEY, "nav"]
    assert values(workspace.store.changes(), *price_cols) == values(
        decisions_df.where("action = 'append'"), *price_cols
    )
    backfill_df = feeds.backfill_requests(workspace).added()
    assert values(backfill_df) == values(
        decisions_df.where("action = 'backfill'"), *backfill_df.columns
    )


@pytest.mark.parametrize("as_text", [False, True])
def test_out_of_order_backlog_is_applied_in_order_in_bounded_batches(
    spark, workspace, tmp_path, as_text
):
    """Each quote is appended only if the previous one was, so any other order would drop quotes."""
    dates = [day("2026-01-01") + dt.timedelta(4 * i) for i in range(101)]
    workspace.store.replace(make_df(spark, "price_history", [(1, "1", dates[0], 1.0)]))
    (feed_dir := tmp_path / "inbox").mkdir()
    for date in random.Random(3).sample(dates[1:], 100):
        line = f"1;ISIN;-;Fund;{date.day};{date:%d-%b-%Y}"
        append_input_file(tmp_path, "feed_lines", [(date.toordinal(), date, line)])
        (feed_dir / f"prices-{date}.txt").write_text(line)
    feed_source = ArrivingFeeds.in_table(spark, str(tmp_path))
    if as_text:
        feed_source = ArrivingFeeds.in_text_files(spark, str(feed_dir))
    codes_df = make_df(spark, "scheme_code string", [("1",)])
    query = feeds.start_ingest(workspace, feed_source, lambda: codes_df)
    query.awaitTermination()

    decisions = feeds.ingest_decisions(workspace)
    assert values(decisions.added(), "feed_date", "previous_date", "action") == [
        (date, previous_date, "append")
        for previous_date, date in itertools.pairwise(dates)
    ]
    dates_by_batch = [
        values(decisions.read([name]), "feed_date") for name in decisions.added_names()
    ]
    assert dates_by_batch == [
        list(zip(chunk)) for chunk in itertools.batched(dates[1:], FEEDS_PER_BATCH)
    ]
    assert query.lastProgress.batchId + 1 == len(dates_by_batch) == 7


def test_running_stream_deduplicates_dates_and_stops_all_queries(
    spark, workspace, tmp_path
):
    applied_dates = []

    def wait_for(condition):
        deadline = time.monotonic() + 60
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.05)

    (tmp_path / "a-2026-06-02.txt").write_text("line")
    feed_source = ArrivingFeeds.in_text_files(spark, str(tmp_path))
    query = start_in_feed_order(
        workspace,
        "trial",
        feed_source,
        lambda _, dates: applied_dates.append(dates),
        "100 milliseconds",
    )
    try:
        wait_for(lambda: len(applied_dates) == 1)
        for name in ("again-2026-06-02.txt", "late-2026-06-01.txt"):
            (tmp_path / name).write_text("line")
        wait_for(lambda: len(applied_dates) == 2)
    finally:
        query.stop()
    wait_for(lambda: not spark.streams.active)
    assert applied_dates == [[day("2026-06-02")], [day("2026-06-01")]]


def test_daily_cycle(spark, awkward_folder, inputs, expected):
    workspace = inputs.workspace
    codes = inputs.streamed_codes
    service = inputs.service()
    feed_source = ArrivingFeeds.in_table(spark, awkward_folder, per_batch=1)
    stop_and_resume(
        lambda: feeds.start_daily_cycle(workspace, feed_source, codes, service),
        PriceStore,
        "add",
    )

    latest_df = latest_per_key(workspace.store.changes(), SERIES_KEY, ["arrival_id"])
    assert_same_table(
        latest_df.selectExpr(*SERIES_KEY, "nav", "source", "run_date AS feed_date"),
        expected("stream_daily_cycle"),
    )


def test_returns_refresh_handles_out_of_order_arrivals(
    inputs, arriving, expected, monkeypatch
):
    monkeypatch.setattr(batches, "_MAX_ADDED_BATCHES", 2)
    workspace = inputs.workspace
    price_stream = arriving(
        "price_history", lambda row: -bisect([-(10**17), 2 * 10**17], row["arrival_id"])
    )

    def start_query():
        return returns.start_returns_refresh(
            workspace, price_stream, inputs["master_list"], inputs["funds"]
        )

    stop_and_resume(start_query, ParquetTable, "patch")
    assert_same_table(
        workspace.table(returns.LIVE_RETURNS).read(), expected("stream_returns_refresh")
    )


def test_returns_refresh_leaves_unaffected_funds_unchanged(inputs, arriving, expected):
    workspace = inputs.workspace
    price_stream = arriving("price_history", lambda row: row["scheme_code"] > "112")
    returns.start_returns_refresh(
        workspace, price_stream, inputs["master_list"], inputs["funds"]
    ).awaitTermination()
    table = workspace.table(returns.LIVE_RETURNS)
    assert_same_table(table.read(), expected("stream_returns_refresh"))
    assert ("untouched",) in values(table.read_with_actions(), "action")


def test_incremental_refresh_of_many_schemes_reads_only_required_months(
    spark, workspace, tmp_path
):
    codes = [str(code) for code in range(210)]
    today = day("2026-06-01")
    history_dates = [today - dt.timedelta(days_ago) for days_ago in range(4400, 0, -20)]
    master_df = make_df(
        spark, "master_list", [(n, code, code) for n, code in enumerate(codes)]
    )
    for batch_dates in (history_dates, [today]):
        rows = [
            (0, code, date, date.toordinal() / 1e5)
            for code in codes
            for date in batch_dates
        ]
        append_input_file(tmp_path, "price_history", rows)
        price_stream = stream_table(spark, str(tmp_path), "price_history")
        with mock.patch.object(
            figures, "current_returns", wraps=figures.current_returns
        ) as spy:
            returns.start_returns_refresh(
                workspace, price_stream, master_df, master_df
            ).awaitTermination()

    scanned_df = spy.call_args.args[0]
    # Of the 146 months stored, expect at most one per horizon plus one for the latest price.
    assert (
        scanned_df.selectExpr("trunc(nav_date, 'month')").distinct().count()
        <= len(HORIZONS) + 1
    )
    assert "GreaterThanOrEqual(partition," in get_physical_plan(scanned_df)
    expected_df = figures.current_returns(
        InputTables(spark, str(tmp_path))["price_history"], master_df
    )
    assert values(workspace.table(returns.LIVE_RETURNS).read().drop("isin")) == values(
        expected_df
    )


def test_batch_writes_only_affected_funds_and_stores_outlines_in_state(
    spark, workspace, tmp_path
):
    """Fund "both" maps to schemes 1 and 2; the later entry takes precedence once it has prices."""
    master_rows = [(code, f"fund {code}", str(code)) for code in range(40)]
    master_df = make_df(
        spark, "master_list", [*master_rows, (50, "both", "1"), (51, "both", "2")]
    )
    table = workspace.table(returns.LIVE_RETURNS)

    def run_batch(rows):
        append_input_file(
            tmp_path,
            "price_history",
            [(0, str(code), date, 1.0) for code, date in rows],
        )
        price_stream = stream_table(spark, str(tmp_path), "price_history")
        returns.start_returns_refresh(
            workspace, price_stream, master_df, master_df
        ).awaitTermination()
        latest_dir = max(table.read().inputFiles()).rpartition("/")[0]
        return values(spark.read.parquet(latest_dir), "isin", "scheme_code")

    assert ("both", "1") in run_batch(
        [(code, "2026-05-20") for code in range(40) if code != 2]
    )
    assert run_batch([(2, "2026-05-21")]) == [("both", "2"), ("fund 2", "2")]
    dates = ["1969-12-31", "2026-05-04", "2026-05-25", "2026-05-26"]
    assert run_batch([(1, date) for date in dates]) == [("fund 1", "1")]
    assert table.read().count() == 41

    checkpoint_path = f"{workspace.stream_path(returns.LIVE_RETURNS.name)}/checkpoint"
    state_df = (
        spark.read.format("statestore")
        .load(checkpoint_path)
        .where("key.scheme_code = '1'")
    )
    outline_dates = [
        str(day("1970-01-01") + dt.timedelta(n))
        for n in state_df.first().value[0].outline
    ]
    assert outline_dates == ["1969-12-31", "2026-05-04", "2026-05-26"]


def test_replayed_batch_stores_prices_once_and_preserves_outline_state(
    spark, workspace, tmp_path
):
    master_df = make_df(spark, "master_list", [(1, "fund", "1")])

    def start_query():
        price_stream = stream_table(spark, str(tmp_path), "price_history")
        return returns.start_returns_refresh(
            workspace, price_stream, master_df, master_df
        )

    append_input_file(
        tmp_path,
        "price_history",
        [(1, "1", "2025-05-20", 2.0), (2, "1", "2020-01-02", 1.0)],
    )
    with failing(ParquetTable, "patch"):
        start_query().awaitTermination()
    append_input_file(tmp_path, "price_history", [(3, "1", "2026-05-20", 3.0)])
    start_query().awaitTermination()

    stored_df = returns.open_price_state(workspace).added().where("outline IS NULL")
    assert values(stored_df, "arrival_id") == [(1,), (2,), (3,)]
    returns_df = workspace.table(returns.LIVE_RETURNS).read()
    assert values(returns_df, "nav", "abs_1y", "abs_inception") == [(3.0, 0.5, 2.0)]


def test_late_prices_handles_unordered_input_files(inputs, expected):
    workspace = inputs.workspace
    price_stream = inputs.stream("price_history")

    def start_query():
        return monitors.start_late_prices(workspace, price_stream, rows_per_batch=500)

    with failing(files, "write_whole", after_calls=2):
        start_query()
    with mock.patch.object(
        lateness, "update_totals", wraps=lateness.update_totals
    ) as spy:
        stop_and_resume(start_query, ParquetTable, "upsert")
    assert_same_table(
        workspace.table(monitors.LATE_PRICES).read(), expected("stream_late_prices")
    )
    assert max(call.args[1].count() for call in spy.call_args_list) <= 1.02 * 500


def test_fetch_health(inputs, arriving, expected):
    workspace = inputs.workspace
    response_stream = arriving("api_responses", lambda row: row["response_id"] % 3)
    stop_and_resume(
        lambda: monitors.start_fetch_health(workspace, response_stream),
        ParquetTable,
        "upsert",
    )
    assert_same_table(
        workspace.table(monitors.FETCH_HEALTH).read(), expected("stream_fetch_health")
    )
