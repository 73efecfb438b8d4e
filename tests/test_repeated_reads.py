"""Tests that jobs reuse earlier results instead of rescanning large tables."""

import datetime as dt
from unittest import mock

import pytest

from fundspark.operators import load_batches
from fundspark.plans import report, sync
from fundspark.plans.daily import DailyRun
from fundspark.queries.inputs import RUN_TIME, InputTables
from fundspark.schemas import PRICES
from fundspark.sources.dated_table import DateBucketedTable
from fundspark.sources.http_client import HttpClient
from fundspark.sources.price_store import PriceStore
from fundspark.sources.remote import LiveHistoryService, RecordedHistory
from tests.support import day, append_input_file, make_df, values

A = "ZZ0000000001"
B = "ZZ0000000002"
UNREGISTERED = "ZZ0000000009"
D1, D2, D3 = (day("2026-01-01") + dt.timedelta(offset) for offset in range(3))
FUNDS = [(isin, "Fund", "Debt", None, "House") for isin in (A, B)]
OFFERS_SCHEMA = "batch_no bigint, isin string, nav_date date, reason string, offers bigint, row_id bigint"


def with_read_counter(spark, rows):
    """Return an instrumented copy of `rows` and an accumulator counting the rows read."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), rows_read


def test_ledger_scans_stored_keys_once_including_nulls_and_duplicates(spark):
    keys = [(A, D1), (A, D1), (B, D3), (None, D1), (None, D1), (A, None)]
    stored_df, rows_read = with_read_counter(spark, make_df(spark, PRICES.schema, keys))
    source_rows = [
        (1, A, D1, None, 1, 1),
        (1, A, D2, None, 2, 2),
        (2, UNREGISTERED, D1, "unregistered", 3, 3),
        (3, A, D2, None, 1, 4),
        (3, B, D1, None, 1, 5),
    ]
    assert values(
        load_batches.ledger(make_df(spark, OFFERS_SCHEMA, source_rows), stored_df)
    ) == [
        (1, 2, D2, 3, 0, 3, 1, 5),
        (2, 3, D1, 3, 3, 0, 0, 5),
        (3, 5, D1, 2, 0, 2, 1, 6),
    ]
    assert rows_read.value == len(keys)


@pytest.mark.parametrize("stored", [[], [(A, D1)]])
def test_ledger_is_empty_for_empty_source(spark, stored):
    source_df = make_df(spark, OFFERS_SCHEMA, [])
    target_df = make_df(spark, PRICES.schema, stored)
    assert not values(load_batches.ledger(source_df, target_df))


def test_batched_load_separates_and_counts_rejected_rows_while_staging(spark, tmp_path):
    prices = [
        (1, "1", D1, 1.0),
        (2, "1", D2, -1.0),
        (3, "1", D3, 3.0),
        (4, "1", None, 4.0),
    ]
    append_input_file(tmp_path, "price_history", prices)
    append_input_file(tmp_path, "funds", FUNDS)
    master_rows = [
        (1, A, "1"),
        (2, UNREGISTERED, "1"),
        (3, None, "1"),
        (4, B, None),
        (5, A, "1.0"),
    ]
    workspace = InputTables(spark, str(tmp_path)).workspace
    with mock.patch.object(
        load_batches, "ledger", wraps=load_batches.ledger
    ) as ledger_spy:
        master_df = make_df(spark, "master_list", master_rows)
        result = sync.sync_history_in_batches(
            workspace, master_df, RUN_TIME, batch_size=2
        )

    staged_df, _, row_count = ledger_spy.call_args.args
    assert row_count == staged_df.count() == 9
    for path in staged_df.inputFiles():
        accepted_flags = [
            row.reason is None for row in spark.read.parquet(path).collect()
        ]
        assert accepted_flags == sorted(accepted_flags)
    assert result.counts == {
        "batches": 5,
        "committed_batches": 5,
        "rejected_prices": 5,
        "entries_not_loaded": 1,
    }
    assert values(workspace.table(PRICES).read(), *PRICES.key, "nav") == [
        (A, D1, 1),
        (A, D3, 3),
    ]


@pytest.mark.parametrize(
    ("listed", "loaded"),
    [
        (
            [(1, A, "1"), (2, A, "1"), (3, None, "1"), (4, B, None)],
            [(A, D1, 1), (A, D3, 3)],
        ),
        ([(1, UNREGISTERED, "1")], []),
        ([], []),
    ],
)
def test_batched_load_does_not_rescan_batches_for_date_ranges(
    spark, tmp_path, listed, loaded
):
    prices = [
        (1, "1", D1, 1.0),
        (2, "1", D2, -1.0),
        (3, "1", D3, 3.0),
        (4, "1", None, 4.0),
    ]
    append_input_file(tmp_path, "price_history", prices)
    append_input_file(tmp_path, "funds", FUNDS)
    workspace = InputTables(spark, str(tmp_path)).workspace
    master_df = make_df(spark, "master_list", listed)
    with mock.patch.object(
        DateBucketedTable, "_extent_of", side_effect=AssertionError("scanned again")
    ):
        sync.sync_history_in_batches(workspace, master_df, RUN_TIME, batch_size=2)
        workspace.table(PRICES).set_up()
    assert values(workspace.table(PRICES).read(), *PRICES.key, "nav") == loaded


def test_setup_scans_store_once_for_report_and_load(spark, tmp_path):
    prices = [
        (1, "1", D1, 9.0),
        (2, "1", D1, 1.0),
        (3, "1", D2, 2.0),
        (4, "7", D2, 7.0),
    ]
    invalid_prices = [(5, "1", None, 5.0), (6, "1", D2, None), (7, None, D2, 6.0)]
    append_input_file(tmp_path, "price_history", prices + invalid_prices)
    append_input_file(tmp_path, "funds", FUNDS)
    workspace = InputTables(spark, str(tmp_path)).workspace
    # Synthetic feed line.
    line = (1, D3, f"1;{A};-;Fund;3.0;03-Jan-2026")
    workspace.feeds.land(
        make_df(spark, "line_id bigint, feed_date date, line_text string", [line])
    )
    master_rows = [(1, A, None), (2, A, "1.0"), (3, None, "1"), (4, B, None)]
    master_df = make_df(spark, "master_list", master_rows)
    run = DailyRun(
        workspace, master_df, D3, RecordedHistory(make_df(spark, "api_responses", []))
    )
    original_deliveries = PriceStore.deliveries
    counters = []

    def deliveries_with_counter(store):
        df, rows_read = with_read_counter(spark, original_deliveries(store))
        counters.append(rows_read)
        return df

    with mock.patch.object(PriceStore, "deliveries", deliveries_with_counter):
        result = run.first_time_setup(RUN_TIME)
    assert (
        sum(rows_read.value for rows_read in counters)
        == workspace.store.deliveries().count()
        == 8
    )
    stored_rows = values(workspace.table(PRICES).read(), *PRICES.key, "nav")
    assert stored_rows == [(A, D1, 1.0), (A, D2, 2.0), (A, D3, 3.0)]
    assert (result.counts["report_rows"], result.counts["entries_not_loaded"]) == (3, 1)

    from_checkpoint = report.publish_report(
        workspace, master_df, D3, sync.checkpoint_listed_blocks(workspace, master_df)
    )
    assert values(from_checkpoint.rows) == values(
        report.publish_report(workspace, master_df, D3).rows
    )


def rows_scanned(rows):
    """Execute `rows` and return the number of rows output by its only scan node."""
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_each_request_batch_scans_only_its_slice_of_the_queue(spark, workspace):
    ranges = [(str(code), D1, D2) for code in range(3000)] + [
        (None, D1, D2),
        ("7", D1, D2),
    ]
    requests_df = make_df(
        spark, "scheme_code string, from_date date, to_date date", ranges
    )
    service = LiveHistoryService(
        "unused:", HttpClient(), workspace.responses, wave_size=300
    )
    with mock.patch.object(LiveHistoryService, "_send_wave") as mock_send:
        service.download(requests_df.selectExpr("*", "'' AS query_string"))

    batch_dfs = [call.args[0] for call in mock_send.call_args_list]
    assert [batch_df.count() for batch_df in batch_dfs] == [300] * 10 + [2]
    assert sum(map(rows_scanned, batch_dfs)) < 2 * len(ranges)
