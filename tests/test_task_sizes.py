"""Test that more price data increases the number of tasks while task size stays bounded."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from fundspark import session
from fundspark.learning import anomalies
from fundspark.operators import audit, lateness, load_batches, responses, series
from fundspark.plans import sync
from fundspark.queries import loads, sql
from fundspark.queries.inputs import RUN_TIME, InputTables
from fundspark.schemas import PRICES
from fundspark.sources.change_log import LoadMetadata
from fundspark.streaming.monitors import LATE_PRICES
from tests.support import (
    assert_same_table,
    configured,
    day,
    append_input_file,
    make_df,
    get_physical_plan,
    run_sql,
    values,
)

ROWS_PER_TASK = 100
DATES = [day("2026-01-01") + dt.timedelta(offset) for offset in range(10)]
SCHEMES = range(200)
HISTORY = [
    (day_index * len(SCHEMES) + scheme, str(scheme), date, 10.0 + day_index)
    for day_index, date in enumerate(DATES)
    for scheme in SCHEMES
]
NAVS = [(f"ZZ{code:0>10}", date, nav, None, None) for _, code, date, nav in HISTORY]
ENTRIES = [(scheme, f"ZZ{scheme:010d}", str(scheme)) for scheme in SCHEMES]
FUNDS = [(isin, "Fund", "Debt", None, "House") for _, isin, _ in ENTRIES]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", ROWS_PER_TASK)


def assert_evenly_distributed(df, expected_count, partition_fn=F.spark_partition_id):
    """Check the total row count and maximum partition size, allowing for hash partitioning skew."""
    sizes = [
        size
        for _, size in values(
            df.select(partition_fn().alias("part")).groupBy("part").count()
        )
    ]
    assert sum(sizes) == expected_count and max(sizes) <= 2.5 * ROWS_PER_TASK


def test_exploded_series_have_bounded_partition_size(spark, small_tasks):
    history_df = make_df(spark, "price_history", HISTORY)
    assert_evenly_distributed(
        anomalies.score_prices(series.build_price_series(history_df)), len(HISTORY)
    )
    assert_evenly_distributed(series.compact(history_df), len(HISTORY))


def test_finds_frozen_runs_without_aggregation(spark):
    navs = [1.0, 1.0, 1.0, 2.0, 0.0, -0.0, 3.0, 1.0, 1.0, 1.0]
    rows = [("1", date, nav) for date, nav in zip(DATES, navs)]
    prices_df = make_df(spark, "scheme_code string, nav_date date, nav double", rows)
    runs_df = audit.find_frozen_runs(prices_df, min_prices=2)
    assert values(runs_df.withColumn("nav", F.col("nav").cast("string"))) == [
        ("1", DATES[0], "1.0", DATES[2], 3, False),
        ("1", DATES[4], "0.0", DATES[5], 2, False),
        ("1", DATES[7], "1.0", DATES[9], 3, True),
    ]
    assert "Aggregate" not in get_physical_plan(runs_df)


@pytest.mark.parametrize("stored", [20, 800])
def test_upsert_adds_buckets_when_capacity_is_exceeded(
    spark, workspace, small_tasks, stored
):
    table = workspace.table(PRICES)
    last_year = day("2025-01-01")
    retained_row, deleted_row = [
        (isin, last_year, 1.0, None, None) for isin in ("KEPT", "CLEARED")
    ]
    stale_row = (*NAVS[0][:2], 1.0)
    table.replace(
        make_df(
            spark,
            PRICES.schema,
            [retained_row, deleted_row, stale_row, *NAVS[1:stored]],
        )
    )

    updates_df = make_df(spark, PRICES.schema, NAVS).withColumn(
        "row_id", F.lit(1).cast("bigint")
    )
    delete_keys_df = make_df(spark, "isin string, nav_date date", [deleted_row])
    table.upsert(updates_df, delete_keys_df, origin=LoadMetadata(DATES[-1]))
    assert_evenly_distributed(table.read(), len(NAVS) + 1, F.input_file_name)
    assert values(table.read()) == sorted([retained_row, *NAVS])
    expected_inserts = ("inserted", len(NAVS) - stored)
    action_counts_df = table.read_with_actions(updates_df).groupBy("action").count()
    assert values(action_counts_df) == [
        expected_inserts,
        ("untouched", 1),
        ("updated", stored),
    ]
    change_counts_df = workspace.price_changes.read().groupBy("change").count()
    assert values(change_counts_df) == [("corrected", 1), expected_inserts]

    table.upsert(make_df(spark, PRICES.schema, [stale_row]))
    assert values(table.read()) == sorted(
        [retained_row, (*stale_row, None, None), *NAVS[1:]]
    )


def test_batched_candidate_prices_have_bounded_partition_size(spark, small_tasks):
    blocks_df = series.build_price_blocks(make_df(spark, "price_history", HISTORY))
    master_df = make_df(spark, "master_list", ENTRIES)
    funds_df = make_df(spark, "funds", FUNDS)
    candidates_df = load_batches.batch_candidate_prices(
        master_df, blocks_df, funds_df, batch_size=7
    )
    assert_evenly_distributed(candidates_df, len(NAVS))
    assert values(candidates_df, "batch_no", *PRICES.key, "nav") == [
        (index // 7 + 1, *row[:3]) for index, row in enumerate(sorted(NAVS))
    ]


def test_initial_bucket_count_scales_with_row_count(spark, tmp_path, small_tasks):
    append_input_file(
        tmp_path, "fund_navs", [(row_id, *row) for row_id, row in enumerate(NAVS)]
    )
    append_input_file(
        tmp_path,
        "price_history",
        [(1, "0", DATES[0], 1.0), (2, "0", "2026-02-01", 2.0)],
    )
    append_input_file(tmp_path, "master_list", ENTRIES)
    append_input_file(tmp_path, "funds", FUNDS)
    table = InputTables(spark, str(tmp_path)).workspace.table(PRICES)
    assert_evenly_distributed(table.read(), len(NAVS))
    table.set_up()
    assert_evenly_distributed(table.read(), len(NAVS), F.input_file_name)

    loaded_df = loads.historical_sync(spark, str(tmp_path))
    assert_same_table(
        loaded_df, run_sql(tmp_path, sql.load_statement("historical_sync"))
    )


def test_large_price_lookup_groups_by_date_block(spark, as_if_large):
    restated_rows = [(9000, "0", DATES[0], 5.0), (9001, "0", DATES[0], float("nan"))]
    lookup_rows = [row[1:] for row in HISTORY[::7]]
    missing_keys = [
        ("0", "2025-12-31"),
        ("0", None),
        (None, DATES[0]),
        ("other", DATES[0]),
    ]
    keys_df = make_df(
        spark,
        "scheme_code string, nav_date date",
        [*lookup_rows, *lookup_rows, *missing_keys],
    )
    result_df = series.lookup_prices(
        make_df(spark, "price_history", HISTORY + restated_rows), keys_df
    )
    assert values(result_df) == sorted([("0", DATES[0], 5.0), *lookup_rows[1:]])
    assert not re.search(
        r"keys=\[scheme_code#\d+, nav_date#", get_physical_plan(result_df)
    )


def test_fetched_series_have_bounded_partition_size(spark, small_tasks):
    outcomes_df = (
        make_df(spark, "price_history", HISTORY)
        .groupBy("scheme_code")
        .agg(
            F.expr("min(nav_date) AS from_date"),
            F.expr("max(nav_date) AS to_date"),
            F.expr("min(arrival_id) AS response_id"),
            F.expr(
                "collect_list(struct(string(nav_date) AS date, string(nav) AS nav)) AS records"
            ),
        )
    )
    fetched_df = responses.build_fetched_series(outcomes_df)
    assert_evenly_distributed(fetched_df, len(HISTORY))
    assert values(fetched_df) == sorted(row[1:] for row in HISTORY)


def test_latest_changes_have_bounded_partition_size(spark, workspace, small_tasks):
    fetched_df = make_df(spark, "price_history", HISTORY).withColumn(
        "source", F.lit("fetch")
    )
    workspace.store.add(fetched_df, DATES[0])
    workspace.store.add(fetched_df.where("scheme_code = '7'"), DATES[1])
    latest_df = workspace.store.latest_changes()
    assert_evenly_distributed(latest_df, len(HISTORY))
    assert values(latest_df.groupBy("run_date").count()) == [
        (DATES[0], 1990),
        (DATES[1], 10),
    ]


def test_reload_bucket_count_scales_with_row_count(spark, tmp_path, small_tasks):
    append_input_file(tmp_path, "price_history", HISTORY)
    append_input_file(tmp_path, "funds", FUNDS)
    workspace = InputTables(spark, str(tmp_path)).workspace
    sync.sync_history(
        workspace, make_df(spark, "master_list", ENTRIES), RUN_TIME, clear=True
    )
    prices_df = workspace.table(PRICES).read()
    assert_evenly_distributed(prices_df, len(NAVS), F.input_file_name)
    assert values(prices_df) == sorted((*row[:3], RUN_TIME, RUN_TIME) for row in NAVS)


def test_lateness_avoids_full_shuffle_with_many_schemes(spark):
    history_df = spark.range(40_000).selectExpr(
        "id AS arrival_id",
        "string(id div 2) AS scheme_code",
        "date_from_unix_date(int(id div 2 % 7)) AS nav_date",
        "1d AS nav",
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        totals_df = lateness.update_totals(
            session.empty_dataframe(spark, LATE_PRICES.schema), history_df
        )
        assert not re.search(
            r"partitioning\(scheme_code#\d+, nav_date#", get_physical_plan(totals_df)
        )
        assert values(totals_df.groupBy(*lateness.COUNT_COLUMNS).count()) == [
            (1, 1, 0, 0, 20_000)
        ]


def test_lateness_distinguishes_on_time_and_late_duplicates(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (
            arrival_id,
            str(rng.randrange(40)),
            DATES[arrival_id // 150 + rng.randrange(2)],
            nav,
        )
        for arrival_id, nav in enumerate(rng.choices([1.0, None], [9, 1], k=1200))
    ]
    append_input_file(tmp_path, "price_history", rows)
    totals_df = session.empty_dataframe(spark, LATE_PRICES.schema)
    for batch in (rows[:500], rows[500:]):
        totals_df = session.pin(
            lateness.update_totals(totals_df, make_df(spark, "price_history", batch))
        )
    assert_same_table(
        totals_df, run_sql(tmp_path, sql.load_statement("stream_late_prices"))
    )
