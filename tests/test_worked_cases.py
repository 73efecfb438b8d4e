"""Test queries on small synthetic datasets against hand-calculated results."""

import datetime as dt
import json
import math
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException

from fundspark import queries
from fundspark.analytics import performance
from fundspark.plans import analysis, report, sync
from fundspark.queries.inputs import RUN_TIME, InputTables
from fundspark.schemas import FACTSHEETS, HOLDINGS, INPUT_SCHEMAS
from tests.support import read_csv_rows, day, append_input_file, values

A = "ZZ0000000001"
B = "ZZ0000000002"
C = "ZZ0000000003"
FUNDS = [
    (A, "a", "Debt", None, "H1"),
    (B, "b", "Debt", None, "H1"),
    (C, "c", "Debt", None, "H2"),
]
D1, D2, D3, D4, D5 = (f"2026-01-0{day_of_month}" for day_of_month in range(1, 6))
DAYS = (D1, D2, D3, D4, D5)


def with_row_ids(*rows):
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def daily(series_key, *navs):
    return [(series_key, date, nav) for date, nav in zip(DAYS, navs) if nav is not None]


def make_upload_rows(*rows, **shared):
    return [{"row_id": row_id, **shared, **row} for row_id, row in enumerate(rows, 1)]


def make_position_rows(*rows):
    columns = ["isin", "instrument_isin", "percentage_to_nav", "sector", "market_value"]
    defaults = dict.fromkeys(["instrument_name", "instrument_type", "scheme_name"], "x")
    return make_upload_rows(*(dict(zip(columns, row)) for row in rows), **defaults)


HOLDINGS_ROWS = make_position_rows(
    (A, "X", 10, "Bank", 1),
    (A, "X", 30, "Bank", 5),
    (A, "Y", 20, None, 2),
    (B, "X", 50, "Bank", 5),
)
# Prices grow at a constant 10% a year, so any investment plan returns that rate.
CONSTANT_GROWTH_PRICES = [
    ("1", date, 1.1 ** ((date - day("2025-12-01")).days / 365.25))
    for date in (dt.date(2025, month, 1) for month in range(1, 13))
]
# Scheme 2 takes over scheme 1's ISIN on scheme 1's last price date, at a quarter of its price.
MERGER_TABLES = {
    "feed_lines": with_row_ids((D1, f"1;{A};-;a;1;-"), (D2, f"2;{A};-;a;1;-")),
    "price_history": with_row_ids(
        ("1", "2021-01-02", 20),
        ("1", "2025-12-31", 40),
        ("1", D1, 40),
        *daily("2", 10, 11),
    ),
}
# Scheme 2 is scheme 1 with a 10-for-1 split on D3; scheme 3 has a one-day price spike.
SPLIT_TABLES = {
    "master_list": with_row_ids((A, "1"), (B, "2"), (C, "3")),
    "price_history": with_row_ids(
        *daily("1", 100, 110, 105, 120),
        *daily("2", 100, 110, 10.5, 12),
        *daily("3", 10, 100, 10, 12),
    ),
}
# Three schemes last priced on D1, D3 and D5, one with no valid prices, and two days of feed data.
STAGGERED_TABLES = {
    "master_list": with_row_ids(
        (A, "1"), (A, "1.0"), (B, None), (C, "3"), ("X", "4"), ("Y", "nan")
    ),
    "price_history": with_row_ids(
        *daily("1", 1),
        *daily("2", 1, None, 2),
        ("2", D3, 3),
        ("3", D5, 4),
        ("4", None, 9),
    ),
    "feed_lines": with_row_ids(
        (D4, f"1;{A};{B};a;8;1-Jan-2026"),
        (D4, "2;GONE;-;b;7;3-Jan-2026"),
        (D5, f"1;{A};{C};a;5;5-Jan-2026"),
        (D5, f"2;{B};;b;3;3-Jan-2026"),
    ),
}
# The price store and the database match only for A on D1; B exists only in the database.
DRIFTED_TABLES = {
    "master_list": with_row_ids((A, "1")),
    "price_history": with_row_ids(*daily("1", 1, 2, 3, -1)),
    "fund_navs": with_row_ids(*daily(A, 1, 9, None, 4), *daily(B, 5)),
}


def make_api_response(scheme_code, from_date, to_date, status, **navs):
    """Build a recorded API response with one price per keyword, e.g. `d2=5` for a NAV of 5 on D2."""
    records = [
        {"date": DAYS[int(day_key[1]) - 1], "nav": nav} for day_key, nav in navs.items()
    ]
    body = json.dumps({"data": {"nav_groups": [{"historical_records": records}]}})
    return scheme_code, from_date, to_date, None, status, body


# Maps each query name to its input tables and expected rows, in sorted order.
CASES = {
    "check_ranges": (
        {
            "fund_navs": with_row_ids(*daily(A, 0, -0.5)),
            "fund_returns": [
                {
                    "isin": A,
                    "return_1m": -100,
                    "return_1y": -101,
                    "return_3y_carg": -999,
                }
            ],
            "holding_uploads": make_position_rows(
                (A, "X", 100), (A, "X", 100.5), (A, "X", None)
            ),
        },
        [
            ("fund_navs", "2", "nav", -0.5),
            ("fund_returns", A, "return_1y", -101),
            ("holding_uploads", "2", "percentage_to_nav", 100.5),
        ],
    ),
    "check_unique": (
        {
            "fund_navs": with_row_ids(*daily(A, 1, 1), *daily(A, 2)),
            "factsheet_uploads": make_upload_rows(
                *({"isin": i} for i in (A, A, f"{A} ", None, None))
            ),
            "holding_uploads": HOLDINGS_ROWS,
        },
        [
            ("factsheet_uploads", A, "", 2),
            ("fund_navs", A, D1, 2),
            ("holding_uploads", A, "X", 2),
        ],
    ),
    "check_foreign_keys": (
        {
            "fund_navs": with_row_ids(*daily(A, 1), *daily(A.lower(), 1)),
            "holding_uploads": make_position_rows(
                (None, "X", 1), ("NONE", A, 1), (A, "NONE", 1)
            ),
        },
        [("fund_navs", "2", A.lower()), ("holding_uploads", "2", "NONE")],
    ),
    "check_columns": (
        {
            "factsheet_uploads": make_upload_rows(
                {"isin": A, "plan_name": "é" * 50}, {"plan_name": "p" * 51}
            )
        },
        [
            ("factsheet_uploads", "2", "isin", "not_null"),
            ("factsheet_uploads", "2", "plan_name", "too_long"),
        ],
    ),
    "asof_price_lookup": (
        {
            "price_history": with_row_ids(
                *daily("1", None, 7, None, None, 9), ("1", D2, 8)
            ),
            "factsheet_uploads": make_upload_rows(
                *(
                    {"last_updated": dt.datetime(2026, 1, day_of_month, 23)}
                    for day_of_month in (1, 4, 5)
                ),
                scheme_code="1",
            ),
        },
        [
            (1, "1", D1, None, None, None),
            (2, "1", D4, D2, 8, 2),
            (3, "1", D5, D5, 9, 0),
        ],
    ),
    "feed_scan": (
        {
            "feed_lines": with_row_ids(
                (D1, " \r"),
                (D1, "Title"),
                (D1, "1;2"),
                (D1, "7;-;R; N;1e1;2-JAN-2026;x"),
            )
        },
        [
            (1, D1, "blank", *[None] * 6),
            (2, D1, "title", *[None] * 6),
            (3, D1, "short", *[None] * 6),
            (4, D1, "quote", "7", None, "R", " N", 10, D2),
        ],
    ),
    "feed_scheme_changes": (
        {
            "feed_lines": with_row_ids(
                *(
                    (D1, f"{entry};1;-")
                    for entry in ("1;P;-;Same", "2;P;-;Old", "3;P;-;Gone")
                ),
                *(
                    (D3, f"{entry};2;-")
                    for entry in ("1;P;;Same", "2;P;-;New", "4;-;R;Come")
                ),
            )
        },
        [
            (D3, "2", "changed", "P", None, "Old", "P", None, "New"),
            (D3, "3", "removed", "P", None, "Gone", None, None, None),
            (D3, "4", "added", None, None, None, None, "R", "Come"),
        ],
    ),
    "history_gaps": (
        {
            "price_history": with_row_ids(
                *daily("1", 1, 1, None, 1, 1),
                *daily("2", 1, 1, None, 1),
                *daily("3", 1, None, None, None, 1),
            )
        },
        [("3", D1, D5, 2)],
    ),
    "frozen_prices": (
        {
            "price_history": with_row_ids(
                *daily("1", 2, 2, 2, 2, 2),
                ("1", "2026-02-01", 3),
                *daily("2", 7, 7, 9, 7, 7),
                ("2", D3, 7),
                *daily("3", 4, 4, 5, 4, 4),
                ("3", "2026-02-01", 4),
            )
        },
        [("1", D1, 2, D5, 5, False), ("2", D1, 7, D5, 5, True)],
    ),
    "price_jumps": (
        {"price_history": with_row_ids(*daily("1", 8, 10, 100, 0, 10))},
        [("1", D3, 100, D2, 10, 10, True), ("1", D5, 10, D3, 100, 0.1, None)],
    ),
    "daily_price_grid": (
        {"price_history": with_row_ids(*daily("1", 0, None, 3))},
        [("1", D1, D1, 0, False), ("1", D2, D1, 0, True), ("1", D3, D3, 3, False)],
    ),
    "calendar_year_returns": (
        {"price_history": with_row_ids(("1", "2024-03-01", 8), *daily("1", 9, 10))},
        [
            ("1", 2024, 1, None, None, "2024-03-01", 8, None),
            ("1", 2026, 2, "2024-03-01", 8, D2, 10, 0.25),
        ],
    ),
    "rolling_returns": (
        # Four years are exactly 4 * 365.25 days, so the annualised rates are fourth and eighth roots.
        {
            "price_history": with_row_ids(
                ("1", "2018-01-01", 1), ("1", "2022-01-01", 16), ("1", D1, 1)
            )
        },
        [
            ("1", 1, 2, -0.5, 0.25, 1, 1),
            ("1", 3, 2, -0.5, 0.25, 1, 1),
            ("1", 5, 1, 0, 0, 0, 0),
        ],
    ),
    "max_drawdown": (
        {
            "price_history": with_row_ids(
                *daily("1", 10, 10, 6, 12, 9), *daily("2", 1, 2)
            )
        },
        [("1", -0.4, D2, D3, D4, -0.25), ("2", 0, None, None, None, 0)],
    ),
    "yearly_volatility": (
        {
            "price_history": with_row_ids(
                ("1", "2025-12-27", 1), *daily("1", 100, 110, 110, 99)
            )
        },
        [("1", 2026, 3, -0.1, 0.1, 0.1)],
    ),
    "monthly_plan_return": (
        {"price_history": with_row_ids(*CONSTANT_GROWTH_PRICES)},
        [
            (
                "1",
                12,
                "2025-12-01",
                sum(1 / nav for _, _, nav in CONSTANT_GROWTH_PRICES),
                1.1,
            )
        ],
    ),
    "category_ranks": (
        {
            "fund_navs": with_row_ids(
                *((isin, "2024-06-01", 8) for isin in (A, B, C)),
                *((isin, D1, nav) for isin, nav in {A: 12, B: 12, C: 6}.items()),
            )
        },
        [
            (A, "Debt", None, D1, 0.5, 1, 3, 0.5),
            (B, "Debt", None, D1, 0.5, 1, 3, 0.5),
            (C, "Debt", None, D1, -0.25, 3, 3, 0.5),
        ],
    ),
    "category_index": (
        {"fund_navs": with_row_ids(*daily(A, 10, 12, 12), *daily(B, 10, None, 5))},
        [("Debt", D2, 1, 2, 0.1, 110), ("Debt", D3, 2, 2, -0.25, 82.5)],
    ),
    "fund_house_rollup": (
        {
            "factsheet_uploads": make_upload_rows(
                {"isin": A, "aum": 999},
                {"isin": A, "aum": 100, "expense_ratio": 2},
                {"isin": B, "aum": 300, "expense_ratio": 1},
            ),
            "fund_returns": [
                {"isin": B, "return_1y": 0.2},
                {"isin": C, "return_1y": 9},
            ],
        },
        [
            ("all", None, None, 3, 400, 1.25, 0.2),
            ("house", "H1", None, 2, 400, 1.25, 0.2),
            ("house", "H2", None, 1, None, None, None),
            ("type", "H1", "Debt", 2, 400, 1.25, 0.2),
            ("type", "H2", "Debt", 1, None, None, None),
        ],
    ),
    "benchmark_tracking": (
        {
            "fund_navs": with_row_ids(
                *daily(A, 100, 7, 120, 96), *daily(B, 100, None, 110, 99)
            ),
            "factsheet_uploads": make_upload_rows(
                {"isin": A}, {"isin": B}, benchmark_isin=B
            ),
        },
        [(A, B, 2, -0.03, 2, math.sqrt(0.02))],
    ),
    "sector_exposure": (
        {"holding_uploads": HOLDINGS_ROWS},
        [
            (A, "Bank", "Debt", 1, 30, 40),
            (A, "Unclassified", "Debt", 1, 20, 10),
            (B, "Bank", "Debt", 1, 50, 40),
        ],
    ),
    "instrument_ownership": (
        {"holding_uploads": HOLDINGS_ROWS},
        [("X", 2, 1, 10, A, 5), ("Y", 1, 1, 2, A, 2)],
    ),
    "master_code_conflicts": (
        {
            "master_list": with_row_ids((A, "1.0", "a"), (A, "2", "a"), (B, "9", "b")),
            **MERGER_TABLES,
        },
        [(1, A, "1", "a", "2", D2)],
    ),
    "history_load_preview": (
        {
            "master_list": with_row_ids(
                (A, "1"), ("SHORT", "1"), ("NOT_REGISTERED", "1")
            ),
            "price_history": with_row_ids(*daily("1", 1, -1, 2)),
        },
        [
            ("NOT_REGISTERED", "1", "unregistered", 3, D1, D3),
            ("SHORT", "1", "bad_isin", 3, D1, D3),
            (A, "1", "accepted", 2, D1, D3),
            (A, "1", "out_of_range", 1, D2, D2),
        ],
    ),
    "merged_scheme_history": (
        MERGER_TABLES,
        [
            ("1", "2021-01-02", 5, "1", 20, 0.25),
            ("1", "2025-12-31", 10, "1", 40, 0.25),
            ("1", D1, 10, "2", 10, 1),
            ("1", D2, 11, "2", 11, 1),
        ],
    ),
    "fund_profiles": (
        {
            "fund_navs": with_row_ids(*daily(A, 1, 2, math.nan), (A, D2, 3)),
            "holding_uploads": HOLDINGS_ROWS,
        },
        [
            (A, "a", "Debt", "H1", D2, 3, *[None] * 6, 2, ["X", "Y"], 50),
            (B, "b", "Debt", "H1", *[None] * 8, 1, ["X"], 50),
            (C, "c", "Debt", "H2", *[None] * 8, 0, [], 0),
        ],
    ),
    "isin_code_map": (
        STAGGERED_TABLES,
        [
            ("GONE", "2", 1, D4, D4),
            (A, "1", 1, D4, D5),
            (B, "2", 2, D4, D5),
            (C, "1", 1, D5, D5),
        ],
    ),
    "unmatched_isins": (
        {"feed_lines": with_row_ids((D1, f"1;{C};-;c;1;-"), (D2, f"1;{A};{B};a;1;-"))},
        [(B, "b", "H1", "shadowed", D2), (C, "c", "H2", "absent", D1)],
    ),
    "missing_history": (
        STAGGERED_TABLES,
        [
            (3, B, None, None, "no_code"),
            (5, "X", "4", None, "no_history"),
            (6, "Y", None, None, "no_code"),
        ],
    ),
    "update_routes": (
        STAGGERED_TABLES,
        [
            ("1", D1, D5, "append", None, None),
            ("2", D3, D3, "incremental", D4, D5),
            ("3", D5, None, "current", None, None),
            ("4", None, None, "full", "2016-01-08", D5),
        ],
    ),
    "fetch_plan": (
        STAGGERED_TABLES,
        [
            (
                code,
                chunk_no,
                start,
                end,
                f"query_type=historical_period&from_date={start}&to_date={end}&sd_id={code}",
            )
            for code, chunk_no, start, end in [
                ("2", 1, D4, D5),
                ("4", 1, "2016-01-08", "2020-12-30"),
                ("4", 2, "2020-12-31", "2025-12-23"),
                ("4", 3, "2025-12-24", D5),
            ]
        ],
    ),
    "series_freshness": (
        STAGGERED_TABLES,
        [
            ("1", 1, 1, D1, 1, D1, 1, 4),
            ("2", 3, 2, D1, 1, D3, 3, 2),
            ("3", 1, 1, D5, 4, D5, 4, 0),
            ("4", 1, 0, *[None] * 5),
        ],
    ),
    "ignored_feed_corrections": (STAGGERED_TABLES, [("1", D1, D4, 8, 1)]),
    "store_database_reconcile": (
        DRIFTED_TABLES,
        [(A, 1, 1, 1, 1, D2), (B, 0, 0, 0, 1, D1)],
    ),
    "historical_reload": (
        DRIFTED_TABLES,
        [(A, 3, 3, 1, D1, D3, 3), (B, 1, 0, 1, None, None, None)],
    ),
    "returns_trace": (
        {
            "price_history": with_row_ids(
                ("1", "2025-11-20", 8), ("1", "2025-12-30", 10), ("1", D2, 12)
            )
        },
        [
            ("1", "1D", D2, 12, D1, "2025-12-30", 10, 0.2, None),
            ("1", "1M", D2, 12, "2025-12-02", "2025-11-20", 8, 0.5, None),
            ("1", "Inception", D2, 12, "2025-11-20", "2025-11-20", 8, 0.5, 0.5),
            ("1", "YTD", D2, 12, "2025-12-31", "2025-12-30", 10, 0.2, None),
        ],
    ),
    "latest_price_upsert": (
        {
            "fund_navs": with_row_ids(*daily(A, 1, 2), *daily(A, 3, 4)),
            "saved_reports": make_upload_rows(
                {"isin": A, "nav_date": D2, "nav": "4", "run_date": D2}
            ),
        },
        [(A, D1, 3, None, None, "untouched"), (A, D2, 4, None, None, "updated")],
    ),
    "retry_failed_requests": (
        {
            "request_log": with_row_ids(
                (D5, "1", D1, D5, None), (D5, "1", D3, D3, "ok")
            ),
            "retry_responses": with_row_ids(
                make_api_response("1", D1, D3, 500),
                make_api_response("1", D1, D3, 200, d1=1, d2=2, d3=4),
            ),
            "price_history": with_row_ids(*daily("1", None, 2, 3)),
        },
        [("1", D1, D2, 2, True, 2, 1, 1, 7), ("1", D4, D5, 3, False, None, 0, 0, 0)],
    ),
    "resumable_download": (
        {
            "master_list": with_row_ids((A, "3"), (B, "2"), (C, "1")),
            "price_history": with_row_ids(*((code, D1, 1) for code in "123")),
            "feed_lines": with_row_ids((D5, "")),
            "api_responses": with_row_ids(
                *(make_api_response(code, D1, D5, 200, d1=1, d2=2) for code in "13")
            ),
            "retry_responses": with_row_ids(
                *(make_api_response(code, D1, D5, 200, d3=3) for code in "32")
            ),
        },
        [
            ("1", 1, 0, 3, None, None, 0, 1),
            ("2", 1, 3, 1, "restart", 2, 1, 2),
            ("3", 1, 1, 0, "first", 2, 2, 2),
        ],
    ),
    "code_suggestions": (
        {
            "funds": [(A, "Oak Gilt Fund", "Debt", None, "H1")],
            "master_list": with_row_ids(
                (B, None, "FUND (gilt), oak growth"), (C, "", "Oak Fund")
            ),
            "feed_lines": with_row_ids(
                (D1, "9;-;-;Oak Gilt Fund Growth;1;-"),
                (D1, "10;-;-;Oak Gilt Fund Payout;1;-"),
            ),
        },
        [
            (
                "master",
                "1",
                B,
                "FUND (gilt), oak growth",
                "9",
                "Oak Gilt Fund Growth",
                1,
                1,
            ),
            ("master", "2", C, "Oak Fund", None, None, None, 0),
            ("registry", A, A, "Oak Gilt Fund", "10", "Oak Gilt Fund Payout", 0.75, 2),
        ],
    ),
    "feed_outage_refresh": (
        {
            "master_list": with_row_ids((A, None), (B, None), (C, "3")),
            "price_history": with_row_ids(*daily("1", 4)),
            "feed_lines": with_row_ids(
                (D2, f"1;{A};-;a;5;2-Jan-2026"), (D5, f"2;{B};-;b;6;5-Jan-2026")
            ),
        },
        [("1", "append", D1, 1, 0, D2, 5), ("3", "full", None, 0, 0, None, None)],
    ),
}


def write_tables(input_dir, tables):
    for name in INPUT_SCHEMAS:
        append_input_file(input_dir, name, ({"funds": FUNDS} | tables).get(name, []))
    return str(input_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name, input_dir):
        return values(
            queries.get_query_registry()[name](
                spark, write_tables(input_dir, CASES[name][0])
            )
        )

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    def normalize(value):
        return str(value) if isinstance(value, dt.date | list) else value

    actual = [tuple(map(normalize, row)) for row in results[name].result()]
    assert actual == [
        pytest.approx(tuple(map(normalize, row))) for row in CASES[name][1]
    ]


def test_split_adjustment_preserves_returns_and_ignores_price_spikes(spark, tmp_path):
    inputs = InputTables(spark, write_tables(tmp_path, SPLIT_TABLES))
    report_df = report.publish_adjusted_report(
        inputs.workspace, inputs["master_list"]
    ).rows
    assert values(
        report_df, "row_id", "abs_inception", "split_count", "last_split_date"
    ) == [
        (1, pytest.approx(0.2), 0, None),
        (2, pytest.approx(0.2), 1, day(D3)),
        (3, pytest.approx(0.2), 0, None),
    ]
    assert values(inputs.workspace.finding("splits_undone")) == [
        ("2", day(D3), 10, True)
    ]
    assert len(read_csv_rows(inputs.workspace.adjusted_report_path)[1]) == 3


def test_merged_fund_retains_five_year_return(spark, tmp_path):
    inputs = InputTables(spark, write_tables(tmp_path, MERGER_TABLES))
    report.publish_merged_history(inputs.workspace, inputs["feed_lines"])
    returns_df = inputs.workspace.published("merged_returns")
    assert values(returns_df, "family_code", "abs_5y") == [("1", pytest.approx(1.2))]


def test_replace_returns_counts_cleared_rows(spark, tmp_path):
    tables = {
        "fund_returns": [{"isin": isin, "return_1m": 1} for isin in (A, B, "NONE")],
        "saved_reports": make_upload_rows(
            *({"isin": i} for i in (A, "NONE", C)), run_date=D1, abs_1m="2"
        ),
    }
    inputs = InputTables(spark, write_tables(tmp_path, tables))
    result = sync.replace_returns(inputs.workspace, inputs["saved_reports"], RUN_TIME)
    assert result.counts["returns_cleared"] == 2
    stored_df = inputs.workspace.database.returns.read()
    assert values(stored_df, "isin", "return_1m") == [(A, 2), (B, 1), (C, 2)]


def test_records_rejected_uploads_and_holding_cycles(spark, tmp_path):
    tables = {
        "holding_uploads": make_position_rows(
            (A, B, 50), (B, A, 50), (C, "X", 101), ("NONE", None, 1)
        ),
        "factsheet_uploads": make_upload_rows(
            {"isin": A}, {"isin": A, "plan_name": "p" * 51}
        ),
    }
    inputs = InputTables(spark, write_tables(tmp_path, tables))
    workspace = inputs.workspace
    sync.load_uploads(workspace, HOLDINGS, inputs["holding_uploads"])
    sync.load_uploads(workspace, FACTSHEETS, inputs["factsheet_uploads"])
    analysis.look_through_holdings(workspace, inputs["holding_uploads"])
    assert values(workspace.finding("rejected_holdings"), "row_id", "broken_rules") == [
        (3, ["percentage_to_nav:out_of_range"]),
        (4, ["instrument_isin:not_null", "isin:unregistered"]),
    ]
    assert values(
        workspace.finding("rejected_factsheets"), "row_id", "broken_rules"
    ) == [(2, ["plan_name:too_long"])]
    assert values(workspace.finding("funds_in_circles")) == [(A,), (B,)]


def test_monthly_plan_return_raises_when_rate_does_not_converge(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(performance, "_NEWTON_STEPS", 1)
    input_dir = write_tables(tmp_path, CASES["monthly_plan_return"][0])
    with pytest.raises(PySparkException, match="did not settle"):
        queries.analysis.monthly_plan_return(spark, input_dir).collect()
