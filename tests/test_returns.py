import re

import pytest
from pytest import approx

from fundspark.operators import returns
from fundspark.sources.tables import read_table
from tests.support import day, make_df, get_physical_plan

SERIES = {
    "two years": {
        "2023-11-15": 10.22,
        "2023-12-01": 10.44,
        "2024-12-03": 14.36,
        "2024-12-31": 14.22,
        "2025-06-03": 13.78,
        "2025-09-03": 14.69,
        "2025-11-03": 15.38,
        "2025-12-02": 15.26,
        "2025-12-03": 15.17,
    },
    "365 days": {"2024-06-01": 100.0, "2025-06-01": 110.0},
    "366 days": {"2023-06-01": 100.0, "2024-06-01": 110.0},
    "one price": {"2025-06-01": 100.0},
    "month end": {"2025-02-28": 10.0, "2025-03-01": 99.0, "2025-03-31": 11.0},
    "leap day": {"2023-02-28": 10.0, "2023-03-01": 99.0, "2024-02-29": 11.0},
    "from zero": {"2023-01-01": 0.0, "2025-01-01": 5.0},
    "to negative": {"2023-01-01": 10.0, "2025-01-01": -5.0},
}


@pytest.fixture(scope="module")
def report(spark):
    rows = [
        (code, *price) for code, prices in SERIES.items() for price in prices.items()
    ]
    series_df = make_df(spark, "scheme_code string, nav_date date, nav double", rows)
    return {
        row.scheme_code: row
        for row in returns.compute_measures(
            returns.compute_latest_lookbacks(series_df)
        ).collect()
    }


def test_returns_match_worked_example(report):
    expected = {
        "abs_1d": -0.005897771952817821,
        "abs_1m": -0.013654096228868706,
        "abs_3m": 0.032675289312457556,
        "abs_6m": 0.10087082728592178,
        "abs_ytd": 0.06680731364275672,
        "abs_1y": 0.05640668523676884,
        "cagr_1y": 0.05644639039848576,
        "abs_2y": 0.453065134099617,
        "cagr_2y": 0.20466361394410315,
        "abs_inception": 0.4843444227005871,
        "cagr_inception": 0.2124083632428697,
    }
    row = report["two years"]
    assert (row.nav_date, row.nav) == (day("2025-12-03"), 15.17)
    assert {name: row[name] for name in expected} == approx(expected, rel=1e-12)
    assert (row.abs_3y, row.cagr_5y, row.abs_10y) == (None, None, None)


def test_inception_return_is_annualised_only_beyond_one_year(report):
    assert report["365 days"].cagr_1y == approx(0.100072, abs=1e-6)
    assert report["365 days"].cagr_inception == approx(0.1)
    assert report["366 days"].cagr_inception == approx(0.099785, abs=1e-6)


def test_single_price_has_only_inception_returns(report):
    row = report["one price"]
    assert (row.abs_inception, row.cagr_inception, row.abs_1d, row.abs_ytd) == (
        0,
        0,
        None,
        None,
    )


def test_lookback_dates_are_clamped_to_month_end(report):
    assert report["month end"].abs_1m == approx(0.1)
    assert report["leap day"].abs_1y == approx(0.1)


def test_undefined_returns_are_null(report):
    assert (report["from zero"].abs_1y, report["from zero"].cagr_1y) == (None, None)
    assert (report["to negative"].abs_1y, report["to negative"].cagr_1y) == (-1.5, None)


def test_physical_plan_is_independent_of_master_list_size(spark, sample_folder):
    prices_df = read_table(spark, sample_folder, "price_history")

    def get_normalised_plan(num_codes):
        master_df = spark.range(num_codes).selectExpr("string(id) AS scheme_code")
        return re.sub(
            "[0-9]+",
            "",
            get_physical_plan(returns.current_returns(prices_df, master_df)),
        )

    assert get_normalised_plan(100) == get_normalised_plan(1000)


def test_all_horizons_share_one_scan_without_joins(spark, sample_folder):
    plan = get_physical_plan(
        returns.trace_returns(read_table(spark, sample_folder, "price_history"))
    )
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == 2
    assert "Join" not in plan and "Python" not in plan
