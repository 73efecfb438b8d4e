"""Test approximate queries and ML models against brute-force results and held-out data."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundspark.analytics import neighbours
from fundspark.learning import anomalies, behaviour, estimates, fund_types
from fundspark.plans.analysis import check_fund_types
from fundspark.queries import analysis, models, sql
from tests.support import CODEGEN_CONF, configured, day, make_df, run_sql, values

SERIES_SCHEMA = "isin string, nav_date date, nav double"
LAST_DATE = day("2026-06-01")


@pytest.fixture(params=["awkward_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_daily_returns(folder):
    prices = pd.read_parquet(f"{folder}/fund_navs.parquet").query("0 < nav < inf")
    prices = prices.assign(nav_date=pd.to_datetime(prices.nav_date)).sort_values(
        "nav_date"
    )
    by_fund = prices.groupby("isin")
    return prices.assign(change=by_fund.nav.pct_change())[
        by_fund.nav_date.diff().dt.days <= 4
    ]


def make_random_walks(spark, num_funds, days=100):
    """Generate market-correlated funds, alternating low-volatility debt and high-volatility equity."""
    rng = np.random.default_rng(1)
    market = rng.normal(size=days)
    prices = []
    funds = []
    for i in range(num_funds):
        fund_type, volatility = [("Debt", 0.001), ("Equity", 0.01)][i % 2]
        navs = 10 * np.cumprod(1 + volatility * (market + 0.2 * rng.normal(size=days)))
        prices += [
            (f"F{i}", LAST_DATE - dt.timedelta(offset), nav)
            for offset, nav in enumerate(navs)
        ]
        funds.append((f"F{i}", "Fund", fund_type, None, "House"))
    return make_df(spark, SERIES_SCHEMA, prices), make_df(spark, "funds", funds)


def test_approx_quantiles_are_within_rank_error(spark, folder):
    steps_sql = sql.load_statement("shared/positive_steps")
    monthly_returns = run_sql(
        folder,
        f"SELECT date_trunc('month', nav_date)::DATE, list(nav / previous_nav - 1) FROM ({steps_sql})"
        " WHERE nav_date - previous_date <= 4 GROUP BY 1",
    )
    exact = dict(zip(*monthly_returns.to_pydict().values()))
    rows = analysis.approx_return_quantiles(spark, folder).collect()
    assert {row.month_start: row.return_count for row in rows} == {
        m: len(r) for m, r in exact.items()
    }
    for row in rows:
        sorted_returns = np.sort(exact[row.month_start])
        for quantile, estimate in zip(
            [0.01, 0.25, 0.5, 0.75, 0.99], row[2:], strict=True
        ):
            ranks = np.flatnonzero(sorted_returns == estimate) + 1
            assert (
                abs(ranks - quantile * len(sorted_returns)).min()
                <= 0.001 * len(sorted_returns) + 1
            )


def test_coverage_is_within_five_percent(spark, folder):
    exact = run_sql(
        folder,
        """
        SELECT period, count(*), count(DISTINCT scheme_code),
               count(DISTINCT (scheme_code, nav_date))
        FROM price_history,
             unnest([strftime(nav_date, '%Y-%m'), strftime(nav_date, '%Y'), 'all']) periods(period)
        WHERE nav_date IS NOT NULL AND isfinite(nav)
        GROUP BY period
        ORDER BY period
        """,
    )
    assert values(analysis.approx_store_coverage(spark, folder)) == [
        (
            period,
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for period, row_count, *distinct_counts in zip(*exact.to_pydict().values())
    ]


def assert_near_neighbours(actual, exact):
    """Check approximate nearest neighbours against `exact`, the full correlation matrix."""
    assert actual.groupby("isin").neighbour_isin.nunique().to_dict() == dict.fromkeys(
        exact.index, 5
    )
    matrix = exact.to_numpy(copy=True)
    np.fill_diagonal(matrix, -2)
    fund_idx, neighbour_idx = (
        exact.index.get_indexer(actual[name]) for name in ("isin", "neighbour_isin")
    )
    assert actual.correlation.to_numpy() == pytest.approx(
        matrix[fund_idx, neighbour_idx], abs=1e-9
    )
    assert (
        actual.correlation >= np.partition(matrix, -5)[fund_idx, -5] - 0.01
    ).mean() >= 0.9


def test_correlated_funds(spark, folder):
    prices = pd.read_parquet(f"{folder}/fund_navs.parquet").query("0 < nav < inf")
    daily_navs = (
        prices.pivot(index="nav_date", columns="isin", values="nav").asfreq("D").ffill()
    )
    weekly_returns = (
        daily_navs.iloc[::-7].iloc[52::-1].dropna(axis=1).pct_change().iloc[1:]
    )
    exact = weekly_returns.loc[:, weekly_returns.nunique() > 1].corr()
    assert_near_neighbours(
        analysis.approx_correlated_funds(spark, folder).toPandas(), exact
    )


def test_finds_neighbours_when_fund_count_exceeds_candidate_limit(spark):
    rng = np.random.default_rng(2)
    returns = rng.normal(size=(6000, 6)) @ rng.normal(size=(6, 52)) + rng.normal(
        size=(6000, 52)
    )
    returns[:1000] = returns[0]
    returns -= returns.mean(axis=1, keepdims=True)
    returns /= np.linalg.norm(returns, axis=1, keepdims=True)
    isins = [f"F{i}" for i in range(len(returns))]
    profiles_df = spark.createDataFrame(
        pa.table({"isin": isins, "profile": returns.tolist()})
    )
    actual = neighbours.find_nearest_neighbours(profiles_df).toPandas()
    assert_near_neighbours(actual, pd.DataFrame(returns @ returns.T, isins, isins))


@pytest.mark.parametrize("funds", [10_000, 50_000])
def test_neighbour_search_expands_for_uncorrelated_funds(spark, funds):
    returns = np.random.default_rng(funds).normal(size=(funds, 52))
    returns -= returns.mean(axis=1, keepdims=True)
    returns /= np.linalg.norm(returns, axis=1, keepdims=True)
    table = pa.table({"isin": list(map(str, range(funds))), "profile": list(returns)})
    with configured(spark, CODEGEN_CONF):
        actual = (
            neighbours.find_nearest_neighbours(spark.createDataFrame(table))
            .toArrow()
            .to_pandas()
        )
    assert len(actual.drop_duplicates(["isin", "neighbour_isin"])) == 5 * funds
    # Take the sixth-highest correlation, since each fund is also compared with itself.
    chunks = np.split(returns[:5000], 20)
    fifth_best = np.concatenate(
        [np.partition(chunk @ returns.T, -6)[:, -6].copy() for chunk in chunks]
    )
    sample = actual.assign(fund=actual["isin"].astype(int)).query("fund < 5000")
    assert (sample.correlation >= fifth_best[sample.fund] - 0.01).mean() >= 0.9


def test_fund_type_classifier_beats_majority_class_baseline(spark, sample_folder):
    predictions = (
        models.fund_type_classifier(spark, sample_folder).toPandas().set_index("isin")
    )
    counts = compute_daily_returns(sample_folder).groupby("isin").size()
    assert predictions.return_count.to_dict() == counts[counts >= 60].to_dict()
    baseline_accuracy = predictions.fund_type.value_counts(normalize=True).max()
    assert (
        predictions.predicted_type == predictions.fund_type
    ).mean() >= baseline_accuracy + 0.2
    assert predictions.confidence.between(0, 1).all()


def test_mislabelled_fund_is_flagged(spark, workspace):
    series_df, funds_df = make_random_walks(spark, 30)
    mislabelled_df = funds_df.withColumn(
        "fund_type", F.expr("if(isin = 'F0', 'Equity', fund_type)")
    )
    check_fund_types(workspace, series_df, mislabelled_df)
    flagged_df = workspace.finding("doubtful_fund_types")
    assert values(flagged_df, "isin", "predicted_type") == [("F0", "Debt")]


def test_fund_label_does_not_leak_into_its_prediction(spark):
    series_df, funds_df = make_random_walks(spark, 12)
    mislabelled_df = funds_df.withColumn(
        "fund_type", F.expr("if(isin = 'F0', 'Alone', fund_type)")
    )
    original, relabelled = (
        values(
            fund_types.predict_types(series_df, registry_df).where("isin = 'F0'"),
            "predicted_type",
            "confidence",
        )
        for registry_df in (funds_df, mislabelled_df)
    )
    assert original == relabelled and original[0][0] == "Debt"


@pytest.mark.parametrize(
    ("count", "predicted"), [(0, []), (1, [None]), (2, ["Equity", "Debt"])]
)
def test_models_handle_very_few_funds(spark, count, predicted):
    series_df, funds_df = make_random_walks(spark, count)
    predictions = values(
        fund_types.predict_types(series_df, funds_df), "isin", "predicted_type"
    )
    assert [fund_type for _, fund_type in predictions] == predicted
    assert (
        behaviour.cluster_funds(series_df).where("cluster_id BETWEEN 0 AND 4").count()
        == count
    )
    assert (
        estimates.estimate_prices(series_df, funds_df, LAST_DATE)
        .where("estimated_nav > 0")
        .count()
        == 30 * count
    )


def test_clusters_are_compact_and_converged(spark, sample_folder):
    clusters = (
        models.fund_behaviour_clusters(spark, sample_folder)
        .toPandas()
        .set_index("isin")
        .sort_index()
    )
    exact = (
        compute_daily_returns(sample_folder)
        .groupby("isin")
        .change.agg(
            [
                "size",
                "median",
                lambda change: change.abs().median(),
                lambda change: (change < 0).mean(),
            ]
        )
    )
    features = clusters[list(behaviour.FEATURE_COLUMNS)]
    assert features.to_numpy() == pytest.approx(
        exact.query("size >= 60").iloc[:, 1:].to_numpy()
    )
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(clusters.cluster_id).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        range(len(clusters)), centroids.index.get_indexer(clusters.cluster_id)
    ]
    assert assigned_distances.sum() <= 0.4 * (scaled**2).to_numpy().sum()
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95


def test_estimates_beat_previous_price_baseline(spark, sample_folder):
    actual = models.missing_price_estimate(spark, sample_folder).toPandas()
    returns = compute_daily_returns(sample_folder)
    is_recent = returns.nav_date > returns.nav_date.max() - pd.Timedelta(days=30)
    assert (
        len(actual)
        == (
            is_recent & ((~is_recent).groupby(returns["isin"]).transform("sum") >= 60)
        ).sum()
    )
    errors = (
        (actual[["estimated_nav", "previous_nav"]].div(actual.nav, axis=0) - 1)
        .abs()
        .median()
    )
    assert errors.estimated_nav <= 0.8 * errors.previous_nav


def test_target_price_does_not_leak_into_its_estimate(spark):
    series_df, funds_df = make_random_walks(spark, 4)
    target_filter = "isin = 'F1' AND nav_date = DATE '2026-05-20'"
    perturbed_df = series_df.withColumn(
        "nav", F.expr(f"if({target_filter}, nav * 1.01, nav)")
    )
    original, perturbed = (
        values(
            estimates.estimate_prices(df, funds_df, LAST_DATE).where(target_filter),
            "estimated_nav",
        )
        for df in (series_df, perturbed_df)
    )
    assert original[0] == pytest.approx(perturbed[0], rel=1e-12)


def test_injected_anomalies_get_highest_scores(spark):
    navs = 10 * np.cumprod(1 + np.random.default_rng(3).normal(0, 0.01, 300))
    navs[50] *= 10
    navs[100] = 0
    navs[200:] /= 10
    rows = [
        ("1", LAST_DATE + dt.timedelta(offset), nav) for offset, nav in enumerate(navs)
    ]
    rows += [
        ("flat", LAST_DATE + dt.timedelta(offset), 10.0) for offset in range(5)
    ] + [("new", LAST_DATE, 1.0)]
    scored_df = anomalies.score_prices(
        make_df(spark, SERIES_SCHEMA.replace("isin", "scheme_code"), rows)
    )
    ranked = scored_df.orderBy(F.desc("score")).collect()
    assert [((row.nav_date - LAST_DATE).days, row.finding) for row in ranked[:3]] == [
        (100, "not_positive"),
        (50, "spike"),
        (200, "shift"),
    ]
    assert all(row.score < 0.1 and row.finding == "usual" for row in ranked[3:])


def test_every_price_gets_a_score(spark, awkward_folder):
    scores = values(models.price_anomaly_scores(spark, awkward_folder), "score")
    assert (
        len(scores)
        == run_sql(awkward_folder, sql.load_statement("shared/series")).num_rows
    )
    assert all(math.isfinite(score) and 0 <= score <= 1 for (score,) in scores)
