"""Estimate a fund's price from the same-day returns of its peers."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.values import date_literal
from fundspark.learning.behaviour import MIN_RETURNS, fund_returns
from fundspark.session import pin

TEST_DAYS = 30

# Largest plausible daily return; anything larger is a data error or a unit split.
_MAX_ABS_RETURN = 0.25

# Peer returns are summed as fixed-point integers at this resolution, so that subtracting a fund's
# own return is exact and nothing leaks into the leave-one-out mean through rounding error.
_RETURN_UNIT = 1e-8

_PERIOD_COLUMNS = ("previous_date", "nav_date")


def _compute_clipped_returns(
    prices_df: DataFrame, last_date: dt.date | None, test_days: int
) -> DataFrame:
    """Compute fixed-point daily returns (`units`), clipped to per-fund training-period bounds."""
    fund_window = Window.partitionBy("isin")
    train_abs_return = F.expr("if(in_test, NULL, abs(daily_return))")
    bound = F.least(
        3 * F.percentile_approx(train_abs_return, 0.9).over(fund_window),
        F.lit(_MAX_ABS_RETURN),
    )
    units = F.expr(
        f"bigint(greatest(-bound, least(bound, daily_return)) / {_RETURN_UNIT})"
    )
    return (
        fund_returns(prices_df)
        .withColumn(
            "in_test", F.datediff(date_literal(last_date), "nav_date") < test_days
        )
        .withColumns(
            {
                "known_returns": F.count(train_abs_return).over(fund_window),
                "bound": bound,
            }
        )
        .where(F.col("known_returns") >= MIN_RETURNS)
        .withColumn("units", units)
        .drop("known_returns", "bound", "daily_return")
    )


def _explode_peer_groups(returns_df: DataFrame) -> DataFrame:
    """Explode each row into one per peer group (`circle`): fund subtype, type and all funds."""
    peer_group_keys = (
        "array(xxhash64(2, fund_type, fund_subtype), xxhash64(1, fund_type), 0)"
    )
    return returns_df.selectExpr("*", f"explode({peer_group_keys}) AS circle")


def _aggregate_peer_groups(returns_df: DataFrame) -> DataFrame:
    """Count funds and sum their returns per peer group and return period."""
    category_totals_df = returns_df.groupBy(
        "fund_type", "fund_subtype", *_PERIOD_COLUMNS
    ).agg(F.sum("units").alias("total"), F.count("*").alias("funds"))
    return (
        _explode_peer_groups(category_totals_df)
        .groupBy("circle", *_PERIOD_COLUMNS)
        .agg(F.sum("total").alias("total"), F.sum("funds").alias("funds"))
        .where("funds > 1")
    )


def estimate_prices(
    prices_df: DataFrame,
    funds_df: DataFrame,
    last_date: dt.date | None,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Estimate each price in the `test_days` days up to `last_date` as if its quote were missing.

    Earlier days form the training set, on which each fund's return is regressed on the
    leave-one-out mean return of each of its peer groups. An estimate uses the best-fitting peer
    group with returns for that day, falling back to the previous price.
    """
    categories_df = funds_df.select("isin", "fund_type", "fund_subtype")
    returns_df = pin(
        _compute_clipped_returns(prices_df, last_date, test_days).join(
            categories_df, "isin", "left"
        )
    )
    peer_returns_df = (
        _explode_peer_groups(returns_df)
        .join(pin(_aggregate_peer_groups(returns_df)), ["circle", *_PERIOD_COLUMNS])
        .selectExpr(
            "*",
            f"units * {_RETURN_UNIT} AS move",
            f"(total - units) * {_RETURN_UNIT} / (funds - 1) AS peer_move",
        )
    )
    coefficients_df = (
        peer_returns_df.where("NOT in_test")
        .groupBy("isin", "circle")
        .agg(
            F.regr_intercept("move", "peer_move").alias("drift"),
            F.regr_slope("move", "peer_move").alias("beta"),
            F.expr(
                "regr_slope(move, peer_move) * regr_sxy(move, peer_move) AS explained"
            ),
        )
    )
    predictions_df = (
        peer_returns_df.where("in_test")
        .join(coefficients_df, ["isin", "circle"])
        .groupBy("isin", "nav_date")
        .agg(F.expr("max_by(drift + beta * peer_move, explained) AS guess"))
    )
    predicted_return = (
        f"greatest(-{_MAX_ABS_RETURN}d, least({_MAX_ABS_RETURN}d, coalesce(guess, 0)))"
    )
    return (
        returns_df.where("in_test")
        .join(predictions_df, ["isin", "nav_date"], "left")
        .selectExpr(
            "isin",
            "nav_date",
            "nav",
            "previous_nav",
            f"previous_nav * (1 + {predicted_return}) AS estimated_nav",
        )
    )
