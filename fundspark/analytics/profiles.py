"""Denormalise the five database tables into one row per registered fund."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.values import is_finite
from fundspark.operators.ordering import latest_per_key

TOP_HOLDINGS = 10


def fund_profiles(
    funds: DataFrame,
    prices: DataFrame,
    returns: DataFrame,
    factsheets: DataFrame,
    holdings: DataFrame,
) -> DataFrame:
    """Join each fund with its latest price, returns, factsheet details and top holdings.

    `returns`, `factsheets` and `holdings` must be unique by key. Funds with missing data are kept.
    """
    valid_prices = prices.where(is_finite("nav")).select(
        "isin", "nav_date", "nav", "nav_id"
    )
    latest_prices = latest_per_key(valid_prices, ["isin"], ["nav_date", "nav_id"]).drop(
        "nav_id"
    )
    selected_returns = returns.select(
        "isin", "return_1y", "return_3y_carg", "return_5y_carg"
    )
    return (
        funds.select("isin", "scheme_name", "fund_type", "amc_name")
        .join(latest_prices, "isin", "left")
        .join(selected_returns, "isin", "left")
        .join(
            factsheets.select("isin", "fund_manager", "expense_ratio", "aum"),
            "isin",
            "left",
        )
        .join(
            holdings.groupBy("isin").agg(F.count("*").alias("position_count")),
            "isin",
            "left",
        )
        .join(_get_top_holdings(holdings), "isin", "left")
        .fillna({"position_count": 0, "top_weight": 0})
        .withColumn("top_holdings", F.coalesce("top_holdings", F.array()))
    )


def _get_top_holdings(holdings: DataFrame) -> DataFrame:
    """Return each fund's largest holdings and their total weight.

    Spark pushes the rank limit below the shuffle, so very large portfolios are reduced first.
    """
    rank_window = Window.partitionBy("isin").orderBy(
        F.desc("percentage_to_nav"), "instrument_isin"
    )
    sorted_holdings = F.sort_array(F.collect_list(F.struct("rank", "instrument_isin")))
    return (
        holdings.withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= TOP_HOLDINGS)
        .groupBy("isin")
        .agg(
            sorted_holdings["instrument_isin"].alias("top_holdings"),
            F.sum("percentage_to_nav").alias("top_weight"),
        )
    )
