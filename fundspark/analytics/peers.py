"""Fund comparisons by peer group, fund house and benchmark.

Prices here come from the database's price table, so they are keyed by `isin`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.horizons import ONE_YEAR
from fundspark.functions.values import finite_or_null, is_finite
from fundspark.operators.joins import lookup
from fundspark.operators.ordering import latest_per_key, with_row_number
from fundspark.operators.returns import compute_latest_lookbacks, select_lookback_prices
from fundspark.operators.series import date_ordered_window, build_price_series
from fundspark.session import pin

INDEX_BASE = 100


def _get_latest_factsheets(uploads: DataFrame, *columns: str) -> DataFrame:
    return latest_per_key(
        uploads.select("isin", "row_id", *columns), ["isin"], ["row_id"]
    ).drop("row_id")


def category_ranks(raw_prices: DataFrame, funds: DataFrame) -> DataFrame:
    """Rank funds by one-year return within each fund type and subtype.

    Ranks and the exact median are both derived from range-partitioned row numbers, so this scales
    to categories of any size.
    """
    one_year_returns = (
        compute_latest_lookbacks(
            select_lookback_prices(raw_prices, "isin", [ONE_YEAR]), "isin", [ONE_YEAR]
        )
        .selectExpr(
            "isin", "last_date AS nav_date", f"{ONE_YEAR.absolute_return} AS return_1y"
        )
        .where("return_1y IS NOT NULL")
    )
    # Use a struct as the join key so that categories with a null subtype still match.
    categories = funds.selectExpr("isin", "(fund_type, fund_subtype) AS category")
    peers = pin(one_year_returns.join(categories, "isin"))
    ranked = pin(with_row_number(peers, [F.desc("return_1y"), "isin"], ["category"]))
    tie_groups = ranked.groupBy("category", "return_1y").agg(
        F.min("position").alias("peer_rank"), F.max("position").alias("last_place")
    )
    peer_counts = ranked.groupBy("category").agg(F.count("*").alias("peer_count"))
    medians = (
        lookup(tie_groups, peer_counts, "category")
        .where("2 * last_place >= peer_count AND 2 * (peer_rank - 1) <= peer_count")
        .groupBy("category", "peer_count")
        .agg(F.avg("return_1y").alias("peer_median"))
    )
    return (
        lookup(ranked, tie_groups, ["category", "return_1y"])
        .transform(lookup, medians, "category")
        .select(
            "isin",
            "category.*",
            "nav_date",
            "return_1y",
            "peer_rank",
            "peer_count",
            "peer_median",
        )
    )


def category_index(series: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute an equal-weighted daily index per fund type, treating missing prices as unchanged.

    Membership is a running count of the funds whose series have started and not yet ended, which
    avoids generating rows for dates on which a fund has no price.
    """
    fund_window = date_ordered_window("isin")
    fund_returns = series.where("nav > 0").withColumns(
        {
            "fund_return": F.col("nav") / F.lag("nav").over(fund_window) - 1,
            "is_last": F.lead("nav").over(fund_window).isNull(),
        }
    )
    daily_totals = (
        fund_returns.join(funds.select("isin", "fund_type"), "isin")
        .groupBy("fund_type", "nav_date")
        .agg(
            F.count("fund_return").alias("priced"),
            F.sum("fund_return").alias("total"),
            F.expr("count_if(fund_return IS NULL) - count_if(is_last) AS net_joiners"),
        )
    )
    type_window = date_ordered_window("fund_type")
    member_count = F.sum("net_joiners").over(
        type_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_totals.withColumn("members", member_count)
        .where("priced > 0")
        .withColumn("mean_return", F.expr("total / members"))
        .withColumn(
            "index_level",
            INDEX_BASE * F.product(F.expr("1 + mean_return")).over(type_window),
        )
        .drop("total", "net_joiners")
    )


def compute_house_rollup(
    funds: DataFrame, factsheets: DataFrame, returns: DataFrame
) -> DataFrame:
    """Roll up fund counts, AUM and AUM-weighted means by fund house and type, house and overall."""

    def weighted_mean(col_name: str) -> Column:
        weight = F.when(is_finite(col_name), F.col("aum"))
        return (F.sum(weight * F.col(col_name)) / F.sum(weight)).alias(col_name)

    return (
        funds.select("isin", "amc_name", "fund_type")
        .join(
            _get_latest_factsheets(factsheets, "aum", "expense_ratio"), "isin", "left"
        )
        .join(returns.select("isin", "return_1y"), "isin", "left")
        .withColumn("aum", F.when(F.col("aum") > 0, finite_or_null("aum")))
        .rollup("amc_name", "fund_type")
        .agg(
            F.expr("decode(grouping_id(), 0, 'type', 1, 'house', 'all') AS level"),
            F.count("*").alias("fund_count"),
            F.sum("aum").alias("total_aum"),
            weighted_mean("expense_ratio"),
            weighted_mean("return_1y"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def benchmark_tracking(raw_prices: DataFrame, factsheets: DataFrame) -> DataFrame:
    """Compute each fund's excess return, beta and tracking error against its benchmark.

    Only dates on which both have a price are used. The join key includes the date, which avoids
    skew on popular benchmarks.
    """
    fund_benchmarks = pin(
        _get_latest_factsheets(factsheets, "benchmark_isin").where(
            "isin != benchmark_isin"
        )
    )
    positive_prices = build_price_series(raw_prices, "isin").where("nav > 0")
    benchmark_prices = pin(
        build_price_series(
            raw_prices,
            "isin",
            only=fund_benchmarks.selectExpr("benchmark_isin AS isin"),
        )
        .where("nav > 0")
        .selectExpr("isin AS benchmark_isin", "nav_date", "nav AS level")
    )
    fund_window = date_ordered_window("isin")

    def cumulative_return(price_col: str) -> Column:
        return F.max_by(price_col, "nav_date") / F.min_by(price_col, "nav_date") - 1

    return (
        positive_prices.join(fund_benchmarks, "isin")
        .join(benchmark_prices, ["benchmark_isin", "nav_date"])
        .withColumns(
            {
                "fund": F.col("nav") / F.lag("nav").over(fund_window) - 1,
                "market": F.col("level") / F.lag("level").over(fund_window) - 1,
            }
        )
        .groupBy("isin", "benchmark_isin")
        .agg(
            F.count("fund").alias("periods"),
            (cumulative_return("nav") - cumulative_return("level")).alias(
                "excess_return"
            ),
            F.try_divide(F.covar_samp("fund", "market"), F.var_samp("market")).alias(
                "beta"
            ),
            F.expr("stddev_samp(fund - market) AS tracking_error"),
        )
        .where("periods >= 2")
    )
