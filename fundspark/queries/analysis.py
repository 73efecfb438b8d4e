"""Queries for performance, peer group and portfolio analytics."""

from pyspark.sql import DataFrame, SparkSession

from fundspark.analytics import (
    holdings,
    neighbours,
    overlap,
    peers,
    performance,
    sketches,
)
from fundspark.plans import analysis
from fundspark.queries.inputs import InputTables


def _load_positions(spark: SparkSession, folder: str) -> DataFrame:
    inputs = InputTables(spark, folder)
    return holdings.get_registered_positions(inputs["holding_uploads"], inputs["funds"])


def daily_price_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill each scheme's prices to every calendar day in its date range."""
    return performance.forward_fill_daily_prices(InputTables(spark, folder).series())


def calendar_year_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scheme's return per calendar year."""
    return performance.compute_calendar_year_returns(
        InputTables(spark, folder).series()
    )


def rolling_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scheme's min, mean and max annualised 1-, 3- and 5-year rolling returns."""
    return performance.rolling_returns(InputTables(spark, folder).positive_series())


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scheme's maximum drawdown and its recovery date."""
    return performance.compute_drawdowns(InputTables(spark, folder).positive_series())


def yearly_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the volatility of daily returns per scheme and year."""
    return performance.yearly_volatility(InputTables(spark, folder).positive_series())


def monthly_plan_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the annualised return of a fixed monthly investment in each scheme."""
    return performance.simulate_monthly_plans(
        InputTables(spark, folder).positive_series()
    )


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of daily returns per month, across all schemes."""
    return sketches.compute_return_quantiles(
        InputTables(spark, folder).positive_series()
    )


def approx_store_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the raw store's scheme and price counts per month, per year and overall."""
    return sketches.compute_store_coverage(InputTables(spark, folder)["price_history"])


def category_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank registered funds against their peers by one-year return."""
    inputs = InputTables(spark, folder)
    return peers.category_ranks(inputs.fund_deliveries(), inputs["funds"])


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an equal-weighted daily price index for each fund type."""
    inputs = InputTables(spark, folder)
    return peers.category_index(inputs.fund_series(), inputs["funds"])


def fund_house_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up fund counts, assets, costs and returns by fund house and type."""
    inputs = InputTables(spark, folder)
    return peers.compute_house_rollup(
        inputs["funds"], inputs["factsheet_uploads"], inputs["fund_returns"]
    )


def benchmark_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each fund with the benchmark listed in its factsheet."""
    inputs = InputTables(spark, folder)
    return peers.benchmark_tracking(
        inputs.fund_deliveries(), inputs["factsheet_uploads"]
    )


def approx_correlated_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Find each fund's five approximate nearest neighbours by correlation of weekly returns."""
    profiles_df = neighbours.build_weekly_profiles(
        InputTables(spark, folder).fund_series()
    )
    return neighbours.find_nearest_neighbours(profiles_df)


def fund_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered fund with its latest price, returns, terms and top ten holdings."""
    inputs = InputTables(spark, folder)
    upload_dfs = inputs["factsheet_uploads"], inputs["holding_uploads"]
    return analysis.publish_profiles(
        inputs.workspace, inputs["fund_navs"], *upload_dfs
    ).rows


def sector_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's sector weights and the average weights for its fund type."""
    return holdings.sector_exposure(_load_positions(spark, folder))


def instrument_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Count the funds and fund houses holding each instrument, and find its largest holder."""
    return holdings.instrument_ownership(_load_positions(spark, folder))


def holdings_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find all fund pairs whose holdings overlap by at least 50% of assets."""
    return overlap.find_overlapping_funds(_load_positions(spark, folder))


def approx_similar_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Find fund pairs with similar sets of instruments, ignoring weights."""
    return overlap.find_similar_portfolios(_load_positions(spark, folder))


def holdings_look_through(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve funds of funds into their underlying instruments."""
    inputs = InputTables(spark, folder)
    return analysis.look_through_holdings(
        inputs.workspace, inputs["holding_uploads"]
    ).rows
