"""Machine learning queries on price history."""

from pyspark.sql import DataFrame, SparkSession

from fundspark.learning import anomalies, behaviour, estimates
from fundspark.operators.ordering import get_max_date
from fundspark.plans import analysis
from fundspark.queries.inputs import InputTables


def fund_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each fund's type from its prices, and return it with the registered type."""
    inputs = InputTables(spark, folder)
    return analysis.check_fund_types(
        inputs.workspace, inputs.fund_series(), inputs["funds"]
    ).rows


def fund_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster funds into five peer groups by typical daily return and risk."""
    return behaviour.cluster_funds(InputTables(spark, folder).fund_series())


def missing_price_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 30 days of prices with estimates based on other funds' price movements."""
    inputs = InputTables(spark, folder)
    last_date = get_max_date(inputs["fund_navs"], "nav_date")
    return estimates.estimate_prices(inputs.fund_series(), inputs["funds"], last_date)


def price_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored price by how likely it is to be a data error."""
    return anomalies.score_prices(InputTables(spark, folder).series())
