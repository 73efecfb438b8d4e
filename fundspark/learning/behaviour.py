"""Feature extraction from daily fund returns, and clustering of funds into peer groups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.operators.series import compute_daily_returns
from fundspark.session import checkpoint_with_metrics

# Minimum number of daily returns for a fund to be included in training or prediction.
MIN_RETURNS = 60

FEATURE_COLUMNS = ("median_return", "median_move", "down_share")

_MAX_ITERATIONS = 50
_SEED = 7


def fund_returns(prices_df: DataFrame) -> DataFrame:
    """Compute daily returns per `isin`, ignoring non-positive prices."""
    return compute_daily_returns(prices_df.where("nav > 0"), "isin")


def extract_features(returns_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one feature row per fund with enough returns, using medians to resist outliers."""

    def array_median(sorted_col: str) -> Column:
        return F.expr(
            f"({sorted_col}[(return_count - 1) DIV 2] + {sorted_col}[return_count DIV 2]) / 2"
        )

    # A fund has at most one return per day, so sorting a small array is much cheaper than `median`.
    return (
        returns_df.groupBy("isin")
        .agg(
            F.count("*").alias("return_count"),
            F.sort_array(F.collect_list("daily_return")).alias("returns"),
            F.expr("count_if(daily_return < 0) / count(*) AS down_share"),
            *extra_aggs,
        )
        .where(F.col("return_count") >= MIN_RETURNS)
        .withColumn(
            "moves", F.expr("sort_array(transform(returns, change -> abs(change)))")
        )
        .withColumns(
            {
                "median_return": array_median("returns"),
                "median_move": array_median("moves"),
            }
        )
        .drop("returns", "moves")
    )


def cluster_funds(prices_df: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster funds with k-means on their standardised features, without using labels."""
    features_df, metrics = checkpoint_with_metrics(
        extract_features(fund_returns(prices_df)).select("isin", *FEATURE_COLUMNS),
        funds=F.count("*"),
    )
    if metrics["funds"] < 2:
        return features_df.withColumn("cluster_id", F.lit(0))
    assembled_df = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="raw"
    ).transform(features_df)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)
    # The default solver fails when there are fewer distinct funds than clusters.
    kmeans = KMeans(
        k=num_clusters,
        maxIter=_MAX_ITERATIONS,
        seed=_SEED,
        solver="row",
        predictionCol="cluster_id",
    )
    return (
        kmeans.fit(scaled_df)
        .transform(scaled_df)
        .select(*features_df.columns, "cluster_id")
    )
