"""Approximate store-wide statistics using sketches, which are built per task and merge cheaply."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.operators.series import SERIES_KEY, compute_daily_returns, is_usable

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 5000

# 2 ** 14 registers give distinct counts a standard error of about 0.8%.
_HLL_PRECISION_BITS = 14


def compute_return_quantiles(positive_prices: DataFrame) -> DataFrame:
    """Compute the count and approximate quantiles of daily returns per month, across schemes."""
    estimates = F.percentile_approx(
        "daily_return", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        compute_daily_returns(positive_prices)
        .groupBy(F.trunc("nav_date", "month").alias("month_start"))
        .agg(F.count("*").alias("return_count"), estimates.alias("estimates"))
        .selectExpr(
            "month_start",
            "return_count",
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def compute_store_coverage(raw_prices: DataFrame) -> DataFrame:
    """Count usable rows and estimate distinct schemes and prices per month, per year and overall.

    Only the monthly HyperLogLog sketches are built from the rows. The yearly and overall estimates
    are unions of those sketches.
    """
    sketch_inputs = {
        "schemes": F.xxhash64("scheme_code"),
        "prices": F.xxhash64(*SERIES_KEY),
    }
    periods_expr = (
        "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    )
    return (
        raw_prices.where(is_usable())
        .groupBy(F.trunc("nav_date", "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(key_hash, _HLL_PRECISION_BITS).alias(name)
                for name, key_hash in sketch_inputs.items()
            ),
        )
        .selectExpr("*", f"explode({periods_expr}) AS period")
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
