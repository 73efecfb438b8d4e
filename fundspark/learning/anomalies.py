"""Anomaly scoring to detect likely data errors in stored prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Interdecile range (P10 to P90) of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563

# Floor on daily volatility, so that the first tick in a flat series is not flagged.
_MIN_SPREAD = 0.0005

# The robust z-score that maps to an anomaly score of 0.5.
_HALF_SCORE_DEVIATION = 10.0


def _deviation_to_score(z_score: Column) -> Column:
    """Map a z-score to an anomaly score that starts at 0 and approaches 1 for large deviations."""
    return 1 - 1 / (1 + F.pow(z_score / _HALF_SCORE_DEVIATION, 4))


def score_prices(prices_df: DataFrame) -> DataFrame:
    """Return each price with a 0-1 anomaly `score`, a `deviation` (robust z-score) and a `finding`.

    Each scheme's drift and volatility are estimated from quantiles of its log returns, which are
    robust to the outliers being detected. `finding` is one of:

    - "not_positive": zero or negative, which is never a valid price. Scores 1.
    - "spike": far from both adjacent prices in the same direction, e.g. a misplaced decimal point.
    - "shift": a jump from the previous price that does not revert, or a first price far from the
      second. This is indistinguishable from a unit split, so the score is capped at 0.5.
    - "usual": everything else, including the reversal after a spike.
    """
    scheme_window = Window.partitionBy("scheme_code", F.col("nav") > 0).orderBy(
        "nav_date"
    )
    full_window = scheme_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    volatility = f"greatest((deciles[2] - deciles[0]) / {_NORMAL_INTERDECILE_RANGE}d, {_MIN_SPREAD}d)"
    deviations_df = (
        prices_df.withColumn("level", F.log("nav"))
        .withColumns(
            {
                "move": F.col("level") - F.lag("level").over(scheme_window),
                "days": F.datediff("nav_date", F.lag("nav_date").over(scheme_window)),
            }
        )
        .withColumn(
            "deciles", F.percentile_approx("move", [0.1, 0.5, 0.9]).over(full_window)
        )
        .withColumn(
            "deviation",
            F.expr(f"(move - days * deciles[1]) / ({volatility} * sqrt(days))"),
        )
        .drop("deciles")
        .withColumns(
            {
                "before": F.lag("deviation").over(scheme_window),
                "after": F.lead("deviation").over(scheme_window),
            }
        )
    )

    def reversal_sql(adjacent_col: str) -> str:
        return f"if(deviation * {adjacent_col} < 0, least(abs(deviation), abs({adjacent_col})), 0)"

    residual = (
        f"abs(deviation) - greatest({reversal_sql('before')}, {reversal_sql('after')})"
    )
    return deviations_df.withColumns(
        {
            "spike": _deviation_to_score(F.expr(reversal_sql("after"))),
            "shift": _deviation_to_score(
                F.expr(f"coalesce({residual}, abs(after), 0)")
            ),
        }
    ).selectExpr(
        "scheme_code",
        "nav_date",
        "nav",
        "deviation",
        "if(nav > 0, greatest(spike, shift / 2), 1) AS score",
        """CASE WHEN nav <= 0 THEN 'not_positive' WHEN spike > 0.5 THEN 'spike'
                WHEN shift > 0.5 THEN 'shift' ELSE 'usual' END AS finding""",
    )
