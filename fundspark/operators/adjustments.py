"""Adjust returns for unit splits and scheme mergers without modifying stored prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.operators import audit
from fundspark.operators.ordering import latest_per_key
from fundspark.operators.series import date_ordered_window, deduplicate_prices
from fundspark.session import pin

# Common ratios for unit splits and reverse splits.
SPLIT_RATIOS = (2, 3, 4, 5, 10, 20, 50, 100, 1000)
# Allowed deviation from the exact ratio, since the market also moves on the day of a split.
SPLIT_TOLERANCE_PERCENT = 10
MAX_SPLIT_GAP_DAYS = 7


def detect_unit_splits(positive_prices: DataFrame) -> DataFrame:
    """Return persistent jumps near a split ratio, as `split_date`, `factor` and `price_fell`."""
    price_ratio = F.greatest("nav", "previous_nav") / F.least("nav", "previous_nav")
    low = 100 - SPLIT_TOLERANCE_PERCENT
    high = 100 + SPLIT_TOLERANCE_PERCENT
    ratio_matches = (
        F.when(price_ratio.between(n * low / 100, n * high / 100), n)
        for n in SPLIT_RATIOS
    )
    previous_spike_date = F.lag(F.when(F.col("reverted"), F.col("nav_date"))).over(
        date_ordered_window()
    )
    return (
        audit.find_price_jumps(positive_prices)
        .withColumn("ends_slip", previous_spike_date.eqNullSafe(F.col("previous_date")))
        .where("NOT reverted AND NOT ends_slip")
        .where(F.datediff("nav_date", "previous_date") <= MAX_SPLIT_GAP_DAYS)
        .select(
            "scheme_code",
            F.col("nav_date").alias("split_date"),
            F.coalesce(*ratio_matches).alias("factor"),
            (F.col("nav") < F.col("previous_nav")).alias("price_fell"),
        )
        .where("factor IS NOT NULL")
    )


def adjust_for_splits(prices: DataFrame, splits: DataFrame) -> DataFrame:
    """Back-adjust each price for all later splits of its scheme."""
    splits_by_scheme = splits.groupBy("scheme_code").agg(
        F.expr(
            "sort_array(collect_list(struct(split_date, factor, price_fell))) AS splits"
        )
    )
    adjusted_nav_sql = """aggregate(
        filter(splits, s -> s.split_date > nav_date),
        nav,
        (price, s) -> if(s.price_fell, price / s.factor, price * s.factor))"""
    return (
        prices.join(splits_by_scheme, "scheme_code", "left")
        .withColumn("nav", F.coalesce(F.expr(adjusted_nav_sql), "nav"))
        .drop("splits")
    )


def merge_family_series(deliveries: DataFrame, families: DataFrame) -> DataFrame:
    """Build one series per `family_code` by backfilling its newest scheme from the older ones.

    Each older scheme contributes its positive prices from before the start of the merged series,
    scaled by a `factor` that aligns the two at the splice date.
    """
    segments = pin(
        _select_family_segments(
            deduplicate_prices(deliveries).where("nav > 0"), families
        )
    )
    older_segments = segments.where("ends_before IS NOT NULL").select(
        "scheme_code", "ends_before"
    )
    splice_prices = (
        deduplicate_prices(deliveries, only=older_segments)
        .join(older_segments, "scheme_code")
        .where("nav > 0 AND nav_date <= ends_before")
        .groupBy("scheme_code")
        .agg(F.max_by("nav", "nav_date").alias("meeting_nav"))
    )
    newest_first_window = Window.partitionBy("family_code").orderBy(
        F.desc("first_date")
    )
    splice_ratio = F.coalesce(
        F.lag("first_nav").over(newest_first_window) / F.col("meeting_nav"), F.lit(1.0)
    )
    factors = (
        segments.join(splice_prices, "scheme_code", "left")
        .withColumn("step", splice_ratio)
        .withColumn("factor", F.product("step").over(newest_first_window))
    )
    return (
        deduplicate_prices(deliveries)
        .join(factors, "scheme_code")
        .where("nav > 0 AND (ends_before IS NULL OR nav_date < ends_before)")
        .selectExpr(
            "family_code",
            "nav_date",
            "nav * factor AS nav",
            "scheme_code",
            "nav AS source_nav",
            "factor",
        )
    )


def _select_family_segments(
    positive_prices: DataFrame, families: DataFrame
) -> DataFrame:
    """Return the schemes that contribute prices to their family, with an `ends_before` cutoff."""
    spans = (
        positive_prices.groupBy("scheme_code")
        .agg(
            F.min("nav_date").alias("first_date"),
            F.min_by("nav", "nav_date").alias("first_nav"),
            F.max("nav_date").alias("last_date"),
        )
        .join(families.select("scheme_code", "family_code"), "scheme_code", "left")
        .withColumn("family_code", F.coalesce("family_code", "scheme_code"))
    )
    newer_schemes_window = (
        Window.partitionBy("family_code")
        .orderBy(F.desc("last_date"), F.desc("first_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only one scheme per start date can contribute, so deduplicate to cap the window at a row per day.
    return (
        latest_per_key(
            spans, ["family_code", "first_date"], ["last_date", "scheme_code"]
        )
        .withColumn("ends_before", F.min("first_date").over(newer_schemes_window))
        .where("ends_before IS NULL OR first_date < ends_before")
    )
