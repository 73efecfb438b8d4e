"""Holdings analytics: sector exposure, instrument ownership and fund-of-funds look-through."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.functions.values import finite_or_null
from fundspark.operators.constraints import out_of_range
from fundspark.operators.joins import fan_out, lookup
from fundspark.schemas import HOLDINGS
from fundspark.session import pin, checkpoint_with_metrics

UNCLASSIFIED = "Unclassified"


def get_latest_positions(uploads: DataFrame) -> DataFrame:
    """Return the latest upload with a `weight` from 0 to 100 for each fund and instrument."""
    column_map = {
        "weight": "percentage_to_nav",
        "sector": "sector",
        "market_value": "market_value",
    }
    return (
        uploads.dropna(subset=list(HOLDINGS.key))
        .where(~out_of_range(HOLDINGS)["percentage_to_nav"])
        .groupBy(*HOLDINGS.key)
        .agg(
            *(
                F.max_by(source, "row_id").alias(name)
                for name, source in column_map.items()
            )
        )
    )


def get_registered_positions(uploads: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the latest positions of registered funds, enriched with fund type and fund house."""
    return lookup(
        get_latest_positions(uploads),
        funds.select("isin", "fund_type", "amc_name"),
        "isin",
    )


def sector_exposure(positions: DataFrame) -> DataFrame:
    """Compute each fund's sector weights and the average across same-type funds with holdings."""
    exposures = pin(
        positions.fillna({"sector": UNCLASSIFIED})
        .groupBy("isin", "sector", "fund_type")
        .agg(F.count("*").alias("position_count"), F.sum("weight").alias("weight"))
    )
    fund_counts = exposures.groupBy("fund_type").agg(
        F.count_distinct("isin").alias("funds")
    )
    type_averages = (
        exposures.groupBy("fund_type", "sector")
        .agg(F.sum("weight").alias("total"))
        .join(fund_counts, "fund_type")
        .selectExpr("fund_type", "sector", "total / funds AS type_weight")
    )
    return lookup(exposures, type_averages, ["fund_type", "sector"])


def instrument_ownership(positions: DataFrame) -> DataFrame:
    """Compute each instrument's fund and fund house counts, total value and largest holder."""
    return (
        positions.withColumn("value", finite_or_null("market_value"))
        .groupBy("instrument_isin", "amc_name")
        .agg(
            F.count("*").alias("funds"),
            F.sum("value").alias("value"),
            F.expr(
                "min(struct(-value AS rank, isin)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
        .groupBy("instrument_isin")
        .agg(
            F.sum("funds").alias("fund_count"),
            F.count("*").alias("house_count"),
            F.sum("value").alias("total_value"),
            F.expr("min(top).isin AS top_holder"),
            F.expr("-min(top).rank AS top_value"),
        )
    )


def _expand_nested_funds(paths: DataFrame) -> DataFrame:
    """Replace each position in a fund with that fund's own positions, if at most one is a fund.

    This step never increases the number of fund-to-fund edges, even in a cycle, and it halves the
    length of a chain.
    """
    expandable = (
        paths.groupBy("isin")
        .agg(F.count_if("is_fund").alias("funds"))
        .where("funds <= 1")
    )
    next_hops = lookup(paths, expandable, "isin", "left_semi").selectExpr(
        "isin AS instrument_isin",
        "struct(instrument_isin, is_fund, weight, depth) AS next",
    )
    expanded = (
        paths.where("is_fund")
        .transform(fan_out, next_hops, "instrument_isin", "left")
        .selectExpr(
            "isin",
            "coalesce(next.instrument_isin, instrument_isin) AS instrument_isin",
            "coalesce(next.is_fund, true) AS is_fund",
            "weight * coalesce(next.weight / 100, 1) AS weight",
            "try_add(depth, coalesce(next.depth, 0)) AS depth",
        )
    )
    return (
        expanded.unionByName(paths.where("NOT is_fund"))
        .groupBy("isin", "instrument_isin", "is_fund")
        .agg(F.sum("weight").alias("weight"), F.max("depth").alias("depth"))
    )


def resolve_look_through_holdings(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve funds of funds to underlying instruments. Also return the funds that reach a cycle.

    Paths with the same endpoints are aggregated in every iteration rather than enumerated. The
    iterations process only fund-to-fund edges; the instruments are joined once at the end.
    """
    positions = pin(positions.select(*HOLDINGS.key, "weight"))
    funds = positions.selectExpr("isin AS instrument_isin").distinct()
    fund_edges = pin(lookup(positions, funds, "instrument_isin", "left_semi"))
    # Model each fund's directly held instruments as a "sleeve" node that the fund owns at 100%.
    sleeves = (
        fund_edges.selectExpr("explode(array(isin, instrument_isin)) AS isin")
        .distinct()
        .selectExpr(
            "isin",
            "isin AS instrument_isin",
            "false AS is_fund",
            "100d AS weight",
            "0 AS depth",
        )
    )
    paths = fund_edges.selectExpr("*", "true AS is_fund", "1 AS depth").unionByName(
        sleeves
    )
    # Each iteration expands every edge into a resolved fund. No progress means only cycles remain.
    prev_unresolved, unresolved = None, -1
    while unresolved not in (0, prev_unresolved):
        paths, metrics = checkpoint_with_metrics(
            _expand_nested_funds(paths), stakes=F.count_if("is_fund")
        )
        prev_unresolved = unresolved
        unresolved = metrics["stakes"]

    cyclic_funds = paths.where("is_fund").select("isin").distinct()
    resolved = paths.groupBy("isin").agg(
        F.expr("NOT bool_or(is_fund) AND max(depth) > 0 AS ok")
    )
    direct_holdings = lookup(
        positions, funds, "instrument_isin", "left_anti"
    ).selectExpr("isin AS sleeve", "instrument_isin", "weight AS direct_weight")
    instruments = (
        lookup(paths, resolved.where("ok"), "isin", "left_semi")
        .withColumnRenamed("instrument_isin", "sleeve")
        .transform(fan_out, direct_holdings, "sleeve")
        .groupBy(*HOLDINGS.key)
        .agg(
            F.expr("sum(weight / 100 * direct_weight) AS weight"),
            F.expr("max(depth) + 1 AS depth"),
        )
    )
    return instruments, cyclic_funds
