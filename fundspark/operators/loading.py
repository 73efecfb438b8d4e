"""Validation and load statistics for the prices and returns written to the database.

An invalid row is tagged with the first reject `reason` that applies and never blocks other rows.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.horizons import MEASURES
from fundspark.functions.values import parse_iso_date, parse_number, strip, valid_code
from fundspark.operators import day_blocks
from fundspark.operators.constraints import out_of_range, with_registered_flag
from fundspark.operators.joins import fan_out, lookup
from fundspark.operators.master import get_isin_code_pairs
from fundspark.operators.ordering import latest_per_key
from fundspark.operators.series import build_price_blocks
from fundspark.schemas import PRICES, RETURN_COLUMNS, RETURN_SOURCES, RETURNS, TableSpec
from fundspark.session import pin

# Prices with an ISIN shorter than this are rejected.
MIN_ISIN_LENGTH = 8

_REPORT_ORDER = ["run_date", "row_id"]

# SQL predicate on the reject reason for each load counter.
_COUNT_CONDITIONS = {
    "seen": "IS DISTINCT FROM 'incomplete'",
    "unregistered": "= 'unregistered'",
    "upserted": "IS NULL",
}


def _isin_reject_reason(is_incomplete: Column) -> Column:
    return (
        F.when(is_incomplete, "incomplete")
        .when(F.length("isin") < MIN_ISIN_LENGTH, "bad_isin")
        .when(~F.col("registered"), "unregistered")
    )


def cast_report_columns(reports: DataFrame) -> DataFrame:
    """Cast the reports' string columns to their types; empty or invalid values become null."""
    return reports.withColumns(
        {
            "nav_date": parse_iso_date("nav_date"),
            **{name: parse_number(name) for name in ("nav", *MEASURES)},
            **{name: F.nullif(name, F.lit("")) for name in ("isin", "scheme_name")},
            "scheme_code": valid_code("scheme_code"),
        }
    )


def validate_report_rows(reports: DataFrame, funds: DataFrame) -> DataFrame:
    """Parse raw report rows into the database schema and add a reject reason per target table.

    `prices_reason` and `returns_reason` are null where the row is valid for that table.
    """
    typed = reports.select(
        *_REPORT_ORDER,
        F.col("isin").alias("written_isin"),
        strip("isin").alias("isin"),
        F.expr("isin IS NULL OR nav_date IS NULL OR nav IS NULL").alias("incomplete"),
        parse_iso_date("nav_date").alias("nav_date"),
        parse_number("nav").alias("nav"),
        *(
            parse_number(measure).alias(name)
            for name, measure in RETURN_SOURCES.items()
        ),
    )
    prices_reason = (
        _isin_reject_reason(F.col("incomplete"))
        .when(F.isnull("nav_date"), "bad_date")
        .when(F.isnull("nav"), "bad_nav")
        .when(out_of_range(PRICES)["nav"], "out_of_range")
    )
    returns_reason = (
        F.when(F.isnull("isin"), "incomplete")
        .when(F.col("isin").rlike(r"(?i)\A(nan)?\z"), "bad_isin")
        .when(~F.col("registered"), "unregistered")
        .when(reduce(operator.or_, out_of_range(RETURNS).values()), "out_of_range")
    )
    return (
        with_registered_flag(typed, funds)
        .withColumns({"prices_reason": prices_reason, "returns_reason": returns_reason})
        .drop("incomplete", "registered")
    )


def get_rejected_report_rows(validated: DataFrame) -> DataFrame:
    """Return one row per report row and `target` table that rejects it."""
    return (
        validated.selectExpr(
            "*",
            "stack(2, 'prices', prices_reason, 'returns', returns_reason) AS (target, reason)",
        )
        .where("reason IS NOT NULL")
        .selectExpr("row_id", "target", "run_date", "written_isin AS isin", "reason")
    )


def extract_report_prices(validated: DataFrame) -> DataFrame:
    """Return the latest accepted price per ISIN and date, by report date and then row order."""
    accepted = validated.where("prices_reason IS NULL").select(
        *PRICES.key, "nav", *_REPORT_ORDER
    )
    return latest_per_key(accepted, PRICES.key, _REPORT_ORDER).drop("run_date")


def extract_report_returns(validated: DataFrame) -> DataFrame:
    """Return the latest accepted returns row per ISIN, including any null values."""
    accepted = validated.where("returns_reason IS NULL").select(
        "isin", *RETURN_COLUMNS, *_REPORT_ORDER
    )
    return latest_per_key(accepted, RETURNS.key, _REPORT_ORDER).drop(*_REPORT_ORDER)


def compute_report_load_stats(
    validated: DataFrame, stored_returns: DataFrame
) -> DataFrame:
    """Compute row counts per report, as if the reports were loaded sequentially in date order."""
    counters = {
        **{
            f"prices_{name}": f"prices_reason {predicate}"
            for name, predicate in _COUNT_CONDITIONS.items()
        },
        **{
            f"returns_{name}": f"returns_reason {predicate}"
            for name, predicate in _COUNT_CONDITIONS.items()
        },
    }
    fund_counts = validated.groupBy("isin", "run_date").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in counters.items()
        )
    )
    load_date = F.expr("if(returns_upserted > 0, run_date, NULL)")
    first_load_date = F.min(load_date).over(Window.partitionBy("isin"))
    return (
        fund_counts.join(
            stored_returns.selectExpr("isin", "true AS stored"), "isin", "left"
        )
        .withColumn(
            "is_new", F.isnull("stored") & (F.col("run_date") == first_load_date)
        )
        .groupBy("run_date")
        .agg(
            *(F.sum(name).alias(name) for name in counters),
            F.expr("sum(if(is_new, returns_upserted, 0)) AS returns_inserted"),
            F.expr("sum(if(is_new, 0, returns_upserted)) AS returns_updated"),
        )
        .drop("returns_upserted")
    )


def with_isin_reject_reason(entries: DataFrame, funds: DataFrame) -> DataFrame:
    """Add a price reject `reason` based on the already stripped `isin`, or null if it is valid."""
    reason = _isin_reject_reason(F.isnull("isin"))
    return (
        with_registered_flag(entries, funds)
        .withColumn("reason", reason)
        .drop("registered")
    )


def with_price_reject_reason(candidates: DataFrame) -> DataFrame:
    """Set `reason` on candidates with an out-of-range price, unless they are already rejected."""
    reason = F.coalesce("reason", F.when(out_of_range(PRICES)["nav"], "out_of_range"))
    return candidates.withColumn("reason", reason)


def build_candidate_blocks(
    master: DataFrame,
    deliveries: DataFrame,
    funds: DataFrame,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Join each price series, packed as day blocks, to every ISIN the master list maps to its code.

    Master entries are deduplicated first so the join cannot duplicate a series. `contested` flags
    ISINs listed under multiple codes. Blocks take a tenth as many rows as individual prices.
    Pass the listed series already packed as `blocks` to avoid scanning `deliveries`.
    """
    pairs = get_isin_code_pairs(master)
    conflict_flags = pairs.groupBy("isin").agg(F.expr("count(*) > 1 AS contested"))
    validated = pin(
        with_isin_reject_reason(lookup(pairs, conflict_flags, "isin", "left"), funds)
    )
    if blocks is None:
        blocks = build_price_blocks(deliveries, only=validated)
    return fan_out(validated, blocks, "scheme_code")


def unpack_candidate_prices(blocks: DataFrame) -> DataFrame:
    """Unpack blocks into candidate prices with a reject `reason` (null if valid).

    Blocks excluded by a filter are never unpacked.
    """
    pair_columns = ("isin", "row_id", "entries", "contested", "reason")
    return with_price_reject_reason(
        day_blocks.unpack(blocks, "scheme_code", "nav", keep=pair_columns)
    )


def build_history_candidates(
    master: DataFrame, deliveries: DataFrame, funds: DataFrame
) -> DataFrame:
    return unpack_candidate_prices(build_candidate_blocks(master, deliveries, funds))


def candidate_count_aggregates() -> list[Column]:
    """Return aggregates that count candidates the way `compute_report_load_stats` counts prices."""
    return [
        F.expr(f"coalesce(sum(if(reason {predicate}, entries, 0)), 0) AS prices_{name}")
        for name, predicate in _COUNT_CONDITIONS.items()
    ]


def summarize_candidate_outcomes(candidates: DataFrame) -> DataFrame:
    """Summarize candidate prices by ISIN, scheme code and outcome (accepted or a reject reason)."""
    return candidates.groupBy(
        "isin", "scheme_code", F.coalesce("reason", F.lit("accepted")).alias("outcome")
    ).agg(
        F.count("*").alias("prices"),
        F.min("nav_date").alias("first_date"),
        F.max("nav_date").alias("last_date"),
    )


def select_history_prices(candidates: DataFrame) -> DataFrame:
    """Return one accepted price per ISIN and date, preferring the latest master entry.

    Only the few ISINs flagged as `contested` can have duplicates, so only they are shuffled.
    """
    accepted = candidates.where("reason IS NULL")
    deduplicated = (
        accepted.where("contested").groupBy(*PRICES.key).agg(F.max_by("nav", "row_id"))
    )
    return (
        accepted.where("NOT contested").select(*PRICES.key, "nav").union(deduplicated)
    )


def get_latest_valid_uploads(validated: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest valid upload per key, with counts of valid and rejected uploads."""
    is_valid = F.size("broken_rules") == 0
    value_columns = [
        name for name in validated.columns if name not in (*spec.key, "broken_rules")
    ]
    return (
        validated.groupBy(*spec.key)
        .agg(
            F.max_by(F.struct(*value_columns), F.when(is_valid, F.col("row_id"))).alias(
                "winner"
            ),
            F.count_if(is_valid).alias("valid_uploads"),
            F.count_if(~is_valid).alias("rejected_uploads"),
        )
        .where("valid_uploads > 0")
        .select(*spec.key, "winner.*", "valid_uploads", "rejected_uploads")
    )


def upserted_rows(rows: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Return `stored` after upserting `rows`, with the `old_` value of each updated column.

    `change` is "inserted", "corrected", "confirmed" if the values are unchanged, or null if the
    key is not in `rows`. Extra columns from either side are preserved.
    """
    return _compare_with_stored(rows, stored, spec, "full")


def changed_rows(rows: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Return only the inserted and corrected rows of `upserted_rows`."""
    return _compare_with_stored(rows, stored, spec, "left").where(
        "change != 'confirmed'"
    )


def _compare_with_stored(
    rows: DataFrame, stored: DataFrame, spec: TableSpec, how: str
) -> DataFrame:
    value_columns = [name for name in spec.columns if name not in spec.key]
    old_rows = stored.withColumnsRenamed(
        {name: f"old_{name}" for name in value_columns}
    )
    is_unchanged = " AND ".join(f"{name} <=> old_{name}" for name in spec.updated)
    merge_exprs = {
        **{name: f"if(is_stored, old_{name}, {name})" for name in spec.insert_only},
        **{name: f"if(is_offered, {name}, old_{name})" for name in spec.updated},
        "change": f"""CASE WHEN is_offered IS NULL THEN NULL WHEN is_stored IS NULL THEN 'inserted'
                           WHEN {is_unchanged} THEN 'confirmed' ELSE 'corrected' END""",
    }
    return (
        rows.selectExpr("*", "true AS is_offered")
        .join(old_rows.selectExpr("*", "true AS is_stored"), list(spec.key), how)
        .withColumns({name: F.expr(expr) for name, expr in merge_exprs.items()})
        .drop("is_offered", "is_stored", *(f"old_{name}" for name in spec.insert_only))
    )


def merge_versions(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge rows that have a `first_version` and a `version` into one row per key.

    Insert-only columns come from the earliest version and all others from the latest, even when
    their values are null. A null version is treated as the oldest.
    """
    value_aggs = (
        f"{'min_by' if name in spec.insert_only else 'max_by'}({name}, version) AS {name}"
        for name in spec.columns
        if name not in spec.key
    )
    version_aggs = ["min(first_version) AS first_version", "max(version) AS version"]
    versioned = rows.fillna(0, ["first_version", "version"])
    return versioned.groupBy(*spec.key).agg(*map(F.expr, [*value_aggs, *version_aggs]))


def build_fund_overview(
    funds: DataFrame, prices: DataFrame, returns: DataFrame
) -> DataFrame:
    """Return one row per registered fund with its price count, latest price and returns."""
    price_summary = prices.groupBy("isin").agg(
        F.count("*").alias("price_count"),
        F.max("nav_date").alias("nav_date"),
        F.max_by("nav", "nav_date").alias("nav"),
    )
    return (
        funds.select("isin")
        .join(price_summary, "isin", "left")
        .join(returns.selectExpr("true AS has_returns", "*"), "isin", "left")
        .fillna({"price_count": 0, "has_returns": False})
        .drop("last_updated", "created_at")
    )
