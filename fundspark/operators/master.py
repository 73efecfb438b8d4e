"""The master list of tracked funds: `(row_id, isin, scheme_code, scheme_name)`."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.functions.values import (
    normalise_scheme_code,
    parse_feed_isin,
    strip,
    valid_code,
)
from fundspark.operators import feed
from fundspark.operators.joins import lookup
from fundspark.operators.ordering import latest_per_key, get_max_date

# Names containing any of these words are plan variants, which keyword matching excludes.
EXCLUDED_WORDS = ("Direct", "IDCW", "ETF", "Bonus Option")

ENTRY_COLUMNS = ("isin", "scheme_code", "scheme_name")


def _contains_any(lower_name: Column, words: Sequence[str]) -> Column:
    conditions = (lower_name.contains(F.lower(F.lit(word))) for word in words)
    return reduce(operator.or_, conditions, F.lit(False))


def match_keywords(
    lines: DataFrame, keywords: Sequence[str], excluded: Sequence[str] = EXCLUDED_WORDS
) -> DataFrame:
    """Return an entry for each feed line whose name contains a keyword and no excluded word.

    Words are matched as case-insensitive literal substrings. The payout ISIN is preferred, and
    lines without an ISIN are dropped.
    """
    lower_name = F.lower("scheme_name")
    return (
        feed.parse_data_lines(lines)
        .where(
            _contains_any(lower_name, keywords) & ~_contains_any(lower_name, excluded)
        )
        .withColumn(
            "isin",
            F.coalesce(
                parse_feed_isin("payout_field"), parse_feed_isin("reinvest_field")
            ),
        )
        .where("isin IS NOT NULL")
        .select("line_id", *ENTRY_COLUMNS)
    )


def match_registry(lines: DataFrame, funds: DataFrame) -> DataFrame:
    """Return an entry for each feed line with a registered ISIN, preferring the payout ISIN."""
    registered = feed.explode_isin_fields(lines).join(
        funds.select("isin"), "isin", "left_semi"
    )
    matches = latest_per_key(registered, ["line_id"], [-F.col("field_no")])
    return matches.select("feed_date", "line_id", *ENTRY_COLUMNS)


def find_unmatched_funds(lines: DataFrame, funds: DataFrame) -> DataFrame:
    """Return registered funds with no match in the latest feed, and the date each was last seen.

    `reason` is "shadowed" if that feed lists the fund on the same line as a registered payout
    ISIN, and "absent" otherwise.
    """
    feed_date = get_max_date(lines, "feed_date")
    latest_feed = feed.filter_by_feed_date(lines, feed_date)
    last_seen = (
        feed.explode_isin_fields(lines)
        .groupBy("isin")
        .agg(F.max("feed_date").alias("last_seen"))
    )
    reason = F.when(F.col("last_seen") == feed_date, "shadowed").otherwise("absent")
    return (
        funds.join(
            match_registry(latest_feed, funds).select("isin").distinct(),
            "isin",
            "left_anti",
        )
        .join(last_seen, "isin", "left")
        .select("isin", "scheme_name", "amc_name", reason.alias("reason"), "last_seen")
    )


def backfill_codes(master: DataFrame, lines: DataFrame) -> DataFrame:
    """Backfill missing scheme codes by ISIN, setting `status` to "kept", "filled" or "unresolved".

    A stored code is never overwritten, even if it conflicts with the feed.
    """
    latest_code = F.expr(
        "max_by(scheme_code, struct(feed_date, line_id)) AS listed_code"
    )
    feed_codes = (
        feed.explode_isin_fields(lines)
        .groupBy(parse_feed_isin("isin").alias("isin"))
        .agg(latest_code)
    )
    return (
        master.withColumn("stored_code", valid_code("scheme_code"))
        .transform(lookup, feed_codes, "isin", "left")
        .selectExpr(
            "row_id",
            "isin",
            "coalesce(stored_code, listed_code) AS scheme_code",
            "scheme_name",
            """CASE WHEN stored_code IS NOT NULL THEN 'kept'
                    WHEN listed_code IS NOT NULL THEN 'filled'
                    ELSE 'unresolved' END AS status""",
        )
    )


def find_unlisted_records(
    master: DataFrame, funds: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return master entries whose code the feed cannot backfill, and funds missing from the feed.

    `source` is "master" or "registry", and `row_key` is the entry's row ID or the fund's ISIN.
    """
    unresolved = backfill_codes(master, lines).where("status = 'unresolved'")
    missing_funds = funds.join(
        feed.explode_isin_fields(lines).select("isin").distinct(), "isin", "left_anti"
    )
    common_columns = ["isin", "scheme_name"]
    return unresolved.selectExpr(
        "'master' AS source", "string(row_id) AS row_key", *common_columns
    ).union(missing_funds.selectExpr("'registry'", "isin", *common_columns))


def get_listed_names(lines: DataFrame) -> DataFrame:
    """Return each scheme code in a single feed with the name from its last line."""
    latest_name = F.max_by("scheme_name", "line_id").alias("scheme_name")
    return feed.parse_data_lines(lines).groupBy("scheme_code").agg(latest_name)


def find_code_conflicts(master: DataFrame, lines: DataFrame) -> DataFrame:
    """Return entries whose stored code differs from the latest feed code for their ISIN.

    Backfills never overwrite these codes, so the fund would keep receiving another scheme's prices.
    """
    feed_codes = feed.map_isins_to_codes(lines).selectExpr(
        "isin", "scheme_code AS listed_code", "last_seen"
    )
    return (
        master.withColumns(
            {"isin": strip("isin"), "scheme_code": valid_code("scheme_code")}
        )
        .transform(lookup, feed_codes, "isin")
        .where("scheme_code != listed_code")
        .select("row_id", *ENTRY_COLUMNS, "listed_code", "last_seen")
    )


def tracked_codes(master: DataFrame) -> DataFrame:
    """Return the distinct valid scheme codes in the master list."""
    return (
        master.select(valid_code("scheme_code").alias("scheme_code"))
        .dropna()
        .distinct()
    )


def get_isin_code_pairs(master: DataFrame) -> DataFrame:
    """Return distinct normalised (ISIN, code) pairs with their `entries` count and max `row_id`."""
    group_key = strip("isin").alias("isin"), normalise_scheme_code("scheme_code").alias(
        "scheme_code"
    )
    return master.groupBy(*group_key).agg(
        F.max("row_id").alias("row_id"), F.count("*").alias("entries")
    )


def find_entries_without_prices(
    master: DataFrame, priced_codes: DataFrame
) -> DataFrame:
    """Return entries that reports and loads skip, with a `reason` of "no_code" or "no_history"."""
    entries = master.withColumn("scheme_code", valid_code("scheme_code"))
    distinct_codes = priced_codes.select("scheme_code").distinct()
    return _with_skip_reason(
        lookup(entries, distinct_codes, "scheme_code", "left_anti")
    )


def find_unreported_entries(master: DataFrame, report: DataFrame) -> DataFrame:
    """Return entries missing from `report`, with a `reason` of "no_code" or "no_history"."""
    missing = master.join(report, "row_id", "left_anti")
    return _with_skip_reason(
        missing.withColumn("scheme_code", valid_code("scheme_code"))
    )


def _with_skip_reason(entries: DataFrame) -> DataFrame:
    reason = "if(scheme_code IS NULL, 'no_code', 'no_history') AS reason"
    return entries.selectExpr("row_id", *ENTRY_COLUMNS, reason)


def find_new_entries(rebuilt_master: DataFrame, master: DataFrame) -> DataFrame:
    """Return the last entry for each ISIN that is in `rebuilt_master` but not in `master`."""
    return (
        latest_per_key(rebuilt_master, ["isin"], ["line_id"])
        .join(master.select("isin").distinct(), "isin", "left_anti")
        .select(*ENTRY_COLUMNS)
    )
