"""Parse the daily price feed from text lines into quotes and identifiers.

The input is `(line_id, feed_date, line_text)`. A data line has the format
`code;payout ISIN;reinvestment ISIN;name;price;date`, without quoting. Titles, headers and blank
lines appear between the data lines. Fields are not trimmed and extra fields are ignored.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.values import (
    date_literal,
    is_digits,
    parse_feed_isin,
    once,
    parse_feed_date,
    parse_number,
    split_lines,
    strip,
)
from fundspark.operators.ordering import latest_per_key

FIELDS = (
    "scheme_code",
    "payout_field",
    "reinvest_field",
    "scheme_name",
    "nav_text",
    "date_text",
)


def lines_of(feeds: DataFrame) -> DataFrame:
    """Split whole feeds, given as `(feed_date, body)`, into lines repartitioned across tasks."""
    return (
        feeds.select(
            "feed_date", F.posexplode(split_lines("body")).alias("index", "line_text")
        )
        .selectExpr("bigint(index) AS line_id", "feed_date", "line_text")
        .repartition("line_id")
    )


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a `line_id` to a text file scan, ordered by `file_block_start` and position in the task."""
    split_offset_sql = f"CAST(file_block_start AS decimal(16)) * {1 << 63}"
    return lines.withColumn(
        "line_id", F.expr(f"{split_offset_sql} + monotonically_increasing_id()")
    )


def filter_by_feed_date(rows: DataFrame, feed_date: dt.date | None) -> DataFrame:
    """Return the lines or quotes for the given feed date."""
    return rows.where(F.col("feed_date") == date_literal(feed_date))


def _split_fields(lines: DataFrame) -> DataFrame:
    fields = F.split(strip("line_text"), ";", len(FIELDS) + 1)
    return lines.select(
        "line_id", "feed_date", once(fields).alias("fields")
    ).selectExpr(
        "line_id",
        "feed_date",
        "size(fields) AS field_count",
        *(f"get(fields, {index}) AS {name}" for index, name in enumerate(FIELDS)),
    )


def _is_data_line() -> Column:
    return (F.col("field_count") >= len(FIELDS)) & is_digits("scheme_code")


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that describe a scheme, split into their six raw fields."""
    return _split_fields(lines).where(_is_data_line()).drop("field_count")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return every line with its typed fields and `kind`: "quote", or the reason it is not one."""
    typed_columns = {
        "scheme_code": F.col("scheme_code"),
        "isin_payout": parse_feed_isin("payout_field"),
        "isin_reinvest": parse_feed_isin("reinvest_field"),
        "scheme_name": F.col("scheme_name"),
        "nav": parse_number("nav_text"),
        "nav_date": parse_feed_date("date_text"),
    }
    kind_sql = """
        CASE WHEN field_count = 1 THEN if(first_field = '', 'blank', 'title')
             WHEN date_text IS NULL THEN 'short'
             WHEN NOT is_data THEN 'header'
             WHEN nav_text IN ('', 'N.A.') THEN 'no_price'
             WHEN nav IS NULL THEN 'bad_price'
             WHEN nav_date IS NULL THEN 'bad_date'
             ELSE 'quote' END AS kind
    """
    return (
        _split_fields(lines)
        .withColumns({"first_field": F.col("scheme_code"), "is_data": _is_data_line()})
        .withColumns(
            {
                name: F.when(F.col("is_data"), value)
                for name, value in typed_columns.items()
            }
        )
        .selectExpr("line_id", "feed_date", kind_sql, *typed_columns)
    )


def extract_quotes(lines: DataFrame) -> DataFrame:
    """Return the last valid line per feed and scheme, even if an earlier line has a later date."""
    parsed_quote = F.struct(
        parse_feed_date("date_text").alias("nav_date"),
        parse_number("nav_text").alias("nav"),
    )
    return (
        parse_data_lines(lines)
        .withColumn("quote", once(parsed_quote))
        .where("quote.nav_date IS NOT NULL AND quote.nav IS NOT NULL")
        .groupBy("feed_date", "scheme_code")
        .agg(
            F.max_by("quote.nav_date", "line_id").alias("nav_date"),
            F.max_by("quote.nav", "line_id").alias("nav"),
            F.max("line_id").alias("line_id"),
            F.count("*").alias("valid_lines"),
        )
    )


def explode_isin_fields(lines: DataFrame) -> DataFrame:
    """Explode each data line into two rows, one per raw ISIN field, with `field_no` 0 and 1."""
    return parse_data_lines(lines).select(
        "line_id",
        "feed_date",
        "scheme_code",
        "scheme_name",
        F.posexplode(F.array("payout_field", "reinvest_field")).alias(
            "field_no", "isin"
        ),
    )


def map_isins_to_codes(lines: DataFrame) -> DataFrame:
    """Map each ISIN to the scheme code on its latest line and count its distinct codes."""
    return (
        explode_isin_fields(lines)
        .where(parse_feed_isin("isin").isNotNull())
        .groupBy("isin", "scheme_code")
        .agg(
            F.min("feed_date").alias("first_seen"),
            F.max(F.struct("feed_date", "line_id")).alias("last_line"),
        )
        .groupBy("isin")
        .agg(
            F.max_by("scheme_code", "last_line").alias("scheme_code"),
            F.count("*").alias("code_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_line.feed_date").alias("last_seen"),
        )
    )


def _build_feed_calendar(lines: DataFrame) -> DataFrame:
    """Return each feed date with the previous and next feed dates; at most one row per day."""
    return (
        lines.agg(F.sort_array(F.collect_set("feed_date")).alias("dates"))
        .selectExpr("dates", "posexplode(dates) AS (turn, feed_date)")
        .selectExpr(
            "feed_date",
            "get(dates, turn - 1) AS previous_feed",
            "get(dates, turn + 1) AS next_feed",
        )
    )


def detect_scheme_changes(lines: DataFrame) -> DataFrame:
    """Return the schemes that each feed added, removed or changed relative to the previous feed."""
    tracked_fields = {
        "payout": parse_feed_isin("payout_field"),
        "reinvest": parse_feed_isin("reinvest_field"),
        "name": F.col("scheme_name"),
    }
    entry = F.struct(*(value.alias(field) for field, value in tracked_fields.items()))
    entries = parse_data_lines(lines).select(
        "feed_date", "scheme_code", "line_id", entry.alias("entry")
    )
    feed_window = Window.partitionBy("scheme_code").orderBy("feed_date")
    in_previous_feed = F.lag("feed_date").over(feed_window) == F.col("previous_feed")
    in_next_feed = F.lead("feed_date").over(feed_window) == F.col("next_feed")
    # Each entry yields a comparison for its own feed, plus a removal if the next feed lacks the scheme.
    comparisons_sql = (
        "stack(2, feed_date, before, entry, next_feed, if(stays, NULL, entry), NULL)"
    )
    change_type_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        latest_per_key(entries, ["scheme_code", "feed_date"], ["line_id"])
        .join(F.broadcast(_build_feed_calendar(lines)), "feed_date")
        .withColumns(
            {
                "before": F.when(in_previous_feed, F.lag("entry").over(feed_window)),
                "stays": in_next_feed,
            }
        )
        .selectExpr("*", f"{comparisons_sql} AS (compared_on, old, new)")
        .where(
            "compared_on > coalesce(previous_feed, feed_date) AND old IS DISTINCT FROM new"
        )
        .selectExpr(
            "compared_on AS feed_date",
            "scheme_code",
            f"{change_type_sql} AS change",
            *(
                f"{side}.{field} AS {side}_{field}"
                for side in ("old", "new")
                for field in tracked_fields
            ),
        )
    )
