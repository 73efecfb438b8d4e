"""Compute each scheme's open date ranges from overlapping, nested and repeated requests.

A failed request opens its days and a successful one closes them, so a day is open if the latest
request covering it failed. This needs neither a sequential pass over the requests nor a row per
day. As in a segment tree, each range is decomposed into a few *segments* of 1, 2, 4, ... days, each
aligned to a multiple of its length. There are only two such segments per calendar day, so partial
aggregation shrinks a heavily requested scheme before the shuffle, and each day belongs to exactly
one segment of each length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SEGMENT_KEY = ["scheme_code", "level", "piece"]


def open_ranges(requests: DataFrame) -> DataFrame:
    """Return each maximal run of open days as an inclusive `(scheme_code, from_date, to_date)`.

    `requests` has those columns plus a `succeeded` flag and a sequence number, `turn`. Success takes
    precedence within the same `turn`. Ranges that end before they start are ignored.
    """
    spans = requests.where("from_date <= to_date").selectExpr(
        "scheme_code",
        "bigint(unix_date(from_date)) AS start",
        "unix_date(to_date) + 1L AS stop",
        "length(bin(datediff(to_date, from_date) + 1)) - 1 AS top_level",
        "if(succeeded, NULL, turn) AS failed_in",
        "if(succeeded, turn, NULL) AS succeeded_in",
    )
    day_window = Window.partitionBy("scheme_code").orderBy("day")
    is_open = F.expr("coalesce(failed_in > succeeded_in, failed_in IS NOT NULL)")
    return (
        _get_boundary_segments(spans)
        .join(_decompose_into_segments(spans), _SEGMENT_KEY, "left")
        .groupBy("scheme_code", "day")
        .agg(*_latest_attempt_aggregates())
        .withColumn("is_open", is_open)
        .withColumn("was_open", F.lag("is_open", default=False).over(day_window))
        .where("is_open != was_open")
        .withColumn("stop", F.lead("day").over(day_window))
        .where("is_open")
        .selectExpr(
            "scheme_code",
            "date_from_unix_date(int(day)) AS from_date",
            "date_from_unix_date(int(stop - 1)) AS to_date",
        )
    )


def normalize_request_log(request_log: DataFrame) -> DataFrame:
    """Convert a log to the `open_ranges` schema. Any outcome but "ok", even null, is a failure."""
    attempt_exprs = ["request_id AS turn", "outcome <=> 'ok' AS succeeded"]
    return request_log.selectExpr("scheme_code", "from_date", "to_date", *attempt_exprs)


def _latest_attempt_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in ("failed_in", "succeeded_in")]


def _decompose_into_segments(spans: DataFrame) -> DataFrame:
    """Return the latest failed and successful `turn` for each segment of 2^`level` days.

    At each level a span covers the segments in [`low`, `high`). Complete sibling pairs are handled
    by the next level up, so at most one segment is emitted at either end.
    """
    unpaired_segments_sql = (
        "array(if(low & 1 = 1, low, NULL), if(high & 1 = 1, high - 1, NULL))"
    )
    return (
        spans.selectExpr("*", "explode(sequence(0, top_level)) AS level")
        .selectExpr(
            "*", "-shiftright(-start, level) AS low", "shiftright(stop, level) AS high"
        )
        .where("low < high")
        .selectExpr("*", f"explode({unpaired_segments_sql}) AS piece")
        .where("piece IS NOT NULL")
        .groupBy(*_SEGMENT_KEY)
        .agg(*_latest_attempt_aggregates())
    )


def _get_boundary_segments(spans: DataFrame) -> DataFrame:
    """Return each `day` on which a span starts or stops, with its enclosing segment per level."""
    return (
        spans.selectExpr(
            "scheme_code", "top_level", "explode(array(start, stop)) AS day"
        )
        .groupBy("scheme_code", "day")
        .agg(F.max("top_level").alias("top_level"))
        .withColumn(
            "top_level", F.max("top_level").over(Window.partitionBy("scheme_code"))
        )
        .selectExpr("scheme_code", "day", "explode(sequence(0, top_level)) AS level")
        .withColumn("piece", F.expr("shiftright(day, level)"))
    )
