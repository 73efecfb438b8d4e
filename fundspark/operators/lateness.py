"""Track late-arriving prices against each scheme's high-water mark, its latest date so far."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.operators import day_blocks
from fundspark.operators.series import SERIES_KEY, is_usable
from fundspark.session import pin, repartition_by_row_count

COUNT_COLUMNS = ("advanced", "repeated", "late", "unusable")


def _aggregate_arrivals(deliveries: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the first and last arrival per scheme and date, with the prior high-water mark.

    Only a date's first arrival can advance the mark (`reached`), and its last arrival lags it the
    most. These two therefore represent all of its rows, which caps the window at two rows per date.
    """
    daily_aggs = {
        "first_arrival": "min(arrival_id)",
        "last_arrival": "max(arrival_id)",
        "arrivals": "count(*)",
    }
    blocks = day_blocks.pack(deliveries.where(is_usable()), "scheme_code", **daily_aggs)
    partitioned_blocks = repartition_by_row_count(
        blocks, deliveries.count(), "scheme_code"
    )
    arrival_window = Window.partitionBy("scheme_code").orderBy("arrival_id")
    prior_max_date = F.max("nav_date").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    arrival_ids_sql = (
        "if(recurs, array(first_arrival, last_arrival), array(first_arrival))"
    )
    return (
        day_blocks.unpack(partitioned_blocks, "scheme_code", *daily_aggs)
        .join(totals.select("scheme_code", "last_date"), "scheme_code", "left")
        .withColumn("recurs", F.expr("first_arrival < last_arrival"))
        .selectExpr("*", f"posexplode({arrival_ids_sql}) AS (turn, arrival_id)")
        .withColumn("reached", F.greatest("last_date", prior_max_date))
    )


def _summarize_progress(arrivals: DataFrame) -> DataFrame:
    """Summarize each scheme's advances, known repeats and ambiguous arrival intervals (`spells`).

    If a date is still the high-water mark at its last arrival, all arrivals after its first are
    repeats (`sure_repeats`). Only when the mark advances between the two are the arrivals in between
    ambiguous: they may be repeated or late.
    """
    next_advance = F.expr(
        "lead(advanced_at) IGNORE NULLS OVER (PARTITION BY scheme_code ORDER BY arrival_id)"
    )
    is_ambiguous_sql = (
        "turn = 0 AND arrivals > 2 AND overtaken_at < last_arrival"
        " AND (nav_date = reached OR advanced_at IS NOT NULL)"
    )
    return (
        arrivals.withColumn(
            "advanced_at", F.expr("if(nav_date <= reached, NULL, arrival_id)")
        )
        .withColumn("overtaken_at", next_advance)
        .groupBy("scheme_code")
        .agg(
            F.count("advanced_at").alias("advanced"),
            F.expr(
                "sum(if(nav_date = reached, if(turn = 0, 1, arrivals - 1), 0)) AS sure_repeats"
            ),
            F.expr("max(datediff(reached, nav_date)) AS max_days_late"),
            F.max("nav_date").alias("last_date"),
            F.expr(
                "collect_list(struct(nav_date, arrival_id AS first_arrival, overtaken_at))"
                f" FILTER (WHERE {is_ambiguous_sql}) AS spells"
            ),
        )
    )


def _compute_batch_counts(deliveries: DataFrame, totals: DataFrame) -> DataFrame:
    progress = pin(_summarize_progress(_aggregate_arrivals(deliveries, totals)))
    # Materialize separately so the intervals' own size decides whether the join shuffles deliveries.
    ambiguous_intervals = pin(progress.selectExpr("scheme_code", "inline(spells)"))
    is_repeat_sql = (
        "usable AND first_arrival < arrival_id AND arrival_id < overtaken_at"
    )
    return (
        deliveries.withColumn("usable", is_usable())
        .join(ambiguous_intervals, SERIES_KEY, "left")
        .groupBy("scheme_code")
        .agg(
            F.count("*").alias("rows"),
            F.count_if("usable").alias("usable"),
            F.expr(f"count_if({is_repeat_sql}) AS other_repeats"),
        )
        .join(progress, "scheme_code", "left")
        .fillna({"advanced": 0, "sure_repeats": 0})
        .withColumn("repeated", F.expr("sure_repeats + other_repeats"))
        .withColumns(
            {
                "late": F.expr("usable - advanced - repeated"),
                "unusable": F.expr("rows - usable"),
            }
        )
    )


def update_totals(totals: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return updated running totals for the schemes in `deliveries`.

    `deliveries` must have arrived after all rows counted in `totals`. A usable row is `advanced` if
    its date is after the high-water mark, `repeated` if equal to it, and `late` if before it.
    """
    return (
        _compute_batch_counts(deliveries, totals)
        .join(
            totals.selectExpr("scheme_code", "struct(*) AS old"), "scheme_code", "left"
        )
        .selectExpr(
            "scheme_code",
            *(f"{name} + coalesce(old.{name}, 0) AS {name}" for name in COUNT_COLUMNS),
            "greatest(max_days_late, old.max_days_late, 0) AS max_days_late",
            "greatest(last_date, old.last_date) AS last_date",
        )
    )
