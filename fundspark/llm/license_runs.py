"""The runs of consecutive lines or sentences that match a licence template, in built-in functions.

A text is cut into pieces wherever a line or a sentence ends. A run is passed over only if it is too
large for the template, or if its first or last piece adds none of the template's bigrams: the run
without that piece then matches at least as well. No match is lost, and the runs that are compared
grow with the length of a text, not with its square.

A few more words in its sentence are enough to hide a short notice, so short templates are also
compared with every window of their own length that holds one of their anchors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.values import once

# A longer template still matches with thirty stray words in its first and last sentence.
MAX_WINDOW_PAIRS = 64

# So many doublings pass the length of any array.
_MAX_DOUBLINGS = 31


def find_best_runs(candidates: DataFrame, min_percent: int) -> DataFrame:
    """Each text's matching runs and windows that do not overlap.

    Gives `key`, `unit`, `place`, `license` and `dice`. A row of `candidates` has a text's `key`,
    `pairs` and the `bounds` of its pieces, with the columns of one sized template.
    """
    n_pieces = F.size("bounds") - 1
    pieces = F.zip_with(
        F.slice("bounds", 1, n_pieces),
        F.slice("bounds", 2, n_pieces),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    ends = F.transform(
        "pieces", lambda at: F.array_repeat(at.start + at.length, at.length)
    )
    runs = F.transform("pieces", lambda piece: _matching_runs_from(piece, min_percent))
    matches = (
        candidates.withColumn("pieces", once(pieces))
        .withColumn("piece_ends", once(F.flatten(ends)))
        .select(
            "key",
            "license",
            F.inline(F.concat(F.flatten(runs), _matching_windows(min_percent))),
        )
        .groupBy("key", "start", "end")
        .agg(
            F.min(F.struct(-F.col("dice"), "license", "unit", "dice", "margin")).alias(
                "best"
            )
        )
        .select(
            "key",
            "start",
            "end",
            "best.license",
            "best.unit",
            "best.dice",
            "best.margin",
        )
    )
    return _drop_overlapping_matches(matches).selectExpr(
        "key", "unit", "start AS place", "license", "dice"
    )


def matches_version(pairs: Column) -> Column:
    return F.isnull("version_bigram") | F.array_contains(pairs, F.col("version_bigram"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` evaluated once, inside a lambda, where no column can hold it."""
    return F.transform(F.array(value), use)[0]


def _slice_bigrams(start: Column, count: Column) -> Column:
    return F.slice("pairs", start + 1, count)


def _shared_bigrams(pairs: Column) -> Column:
    return F.array_intersect(pairs, "template_bigrams")


def _score_span(unit: str, start: Column, end: Column) -> Column:
    """The words from `start` to before `end`; `margin` is the shared less the other bigrams."""
    pairs = _slice_bigrams(start, end - start - 1)
    total = F.size(F.array_distinct(pairs)) + F.col("template_size")
    shared = F.when(matches_version(pairs), F.size(_shared_bigrams(pairs)))
    return _let(
        F.struct(shared.alias("shared"), total.alias("total")),
        lambda counts: F.struct(
            F.lit(unit).alias("unit"),
            start.cast("int").alias("start"),
            end.cast("int").alias("end"),
            (2 * counts.shared / counts.total).alias("dice"),
            (3 * counts.shared - counts.total).alias("margin"),
        ),
    )


def _filter_matches(scored: Column, min_percent: int) -> Column:
    return F.filter(scored, lambda run: run.dice >= min_percent / 100)


def _matching_windows(min_percent: int) -> Column:
    width = F.col("template_pairs")

    def starts_around(pair: Column, place: Column) -> Column:
        first = F.greatest(place - width + 1, F.lit(0))
        last = F.least(place, F.size("pairs") - width)
        return F.when(F.array_contains("anchors", pair), F.sequence(first, last))

    starts = F.array_distinct(
        F.flatten(F.array_compact(F.transform("pairs", starts_around)))
    )
    scored = F.transform(
        starts, lambda start: _score_span("window", start, start + width + 1)
    )
    fits = width <= F.least(F.size("pairs"), F.lit(MAX_WINDOW_PAIRS))
    return F.when(fits, _filter_matches(scored, min_percent)).otherwise(F.array())


def _matching_runs_from(piece: Column, min_percent: int) -> Column:
    """The matching runs that begin with `piece`."""
    start = piece.start

    def within(window: Column) -> Column:
        places = F.transform(
            _shared_bigrams(window), lambda pair: start + F.array_position(window, pair)
        )
        ends = F.array_distinct(
            F.transform(places, lambda place: F.col("piece_ends")[place])
        )
        ends = F.filter(ends, lambda end: end - start - 1 <= F.size(window))
        return _filter_matches(
            F.transform(ends, lambda end: _score_span("run", start, end)), min_percent
        )

    def opened_by(opening: Column) -> Column:
        runs = _let(_slice_bigrams(start, _max_run_length(piece, opening)), within)
        return F.when(F.size(opening) > 0, runs).otherwise(F.array())

    return _let(_shared_bigrams(_slice_bigrams(start, piece.length)), opened_by)


def _max_run_length(piece: Column, opening: Column) -> Column:
    """A number of pairs that no run from `piece`, with the shared bigrams `opening`, need exceed.

    Sizes count distinct bigrams, so a run that repeats itself may be longer than `most_size`. The
    reach doubles until the run is too large, the text ends, or all of `opening` has come again.
    """

    def is_enough(count: Column) -> Column:
        later = _slice_bigrams(
            piece.start + piece.length, F.greatest(count - piece.length, F.lit(0))
        )
        return (
            (piece.start + count >= F.size("pairs"))
            | (
                F.size(F.array_distinct(_slice_bigrams(piece.start, count)))
                > F.col("most_size")
            )
            | (F.size(F.array_except(opening, later)) == 0)
        )

    def doubled(count: Column) -> Column:
        return F.struct(
            (2 * count).alias("count"), is_enough(2 * count).alias("enough")
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_DOUBLINGS),
        doubled(F.col("most_size").cast("int")),
        lambda reach, _: F.when(reach["enough"], reach).otherwise(
            doubled(reach["count"])
        ),
        lambda reach: reach["count"],
    )


def _drop_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Take the runs by falling margin, each unless it overlaps one that was taken.

    The coefficient would not do: the first clauses of a reworded BSD-3 licence may be exactly those
    of BSD-2. Only the runs of one `stretch`, a chain of overlaps, need to meet.
    """
    in_order = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    length = F.col("end") - F.col("start")
    ranked = F.struct(
        -F.col("margin"), length, "license", "start", "end", "dice", "unit"
    )

    def take(taken: Column, run: Column) -> Column:
        overlaps = F.exists(
            taken, lambda other: (other.start < run.end) & (run.start < other.end)
        )
        return F.when(overlaps, taken).otherwise(F.concat(taken, F.array(run)))

    return (
        matches.withColumn("apart", F.col("start") >= reached)
        .withColumn("stretch", F.count_if("apart").over(in_order))
        .groupBy("key", "stretch")
        .agg(F.sort_array(F.collect_list(ranked)).alias("runs"))
        .select("key", F.inline(F.aggregate("runs", F.slice("runs", 1, 1), take)))
    )
