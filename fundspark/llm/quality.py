"""Quality rules in built-in functions: measures of each text, and lines that a host repeats."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.functions.values import once
from fundspark.llm.rows import (
    left_join_as_struct,
    row_key,
    unique_column_name,
    text_or_empty,
)
from fundspark.session import pin

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """The limits of `judge_quality`."""

    # A text fails with fewer words, or with more of its words in repeated three-word windows.
    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is a host's boilerplate if it is in more of the host's documents than this,
    max_line_documents: int = 20
    # or, once it is in `min_line_documents`, in more than this share of them.
    max_line_percent: int = 50
    min_line_documents: int = 5
    # A text that loses lines is depleted if it keeps fewer words, or a smaller share, than this.
    min_words_left: int = 15
    min_percent_left: int = 30


def evaluate_quality(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Every row with its measures, its `clean_text` without boilerplate, and the verdict.

    Beside the columns of `with_measures`, it adds `base_failed` (too short or too repetitive),
    `n_removed_lines`, `n_removed_words`, `depleted`, and `kept` (neither failed nor depleted).
    Texts pass a shuffle only if a text column is selected.

    A null or empty text has no words and fails; any other is measured whole, and a value exactly
    at a limit passes. Rows without a host share one. Rows that share an id, or have none, count as
    one document, but each is returned and judged on its own text. Columns named like the added
    ones are replaced, and an empty table gives no rows.
    """
    host = F.col(host) if isinstance(host, str) else host
    key = unique_column_name(documents, "hosted_key")
    keyed = documents.withColumn(key, row_key().withField("host", F.xxhash64(host)))
    losses = _find_boilerplate(keyed.select(F.col(key).alias("key"), "text"), rules)
    joined, name = left_join_as_struct(with_quality_metrics(keyed), losses, F.col(key))

    positions = F.coalesce(F.col(name)["positions"], F.array())
    n_words = F.col("n_words")
    n_lost = F.coalesce(F.col(name)["n_words"], F.lit(0))
    n_left = n_words - n_lost
    failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (n_lost > 0) & (
        (n_left < rules.min_words_left)
        | (100 * n_left < rules.min_percent_left * n_words)
    )
    return joined.withColumns(
        {
            "base_failed": failed,
            "n_removed_lines": F.size(positions).cast("long"),
            "n_removed_words": n_lost,
            "depleted": depleted,
            "kept": ~failed & ~depleted,
            "clean_text": _drop_lines_at(text_or_empty(), positions),
        }
    ).drop(key, name)


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add five counts to each row, without a shuffle. All are 0 for a null or empty text.

    `n_words` and `word_chars` count what lies between ASCII white space, `n_symbols` markup signs,
    `n_dup_lines` lines with a word that equal an earlier line, and `n_repeat_words` the words
    inside three-word windows that the text has more than once.
    """
    words, windows, found = (
        unique_column_name(documents, name) for name in ("words", "windows", "found")
    )
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(F.col(windows)),
    }
    return (
        documents.withColumn(words, _words(text))
        .withColumn(windows, _sorted_trigrams(F.col(words)))
        .withColumn(
            found,
            once(F.struct(*(count.alias(name) for name, count in counts.items()))),
        )
        .withColumns({name: F.col(found)[name].cast("long") for name in counts})
        .drop(words, windows, found)
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _WHITESPACE_PATTERN), "")


def _sorted_trigrams(words: Column) -> Column:
    """Each three-word window with its place, sorted so that equal windows are neighbours."""
    n_windows = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = [
        F.slice(words, first, n_windows).alias(name)
        for first, name in enumerate("abc", 1)
    ]
    places = F.slice(F.sequence(F.lit(0), n_windows), 1, n_windows).alias("place")
    return F.sort_array(F.arrays_zip(*shifted, places))


def _count_repeated_trigram_words(windows: Column) -> Column:
    def covered(one: Column, other: Column) -> Column:
        are_equal = (
            (one["c"] == other["c"])
            & (one["b"] == other["b"])
            & (one["a"] == other["a"])
        )
        places = [
            window["place"] + step for window in (one, other) for step in range(3)
        ]
        return F.when(are_equal, F.array(*places))

    repeats = F.zip_with(windows, F.slice(windows, 2, F.size(windows)), covered)
    return F.size(F.array_distinct(F.flatten(F.array_compact(repeats))))


def _find_boilerplate(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Per `key` that has boilerplate, the `positions` of those lines and their `n_words`.

    Lines are compared in lower case, whatever their spacing and their numbers.
    """
    split = texts.select(
        "key", F.posexplode(F.split(text_or_empty(), "\n")).alias("position", "line")
    )
    normalised = _words(F.regexp_replace(F.lower("line"), "[0-9]+", "0"))
    lines = pin(
        split.withColumn("words", normalised).select(
            "key.*",
            "position",
            F.xxhash64("words").alias("line"),
            F.size("words").alias("n_words"),
        )
    )
    worded = lines.where("n_words > 0")
    n_documents = F.count_distinct(F.struct("doc_id"))
    host_sizes = (
        lines.where("position = 0").groupBy("host").agg(n_documents.alias("host_size"))
    )
    found_in = F.col("found_in")
    repeated = (
        worded.groupBy("host", "line")
        .agg(n_documents.alias("found_in"))
        .where(found_in >= min(rules.min_line_documents, rules.max_line_documents + 1))
    )
    is_frequent = (found_in > rules.max_line_documents) | (
        100 * found_in > rules.max_line_percent * F.col("host_size")
    )
    # Each join is between stored tables, a shape in which adaptive execution splits hot keys.
    frequent = pin(pin(repeated).join(pin(host_sizes), "host").where(is_frequent))
    lost = F.col("lost")
    return (
        worded.join(frequent, ["host", "line"], "left_semi")
        .groupBy(F.struct("doc_id", "digest", "host").alias("key"))
        .agg(F.collect_set(F.struct("position", "n_words")).alias("lost"))
        .select(
            "key",
            lost["position"].alias("positions"),
            F.aggregate(lost["n_words"], F.expr("0L"), lambda a, b: a + b).alias(
                "n_words"
            ),
        )
    )


def _drop_lines_at(text: Column, positions: Column) -> Column:
    """Linear in the lines: kept positions are marked, and the marks sorted back into line order."""
    lines = F.split(text, "\n")

    def marked(places: Column, is_kept: bool) -> Column:
        kept = F.lit(is_kept).alias("kept")
        return F.transform(places, lambda place: F.struct(place.alias("place"), kept))

    staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    marks = F.sort_array(F.concat(marked(staying, True), marked(positions, False)))
    return F.array_join(
        F.zip_with(lines, marks, lambda line, m: F.when(m["kept"], line)), "\n"
    )
