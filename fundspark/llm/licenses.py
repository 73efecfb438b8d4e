"""Licence detection by Dice coefficient over word bigrams, using Spark built-in functions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.functions.values import once
from fundspark.llm.license_runs import find_best_runs, matches_version
from fundspark.llm.license_texts import standard_templates
from fundspark.llm.rows import left_join_as_struct, row_key, text_or_empty
from fundspark.session import pin, checkpoint_with_metrics

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]"
_PARAGRAPH_BREAK = rf"\n{_NON_WORD_PATTERN}*\n"
_SENTENCE_BREAK = r"[.!?]\s+"
# Matches only the copyright prefix and years, since a notice may follow with no delimiter.
_COPYRIGHT_PATTERN = r"(?:copyright|©)(?: \(c\)| ©)? ?[0-9]{4}[-–, 0-9]*"
# Version suffix of a licence name, as in Apache-2.0.
_VERSION_PATTERN = r"-([0-9]+)(?:\.([0-9]+))?(?:-only|-or-later)?\z"
_MAX_BROADCAST_BIGRAMS = 4_000_000
# Anchors are hashed into this many slots, which bounds the IN list for any number of templates.
_ANCHOR_SLOTS = 1 << 20


def create_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build the template DataFrame for `find_licenses` from (licence, text) pairs."""
    templates_json = json.dumps(
        [{"license": name, "text": text} for name, text in templates]
    )
    rows = F.from_json(
        F.lit(templates_json), "array<struct<license: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def find_licenses(
    documents: DataFrame, templates: DataFrame | None = None, min_percent: int = 80
) -> DataFrame:
    """Find the passages that match a licence template.

    Returns `key`, `doc_id`, `unit`, `place`, `license` and `dice`. The passage units are `line`,
    `sentence` (in multi-sentence texts), `paragraph` (if multi-line) and `text` (if
    multi-paragraph), and `place` is the zero-based index. Passages are lowercased and stripped of
    punctuation and copyright years before comparison. Each gets its best template with a Dice
    coefficient of at least `min_percent` percent; ties go to the licence that sorts first.
    Duplicate rows count once. Null or empty texts and empty inputs produce no matches. Texts are
    never truncated, null ids are preserved, and other columns are ignored.

    Every `run` of consecutive lines or sentences is also compared, so a licence is found regardless
    of layout or surrounding text. Short templates are compared with every sliding `window` of the
    same word count, which finds notices inside a sentence. For these two units, `place` is the
    index of the first compared word. Only the best of overlapping runs and windows is returned, and
    those with the same licence and coefficient as one of the text's other passages are dropped.

    `templates` has `license` and `text` columns and defaults to `standard_templates`. If a licence
    name ends in a version that appears in its template, a passage must contain that version too.
    Candidates are pruned by size and by anchor bigram: a passage is only compared with templates
    whose size can reach the threshold, and is skipped if it contains no anchor. Neither filter
    causes false negatives.
    """
    if templates is None:
        templates = create_template_table(documents.sparkSession, standard_templates())
    bucketed_templates = _bucket_templates_by_size(templates, min_percent)
    is_anchor = _build_anchor_predicate(bucketed_templates)
    has_anchor = F.expr(f"exists(pairs, {is_anchor})")
    anchored = _with_bigrams(documents.select("doc_id", "text")).where(has_anchor)
    # Tokenise the corpus once. Only the few texts with enough template overlap are reprocessed.
    candidates = _find_candidate_templates(
        anchored.withColumn("key", once(row_key())), bucketed_templates, is_anchor
    )
    texts = pin(candidates.select("key", "text", "pairs").dropDuplicates(["key"]))
    passages = _with_bigrams(texts.select("key", F.inline(_split_passages())))
    passages = passages.where(has_anchor).withColumn(
        "size_class", _size_bucket(F.col("size"))
    )
    in_bounds = F.col("size").between(F.col("least_size"), F.col("most_size"))
    shared = F.size(F.array_intersect("bigrams", "template_bigrams"))
    dice = 2 * shared / (F.col("size") + F.col("template_size"))
    best = F.col("best")
    passage_matches = (
        passages.join(bucketed_templates, "size_class")
        .withColumn("dice", F.when(in_bounds & matches_version(F.col("bigrams")), dice))
        .where(F.col("dice") >= min_percent / 100)
        .groupBy("key", "unit", "place")
        .agg(F.min(F.struct((-F.col("dice")).alias("loss"), "license")).alias("best"))
        .select(
            "key",
            "key.doc_id",
            "unit",
            "place",
            "best.license",
            (-best["loss"]).alias("dice"),
        )
    )
    runs = find_best_runs(
        _with_boundaries(
            _find_candidate_templates(texts, bucketed_templates, is_anchor)
        ),
        min_percent,
    )
    runs = runs.selectExpr("key", "key.doc_id", "unit", "place", "license", "dice")
    is_run = F.col("unit").isin("run", "window")
    only_runs = F.every(is_run).over(Window.partitionBy("key", "license", "dice"))
    return (
        passage_matches.unionByName(runs)
        .withColumn("new", ~is_run | only_runs)
        .where("new")
        .drop("new")
    )


def with_licenses(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the sorted `licenses`, the `best_license` and its `dice` score to every row.

    Unmatched rows, including those with null or empty text, get an empty array, null and 0.
    Existing columns with these names are overwritten.
    """
    summary = matches.groupBy("key").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.min_by("license", F.struct(-F.col("dice"), "license")).alias("best"),
        F.max("dice").alias("dice"),
    )
    joined, struct_col = left_join_as_struct(documents, summary, row_key())
    return joined.withColumns(
        {
            "licenses": F.coalesce(F.col(struct_col)["licenses"], F.array()),
            "best_license": F.col(struct_col)["best"],
            "dice": F.coalesce(F.col(struct_col)["dice"], F.lit(0.0)),
        }
    ).drop(struct_col)


def _split_passages() -> Column:
    def enumerate_passages(unit: str, texts: Column) -> Column:
        return F.transform(
            texts,
            lambda text, index: F.struct(
                F.lit(unit).alias("unit"), index.alias("place"), text.alias("text")
            ),
        )

    paragraphs = enumerate_passages(
        "paragraph", F.split(text_or_empty(), _PARAGRAPH_BREAK)
    )
    full_text = enumerate_passages("text", F.array(text_or_empty()))
    sentences = enumerate_passages(
        "sentence", F.split(text_or_empty(), _SENTENCE_BREAK)
    )
    return F.concat(
        enumerate_passages("line", F.split(text_or_empty(), "\n")),
        F.when(text_or_empty().rlike(_SENTENCE_BREAK), sentences).otherwise(F.array()),
        F.filter(paragraphs, lambda passage: passage["text"].contains("\n")),
        F.filter(full_text, lambda passage: passage["text"].rlike(_PARAGRAPH_BREAK)),
    )


def _find_candidate_templates(
    texts: DataFrame, bucketed_templates: DataFrame, is_anchor: str
) -> DataFrame:
    """Return one row per (text, template) pair that shares enough bigrams for a possible match."""
    templates = bucketed_templates.where(
        F.col("size_class") == _size_bucket(F.col("least_size"))
    )
    is_first_hit = F.col("anchor") == F.array_min(F.array_intersect("anchors", "hits"))
    shared = F.size(F.array_intersect("pairs", "template_bigrams"))
    return (
        texts.withColumn(
            "hits", once(F.expr(f"array_distinct(filter(pairs, {is_anchor}))"))
        )
        .withColumn("anchor", F.explode("hits"))
        .join(templates.withColumn("anchor", F.explode("anchors")), "anchor")
        .where(
            F.when(is_first_hit & matches_version(F.col("pairs")), shared)
            >= F.col("least_size")
        )
    )


def _with_boundaries(texts: DataFrame) -> DataFrame:
    """Add `bounds`, the word offsets of line and sentence boundaries."""
    n_words = F.size("pairs") + 1

    def is_boundary(position: Column) -> Column:
        is_break = F.col("gaps")[position].rlike(rf"\n|{_SENTENCE_BREAK}")
        return (position == 0) | (position == n_words) | is_break

    with_separators = texts.withColumn(
        "gaps", once(F.split(_normalised_text(), _WORD_PATTERN))
    )
    return with_separators.withColumn(
        "bounds", once(F.filter(F.sequence(F.lit(0), n_words), is_boundary))
    )


def _normalised_text() -> Column:
    cleaned = F.regexp_replace(F.lower(text_or_empty()), _COPYRIGHT_PATTERN, " ")
    return F.replace(cleaned, F.lit("licenc"), F.lit("licens"))


def _with_bigrams(passages: DataFrame) -> DataFrame:
    """Tokenise `text` into `words`, hashed `pairs`, distinct `bigrams` and their count, `size`."""
    return (
        passages.withColumn(
            "words",
            F.array_remove(F.split(_normalised_text(), f"{_NON_WORD_PATTERN}+"), ""),
        )
        .withColumn(
            "pairs",
            once(_map_word_pairs(lambda first, second: F.xxhash64(first, second))),
        )
        .withColumn("bigrams", F.array_distinct("pairs"))
        .withColumn("size", F.size("bigrams").cast("long"))
    )


def _map_word_pairs(func: Callable[[Column, Column], Column]) -> Column:
    n_pairs = F.greatest(F.size("words") - 1, F.lit(0))
    return F.zip_with(F.slice("words", 1, n_pairs), F.slice("words", 2, n_pairs), func)


def _anchor_bigrams(count: Column) -> Column:
    """Return the `count` longest bigrams, since long bigrams are the rarest in ordinary text."""

    def sort_key(first: Column, second: Column) -> Column:
        negative_length = -F.length(F.concat(first, second))
        return F.struct(
            negative_length.alias("shortness"),
            F.xxhash64(first, second).alias("bigram"),
        )

    return F.slice(
        F.sort_array(F.array_distinct(_map_word_pairs(sort_key)))["bigram"], 1, count
    )


def _version_bigram() -> Column:
    """Return the template's (major, minor) bigram, else (preceding word, major), else null."""
    major, minor = (
        F.regexp_extract("license", _VERSION_PATTERN, group) for group in (1, 2)
    )
    major_minor = F.xxhash64(major, minor)
    before_major = F.get("pairs", (F.array_position("words", major) - 2).cast("int"))
    return F.when(F.array_contains("pairs", major_minor), major_minor).otherwise(
        before_major
    )


def _build_anchor_predicate(bucketed_templates: DataFrame) -> str:
    """Build a SQL lambda that matches every template anchor, with few false positives."""
    slots = bucketed_templates.select(F.explode("anchors").alias("anchor")).select(
        F.col("anchor").bitwiseAND(_ANCHOR_SLOTS - 1)
    )
    in_list = ", ".join(str(slot) for (slot,) in slots.distinct().collect()) or "NULL"
    return f"pair -> int(pair & {_ANCHOR_SLOTS - 1}) IN ({in_list})"


def _size_bucket(size: Column) -> Column:
    """Bucket sizes by powers of sqrt(2). Non-nullable, so the join infers no not-null filter."""
    return F.coalesce(F.floor(2 * F.log2(size)), F.lit(-1))


def _bucket_templates_by_size(templates: DataFrame, min_percent: int) -> DataFrame:
    """Explode each template into one row per size bucket in which a passage could match it.

    A matching passage shares at least `least_size` of the template's bigrams. `anchors` holds one
    more bigram than a match can be missing, so every matching passage, and therefore its enclosing
    text, contains at least one anchor (prefix filtering).
    """
    size = F.col("size")
    min_size = F.ceil(size * min_percent / (200 - min_percent))
    max_size = F.floor(size * (200 - min_percent) / min_percent)
    bucketed, metrics = checkpoint_with_metrics(
        _with_bigrams(templates.select("license", "text").dropna())
        .where(size > 0)
        .select(
            "license",
            F.col("bigrams").alias("template_bigrams"),
            size.alias("template_size"),
            F.size("pairs").alias("template_pairs"),
            _version_bigram().alias("version_bigram"),
            min_size.alias("least_size"),
            max_size.alias("most_size"),
            _anchor_bigrams((size - min_size + 1).cast("int")).alias("anchors"),
            F.explode(F.sequence(_size_bucket(min_size), _size_bucket(max_size))).alias(
                "size_class"
            ),
        ),
        bigrams=F.sum("template_size"),
    )
    return (
        F.broadcast(bucketed)
        if (metrics["bigrams"] or 0) <= _MAX_BROADCAST_BIGRAMS
        else bucketed
    )
