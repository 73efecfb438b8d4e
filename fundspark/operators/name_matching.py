"""Find the listed scheme with the most similar name, using an exact set-similarity join.

Names are tokenized into sets of words and compared by Jaccard similarity. Fund names have a small
vocabulary, so one name can meet the threshold against thousands of others. Neither a cross join
nor enumerating only the similar pairs would scale.

Short names are therefore never compared pairwise. Each side generates the token subsets that are
large enough to be the intersection of two similar names, and schemes are pre-aggregated by subset
and token count before the join. A subset's score is a lower bound on the true similarity, with
equality only when the subset is the full intersection. The maximum score is thus the maximum
similarity, and each scheme that reaches it is counted once.

Long names have too many subsets, so pairs that include one are found by prefix filtering: joining
on each name's rarest tokens.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.operators.joins import fan_out, lookup
from fundspark.operators.ordering import latest_per_key
from fundspark.session import pin, default_task_count, run_concurrently

MIN_SIMILARITY = Fraction(3, 4)

_MAX_SUBSETS, _MAX_SHORT_WORDS = 600, 15
_MATCH_COLUMNS = ["words", "shared", "scheme_size", "codes", "least"]


def tokenize_name(column: str) -> Column:
    """Return the sorted, distinct, lower-cased tokens (runs of letters, marks and digits 0-9)."""
    tokens_sql = rf"regexp_extract_all(lower({column}), r'[\p{{L}}\p{{M}}0-9]+', 0)"
    return F.expr(f"sort_array(array_distinct({tokens_sql}))")


def with_closest_scheme(
    df: DataFrame, schemes: DataFrame, min_similarity: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Match each row's `scheme_name` against `schemes`, which has one name per `scheme_code`.

    Adds the highest `similarity` at or above `min_similarity`, the number of codes with that score
    as `tied_codes`, and the smallest of them as `suggested_code` with its `suggested_name`. If
    nothing matches, as for a name with no tokens, `tied_codes` is 0 and the others are null.
    """
    tokens = tokenize_name("scheme_name").alias("words")
    schemes_by_tokens = schemes.groupBy(tokens).agg(
        F.count("*").alias("codes"),
        F.min(F.struct("scheme_code", "scheme_name")).alias("least"),
    )
    queries, candidates = run_concurrently(
        lambda: pin(df.select(tokens).distinct()), lambda: pin(schemes_by_tokens)
    )
    matches = _match_by_subsets(queries, candidates, min_similarity).unionByName(
        _match_by_rare_tokens(queries, candidates, min_similarity)
    )
    scored = (
        matches.withColumn("either", F.expr("size(words) + scheme_size - shared"))
        .where(_meets_threshold_sql("shared", "either", min_similarity))
        .groupBy("words", F.expr("shared / either AS similarity"))
        .agg(*_match_aggregates())
    )
    best_matches = latest_per_key(scored, ["words"], ["similarity"])
    return lookup(
        df.withColumn("words", tokens), best_matches, "words", "left"
    ).selectExpr(
        *df.columns,
        "least.scheme_code AS suggested_code",
        "least.scheme_name AS suggested_name",
        "similarity",
        "coalesce(codes, 0) AS tied_codes",
    )


def _match_aggregates() -> list[Column]:
    return [F.sum("codes").alias("codes"), F.min("least").alias("least")]


def _meets_threshold_sql(numerator: str, denominator: str, threshold: Fraction) -> str:
    return f"({numerator}) * {threshold.denominator} >= ({denominator}) * {threshold.numerator}"


def _max_short_name_tokens(threshold: Fraction) -> int:
    def count_subsets(size: int) -> int:
        return sum(
            math.comb(size, k) for k in range(math.ceil(size * threshold), size + 1)
        )

    return max(
        size
        for size in range(_MAX_SHORT_WORDS + 1)
        if count_subsets(size) <= _MAX_SUBSETS
    )


def _build_subset_masks(spark: SparkSession, threshold: Fraction) -> DataFrame:
    """Build a bitmask for each subset of `size` tokens that is large enough to meet `threshold`.

    The highest set bit of `mask` encodes `size`, and the bits below it select the tokens.
    """
    return (
        spark.range(2, 2 << _max_short_name_tokens(threshold), numPartitions=1)
        .selectExpr(
            "id AS mask", "length(bin(id)) - 1 AS size", "bit_count(id) - 1 AS shared"
        )
        .where(_meets_threshold_sql("shared", "size", threshold))
    )


def _match_by_subsets(
    queries: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Match pairs of short names by joining on their token subsets.

    The broadcast mask table has a few thousand rows regardless of the input size.
    """
    spark = queries.sparkSession
    masks = F.broadcast(_build_subset_masks(spark, threshold))
    subset = F.expr(
        "array_join(filter(words, (word, place) -> getbit(mask, place) = 1), ' ')"
    )

    def expand_subsets(names: DataFrame) -> DataFrame:
        # Repartition before the join multiplies the rows, which AQE cannot anticipate.
        sized = names.repartition(default_task_count(spark), "words").withColumn(
            "size", F.size("words")
        )
        return sized.join(masks, "size").withColumn("subset", subset)

    subset_index = (
        expand_subsets(candidates)
        .groupBy("subset", F.col("size").alias("scheme_size"))
        .agg(*_match_aggregates())
    )
    return lookup(expand_subsets(queries), subset_index, "subset").select(
        *_MATCH_COLUMNS
    )


def _match_by_rare_tokens(
    queries: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Match pairs where either name is long, emitting each once via its rarest shared token."""
    max_short_tokens = _max_short_name_tokens(threshold)
    length_filter = _meets_threshold_sql(
        "size(words)", str(max_short_tokens + 1), threshold
    )
    queries = queries.where(length_filter)
    candidates = candidates.where(length_filter)
    token_counts = (
        candidates.select(F.explode("words").alias("word")).groupBy("word").count()
    )

    def explode_prefix_tokens(names: DataFrame) -> DataFrame:
        name_tokens = lookup(
            names.withColumn("word", F.explode("words")), token_counts, "word", "left"
        )
        rarest_first = F.expr(
            "sort_array(collect_list(struct(count, word))).word AS by_rarity"
        )
        return (
            name_tokens.groupBy(*names.columns)
            .agg(rarest_first)
            .selectExpr("*", "posexplode(by_rarity) AS (rarer, word)")
            .where(
                _meets_threshold_sql("size(words) - rarer", "size(words)", threshold)
            )
        )

    is_long = f"size(words) > {max_short_tokens}"
    query_prefixes = (
        explode_prefix_tokens(queries)
        .selectExpr(
            "*", f"explode(if({is_long}, array(true, false), array(true))) AS is_long"
        )
        .selectExpr("struct(word, is_long) AS key", "words", "by_rarity")
    )
    candidate_prefixes = explode_prefix_tokens(candidates).selectExpr(
        f"struct(word, {is_long} AS is_long) AS key",
        "words AS scheme_words",
        "codes",
        "least",
    )
    return (
        fan_out(
            *run_concurrently(
                lambda: pin(query_prefixes), lambda: pin(candidate_prefixes)
            ),
            "key",
        )
        .withColumn("common", F.array_intersect("by_rarity", "scheme_words"))
        .where("common[0] = key.word")
        .withColumns(
            {"shared": F.size("common"), "scheme_size": F.size("scheme_words")}
        )
        .select(*_MATCH_COLUMNS)
    )
