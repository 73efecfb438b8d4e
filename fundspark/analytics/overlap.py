"""Find pairs of funds with similar holdings, exactly and without an all-pairs comparison.

This is a prefix-filtered similarity join (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for
Similarity Joins in Data Cleaning", 2006), with weights:

1. Funds with identical portfolios, such as the plans of one scheme, are deduplicated.
2. Each portfolio's most widely held instruments form its suffix, as long as their total weight
   stays below the required overlap. The rest form its prefix. Any qualifying pair must share an
   instrument in both prefixes, so cash and other near-universal holdings never generate candidates.
3. Candidate pairs from the prefix join are pruned if they would miss the threshold even with the
   whole suffix shared. The remaining pairs are verified against their full holdings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.operators.joins import fan_out, lookup
from fundspark.operators.ordering import with_running_total
from fundspark.session import pin

# Instruments with at most this many holders always stay in the prefix: they add few candidate
# pairs and tighten the bound in step 3.
_MAX_RARE_HOLDERS = 64

# Approximate number of rows per tile on each side of the join, for a single join key.
_TILE_ROWS = 1000

# Tolerance for floating-point error and for rounding overlaps to six decimal places.
_EPSILON = 1e-6


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Run a many-to-many join on `key`, salted into tiles of bounded size.

    `count_col` holds the number of right-side rows per key. Adaptive query execution splits keys
    with skewed input, but not keys where only the output is large.
    """
    num_tiles = F.ceil(F.col(count_col) / _TILE_ROWS)

    def add_tile_columns(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return df.select(
            "*",
            F.pmod(F.xxhash64(*df.columns), num_tiles).alias(salt_col),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias(replica_col),
        )

    join_keys = [key, count_col, "left_tile", "right_tile"]
    return add_tile_columns(left, "left_tile", "right_tile").join(
        add_tile_columns(right, "right_tile", "left_tile"), join_keys
    )


def _group_identical_portfolios(positions: DataFrame) -> DataFrame:
    """Group funds with identical holdings, adding `portfolio` (lowest ISIN) and `copies` (count)."""
    digest = (
        F.bit_xor(F.xxhash64(F.lit(seed), "instrument_isin", "weight"))
        for seed in (1, 2)
    )
    funds = positions.groupBy("isin").agg(
        F.struct(*digest).alias("digest"),
        F.count("*").alias("size"),
        F.sum("weight").alias("total"),
    )
    groups = funds.groupBy("digest").agg(
        F.min("isin").alias("portfolio"), F.count("*").alias("copies")
    )
    return lookup(funds, groups, "digest").drop("digest")


def _generate_candidate_pairs(items: DataFrame) -> DataFrame:
    """Return the portfolio pairs that could meet both overlap thresholds, smaller one first."""
    holder_counts = items.groupBy("instrument_isin").agg(F.count("*").alias("holders"))
    frequency_order = [F.desc("holders"), "instrument_isin"]
    prefixes = pin(
        with_running_total(
            lookup(items, holder_counts, "instrument_isin"),
            "so_far",
            F.col("weight"),
            frequency_order,
            ["portfolio"],
        ).where(f"so_far >= needed OR holders <= {_MAX_RARE_HOLDERS}")
    )
    suffix_weights = prefixes.groupBy("portfolio").agg(
        F.expr("min(so_far - weight) AS aside")
    )
    prefix_counts = prefixes.groupBy("instrument_isin").agg(
        F.count("*").alias("keepers")
    )
    shared_items = lookup(
        prefixes, prefix_counts.where("keepers > 1"), "instrument_isin"
    )
    probe_expr = "struct(size, portfolio, weight, needed, aside)"
    probes = lookup(shared_items, suffix_weights, "portfolio")
    left, right = (
        probes.selectExpr("instrument_isin", "keepers", f"{probe_expr} AS {side}")
        for side in ("a", "b")
    )
    return (
        _tiled_join(left, right, "instrument_isin", "keepers")
        .where("a < b")
        .groupBy(
            F.expr("a.portfolio AS portfolio_a"), F.expr("b.portfolio AS portfolio_b")
        )
        .agg(
            F.expr(
                "sum(least(a.weight, b.weight)) + max(greatest(a.aside, b.aside)) AS at_most"
            ),
            F.expr("max(greatest(a.needed, b.needed)) AS needed"),
        )
        .where("at_most >= needed")
        .select("portfolio_a", "portfolio_b")
    )


def _find_qualifying_pairs(
    positions: DataFrame, needed: Column, qualifies: Column
) -> DataFrame:
    """Return the fund pairs whose `shared_instruments`, `overlap` and `sizes` satisfy `qualifies`.

    `needed` is a lower bound on a fund's overlap in any qualifying pair, and may use its `size`.
    """
    positions = pin(positions)
    members = pin(_group_identical_portfolios(positions))
    portfolios = members.where("isin = portfolio")
    items = lookup(positions, portfolios, "isin").select(
        "portfolio",
        "instrument_isin",
        "weight",
        "size",
        (needed - _EPSILON).alias("needed"),
    )
    left, right = (
        items.selectExpr(
            f"portfolio AS portfolio_{side}",
            "instrument_isin",
            f"struct(weight, size) AS {side}",
        )
        for side in ("a", "b")
    )
    cross_pairs = (
        fan_out(pin(_generate_candidate_pairs(items)), left, "portfolio_a")
        .join(right, ["portfolio_b", "instrument_isin"])
        .groupBy("portfolio_a", "portfolio_b")
        .agg(
            F.count("*").alias("shared_instruments"),
            F.expr("sum(least(a.weight, b.weight)) AS overlap"),
            F.expr("max(a.size + b.size) AS sizes"),
        )
    )
    self_pairs = portfolios.where("copies > 1").selectExpr(
        "portfolio AS portfolio_a",
        "portfolio AS portfolio_b",
        "size AS shared_instruments",
        "total AS overlap",
        "2 * size AS sizes",
    )
    pairs = cross_pairs.unionByName(self_pairs).withColumn(
        "overlap", F.round("overlap", 6)
    )
    return _expand_to_fund_pairs(pairs.where(qualifies), members)


def _expand_to_fund_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each qualifying portfolio pair into all pairs of its member funds."""
    members_a = members.selectExpr("portfolio AS portfolio_a", "isin AS one")
    members_b = members.selectExpr(
        "portfolio AS portfolio_b", "isin AS other", "copies"
    )
    group_sizes = members_b.where("other = portfolio_b").drop("other")
    left_expanded = pairs.join(group_sizes, "portfolio_b").join(
        members_a, "portfolio_a"
    )
    return (
        _tiled_join(left_expanded, members_b, "portfolio_b", "copies")
        .where("portfolio_a != portfolio_b OR one < other")
        .withColumns(
            {"isin_a": F.least("one", "other"), "isin_b": F.greatest("one", "other")}
        )
    )


def find_overlapping_funds(
    positions: DataFrame, min_overlap: float = 50.0
) -> DataFrame:
    """Return fund pairs whose overlap (sum of per-instrument min weights) is >= `min_overlap`."""
    return _find_qualifying_pairs(
        positions.select("isin", "instrument_isin", "weight"),
        needed=F.lit(min_overlap),
        qualifies=F.col("overlap") >= min_overlap,
    ).select("isin_a", "isin_b", "shared_instruments", "overlap")


def find_similar_portfolios(
    positions: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Return fund pairs whose instrument sets have Jaccard similarity >= `min_similarity`."""
    similarity = F.expr("shared_instruments / (sizes - shared_instruments)")
    return _find_qualifying_pairs(
        positions.selectExpr("isin", "instrument_isin", "1d AS weight"),
        needed=F.col("size") * min_similarity,
        qualifies=similarity >= min_similarity,
    ).select("isin_a", "isin_b", similarity.alias("similarity"))
