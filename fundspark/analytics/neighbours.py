"""Approximate nearest neighbour search over funds by correlation of weekly returns.

Once return vectors are mean-centred and L2-normalised, their dot product is their correlation.
The search uses an inverted file (IVF) index: each fund is assigned to the cell of its nearest
pivot fund and is compared only with the funds in its nearest cells. Correlations are exact, but
neighbours in unprobed cells are missed. The number of cells to probe depends on how funds cluster,
so it is calibrated on each run: a sample of funds is searched by brute force, and the probe count
is set high enough to recall nearly all of their true neighbours.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.values import date_literal, once
from fundspark.operators.joins import lookup
from fundspark.operators.ordering import get_max_date
from fundspark.session import empty_dataframe, pin, checkpoint_with_metrics

WEEKS = 52

# A neighbour counts as a hit if its correlation is at most this far below the true k-th best.
TOLERANCE = 0.01
# The probe count is chosen to reach this recall on the calibration sample.
TARGET_RECALL = 0.95
_CALIBRATION_FUNDS = 512
_CALIBRATION_NEIGHBOURS = 32

# Approximate number of query funds, and of indexed funds, that a task compares at a time.
_BLOCK_ROWS = 4096


def build_weekly_profiles(series: DataFrame) -> DataFrame:
    """Build a unit vector `profile` from each fund's weekly returns over the last year.

    Funds with less than a year of history or with constant returns are excluded.
    """
    positive_prices = series.where("nav > 0")
    days_ago = F.datediff(
        date_literal(get_max_date(positive_prices, "nav_date")), "nav_date"
    )
    weekly_closes = positive_prices.groupBy(
        "isin", F.least(F.floor(days_ago / 7), F.lit(WEEKS)).alias("weeks_ago")
    ).agg(F.max_by("nav", "nav_date").alias("nav"))
    prev_nav = F.lag("nav").over(
        Window.partitionBy("isin").orderBy(F.desc("weeks_ago"))
    )
    return (
        weekly_closes.withColumn("change", F.col("nav") / prev_nav - 1)
        .groupBy("isin")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(weeks_ago, change))) AS changes"
            ),
            F.expr(f"sum(change) / {WEEKS} AS mean"),
        )
        .where(f"map_contains_key(changes, {WEEKS})")
        .withColumn(
            "moves",
            once(
                F.expr(
                    f"transform(sequence(0, {WEEKS - 1}), w -> coalesce(changes[w], 0) - mean)"
                )
            ),
        )
        .where("array_min(moves) < array_max(moves)")
        .withColumn(
            "norm",
            once(F.expr("sqrt(aggregate(moves, 0d, (total, x) -> total + x * x))")),
        )
        .selectExpr("isin", "transform(moves, x -> x / norm) AS profile")
    )


def _sample_profiles(
    profiles: DataFrame, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ISINs and profiles of `size` funds, sampled deterministically by hash."""
    sample = profiles.orderBy(F.xxhash64(F.lit(seed), "isin")).limit(size).toArrow()
    return sample["isin"].to_numpy(), np.stack(sample["profile"].to_numpy())


def _nearest_cells(pivots: np.ndarray, num_probes: int) -> Column:
    """Return the indices of the `num_probes` pivots nearest to `profile`, nearest first."""

    @F.pandas_udf("array<int>")
    def rank_pivots(vectors: pd.Series) -> pd.Series:
        chunks = np.array_split(np.stack(vectors), math.ceil(len(vectors) / 256))
        orders = (
            (-chunk @ pivots.T).argsort(axis=1, kind="stable") for chunk in chunks
        )
        return pd.Series(
            [row for order in orders for row in order[:, :num_probes].astype(np.int32)]
        )

    return rank_pivots("profile")


def plan_search(profiles: DataFrame, num_funds: int, k: int) -> tuple[np.ndarray, int]:
    """Return the pivots and the number of cells each fund must probe.

    Uses sqrt(`num_funds`) pivots, which take 13 MB for a billion funds. Randomly sampled pivots
    follow the density of the data, which balances the cell sizes.
    """
    pivots = _sample_profiles(profiles, math.isqrt(num_funds), seed=0)[1]
    pivots = pivots[np.unique(pivots.round(6), axis=0, return_index=True)[1]]
    query_isins, queries = _sample_profiles(profiles, _CALIBRATION_FUNDS, seed=1)
    top_n = max(_CALIBRATION_NEIGHBOURS, k)

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = queries @ np.stack(batch["profile"]).T
            self_idx = pd.Index(query_isins).get_indexer(batch["isin"])
            scores[self_idx[self_idx >= 0], self_idx >= 0] = -np.inf
            top_idx = np.argpartition(-scores, min(top_n, len(batch)) - 1, axis=1)[
                :, :top_n
            ]
            yield pd.DataFrame(
                {
                    "trial": np.arange(len(queries)).repeat(top_idx.shape[1]),
                    "cell": batch["cell"].to_numpy()[top_idx.ravel()],
                    "score": np.take_along_axis(scores, top_idx, axis=1).ravel(),
                }
            ).query("score >= -2")

    rank_window = Window.partitionBy("trial").orderBy(F.desc("score"), "cell")
    ground_truth = (
        profiles.withColumn("cell", _nearest_cells(pivots, 1)[0])
        .mapInPandas(search_batches, "trial long, cell int, score double")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .toArrow()
        .to_pandas()
    )
    probes_needed = [1]
    for query_idx, matches in ground_truth.groupby("trial"):
        hit_cells = matches.cell[
            matches.score >= matches.score.nlargest(k).min() - TOLERANCE
        ]
        cell_ranks = (-pivots @ queries[query_idx]).argsort(kind="stable").argsort() + 1
        probes_needed.extend(np.sort(cell_ranks[hit_cells])[:k])
    # Every cell contains its pivot, so probing `k + 1` cells always yields enough neighbours.
    num_probes = max(
        k + 1, int(np.quantile(probes_needed, TARGET_RECALL, method="higher"))
    )
    return pivots, min(num_probes, len(pivots))


def _build_search_blocks(assignments: DataFrame, k: int) -> DataFrame:
    """Group each cell's query funds with its indexed funds in blocks of bounded size."""
    # Funds with identical profiles are interchangeable as neighbours, so indexing only `k + 1` of
    # them loses nothing and stops duplicates from skewing a cell. All of them are still queried.
    profile_hash = F.expr("xxhash64(transform(profile, x -> rint(x * 1e6) + 0d))")
    indexed = assignments.selectExpr(
        "isin", "profile", "cells[0] AS cell", "true AS is_filed"
    )
    # Cap duplicates within salted buckets first, so they are never all shuffled to one task.
    for salt_buckets in (256, 1):
        dedup_window = Window.partitionBy(
            profile_hash, F.pmod(F.xxhash64("isin"), F.lit(salt_buckets))
        )
        numbered = indexed.withColumn(
            "copy", F.row_number().over(dedup_window.orderBy("isin"))
        )
        indexed = numbered.where(F.col("copy") <= k + 1).drop("copy")
    queries = assignments.selectExpr(
        "isin", "profile", "explode(cells) AS cell", "false AS is_filed"
    )
    combined = indexed.unionByName(queries)
    block_counts = combined.groupBy("cell").agg(
        F.expr(f"ceil(count_if(is_filed) / {_BLOCK_ROWS}) AS filed_blocks"),
        F.expr(f"ceil(count_if(NOT is_filed) / {_BLOCK_ROWS}) AS search_blocks"),
    )
    return (
        lookup(combined, block_counts.where("filed_blocks > 0"), "cell")
        .selectExpr(
            "*",
            "pmod(xxhash64(isin), if(is_filed, filed_blocks, search_blocks)) AS own",
            "explode(sequence(0, if(is_filed, search_blocks, filed_blocks) - 1)) AS other",
        )
        .selectExpr(
            *combined.columns,
            "if(is_filed, own, other) AS filed_block",
            "if(is_filed, other, own) AS search_block",
        )
    )


def find_nearest_neighbours(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return each fund's approximate top `k` neighbours by `correlation`."""
    schema = "isin string, neighbour_isin string, correlation double"
    profiles, metrics = checkpoint_with_metrics(profiles, funds=F.count("*"))
    if not metrics["funds"]:
        return empty_dataframe(profiles.sparkSession, schema)
    pivots, num_probes = plan_search(profiles, metrics["funds"], k)
    assignments = pin(profiles.withColumn("cells", _nearest_cells(pivots, num_probes)))

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(block["profile"])
        isins = block["isin"].to_numpy()
        indexed_rows = np.flatnonzero(block["is_filed"])
        query_rows = np.flatnonzero(~block["is_filed"])
        scores = vectors[query_rows] @ vectors[indexed_rows].T
        # Take one extra candidate, since a fund may match itself.
        top_n = min(k + 1, len(indexed_rows))
        top_idx = np.argpartition(-scores, top_n - 1, axis=1)[:, :top_n]
        return pd.DataFrame(
            {
                "isin": isins[query_rows].repeat(top_n),
                "neighbour_isin": isins[indexed_rows[top_idx.ravel()]],
                "correlation": np.take_along_axis(scores, top_idx, axis=1)
                .ravel()
                .clip(-1, 1),
            }
        )

    rank_window = Window.partitionBy("isin").orderBy(
        F.desc("correlation"), "neighbour_isin"
    )
    return (
        _build_search_blocks(assignments, k)
        .groupBy("cell", "filed_block", "search_block")
        .applyInPandas(search_block, schema)
        .where("isin != neighbour_isin")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= k)
        .drop("place")
    )
