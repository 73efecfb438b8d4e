"""Link the similar members of each group without materializing all of its pairs.

Each member is first compared with its group's pivot. Members that match form the core and need no
comparison with each other. Non-core members are compared with each other and with the core in
tiles of bounded size, and each tile emits only a spanning forest. The resulting connected
components are the same as those of an all-pairs comparison.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.llm.arrays import iter_values
from fundspark.session import pin

# Takes two lists of features and returns a boolean matrix marking the similar pairs.
Comparator = Callable[[list[bytes], list[bytes]], np.ndarray]

_BLOCK_BYTES = 1 << 22


@dataclass(frozen=True)
class Groups:
    """Groups whose members have been compared with their pivots.

    `members` holds `group`, `doc_id`, `pivot` and `in_core` for every non-pivot member. `shapes`
    holds the member and block counts of the groups that have non-core members.
    """

    members: DataFrame
    shapes: DataFrame
    features: DataFrame
    are_similar: Comparator

    def where(self, condition: Column) -> "Groups":
        return replace(self, shapes=self.shapes.where(condition))

    def open_members(self) -> DataFrame:
        """Return the members of groups that have non-core members, joined with `shapes`."""
        return self.members.join(self.shapes, "group")

    def open_pairs(self) -> float:
        """Estimate the number of pairwise comparisons the tiles would perform."""
        n_pairs = F.col("n_rest").cast("double") * F.col("n_members")
        return self.shapes.agg(F.sum(n_pairs)).first()[0] or 0.0

    def core_links(self) -> DataFrame:
        return self.members.where("in_core").select("doc_id", "pivot")

    def tile_links(self) -> DataFrame:
        """Return links among non-core members, and between non-core and core members."""
        rest_blocks, core_blocks, block = map(
            F.col, ["rest_blocks", "core_blocks", "block"]
        )
        id_hash = F.xxhash64("doc_id")
        in_core = F.col("in_core")
        block_index = F.when(
            in_core, rest_blocks + F.pmod(id_hash, core_blocks)
        ).otherwise(F.pmod(id_hash, rest_blocks))
        n_blocks_to_compare = rest_blocks + F.when(in_core, 0).otherwise(core_blocks)
        return (
            self.where(F.col("n_members") > 1)
            .open_members()
            .withColumn("block", block_index)
            .join(self.features, "doc_id")
            .withColumn(
                "other", F.explode(F.sequence(F.lit(0), n_blocks_to_compare - 1))
            )
            .select(
                "group",
                F.least(block, "other").alias("row_block"),
                F.greatest(block, "other").alias("column_block"),
                "block",
                "doc_id",
                "feature",
            )
            .groupBy("group", "row_block", "column_block")
            .applyInArrow(
                _make_tile_linker(self.are_similar), "doc_id long, partner long"
            )
        )


def compare_with_pivots(
    members: DataFrame, features: DataFrame, are_similar: Comparator, block_rows: int
) -> Groups:
    """Split each group into core and non-core members by comparing them with the pivot.

    `members` has `group`, `doc_id` and `pivot`; `features` has `doc_id` and a binary `feature`.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                iter_values(batch["feature"]), iter_values(batch["pivot_feature"])
            )
            in_core = pa.array(
                [are_similar([a], [b]).item() for a, b in pairs], pa.bool_()
            )
            yield batch.select(["doc_id", "pivot", "n_bytes"]).append_column(
                "in_core", in_core
            )

    non_pivots = members.where("doc_id <> pivot").select("group", "doc_id", "pivot")
    comparisons = (
        non_pivots.select("doc_id", "pivot")
        .distinct()
        .join(features, "doc_id")
        .join(features.toDF("pivot", "pivot_feature"), "pivot")
        .withColumn("n_bytes", F.length("feature"))
        .mapInArrow(
            compare_batches, "doc_id long, pivot long, n_bytes int, in_core boolean"
        )
    )
    flagged_members = pin(non_pivots.join(comparisons, ["doc_id", "pivot"]))

    def count_blocks(condition: Column) -> Column:
        block_fraction = F.greatest(
            F.lit(1 / block_rows), F.col("n_bytes") / _BLOCK_BYTES
        )
        return F.ceil(F.sum(F.when(condition, block_fraction).otherwise(0)))

    in_core = F.col("in_core")
    shapes = flagged_members.groupBy("group").agg(
        F.count("*").alias("n_members"),
        F.count_if(~in_core).alias("n_rest"),
        count_blocks(~in_core).alias("rest_blocks"),
        count_blocks(in_core).alias("core_blocks"),
    )
    return Groups(
        flagged_members, pin(shapes.where("n_rest > 0")), features, are_similar
    )


def _make_tile_linker(are_similar: Comparator):
    def link_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        blocks = tile["block"].to_numpy()
        rows = np.flatnonzero(blocks == tile["row_block"][0].as_py())
        columns = np.flatnonzero(blocks == tile["column_block"][0].as_py())
        links = []
        if len(rows) and len(columns):
            features = tile["feature"].to_pylist()
            matches = are_similar(
                [features[i] for i in rows], [features[i] for i in columns]
            )
            links = [
                (ids[rows[i]], ids[columns[j]]) for i, j in _spanning_forest(matches)
            ]
        edges = np.array(
            [link for link in links if link[0] != link[1]], np.int64
        ).reshape(-1, 2)
        return pa.table(list(edges.T.copy()), ["doc_id", "partner"])

    return link_tile


def _spanning_forest(matches: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the (row, column) edges of a spanning forest of the bipartite graph `matches`."""
    labels = np.arange(matches.shape[1])
    for row in np.flatnonzero(matches.any(axis=1)):
        neighbours = np.flatnonzero(matches[row])
        neighbour_labels, first_indices = np.unique(
            labels[neighbours], return_index=True
        )
        yield from ((row, column) for column in neighbours[first_indices])
        labels[np.isin(labels, neighbour_labels)] = neighbour_labels[0]
