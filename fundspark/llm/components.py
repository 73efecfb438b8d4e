"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.operators.joins import lookup
from fundspark.session import pin


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with `component`, its smallest reachable node.

    Minimum neighbours are aggregated and joined back, so no task holds a full adjacency list. Each
    iteration is materialised, and the iteration count is roughly logarithmic in the node count.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = pin(edges.where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = pin(_small_star(_large_star(edges)))
    roots_df = edges.select("low", "low").distinct()
    return edges.union(roots_df).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup(
        edges, _min_neighbours(edges).toDF("low", "least"), "low", "left"
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = lookup(edges, _min_neighbours(edges), "high")
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees_df.where("is_high = 1 AND n > 1").isEmpty()
