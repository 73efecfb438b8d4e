"""K-means clustering of embeddings in exact integers, so results do not depend on partitioning.

Each iteration builds a vantage-point tree over the centroids and broadcasts it. Tasks assign their
vectors locally and emit one partial sum per cluster, so vectors are never shuffled and skewed
cluster sizes add no cost.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.llm.rows import unique_column_name
from fundspark.llm.vantage_tree import VantagePointTree
from fundspark.llm.vectors import (
    DEFAULT_GRID,
    QuantisationGrid,
    is_sound,
    share,
    sum_over_batches,
)


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids quantised to `grid`. Row i of `points` is the centroid of cluster i."""

    points: np.ndarray
    grid: QuantisationGrid

    @property
    def dimension(self) -> int:
        return self.points.shape[1]

    def as_table(self, spark: SparkSession) -> DataFrame:
        cluster_ids = pa.array(range(len(self.points)), pa.int32())
        points = pa.array(self.points.tolist(), pa.list_(pa.int64()))
        return spark.createDataFrame(
            pa.table({"cluster": cluster_ids, "centroid": points})
        )


def init_centroids(
    embeddings: DataFrame,
    n_clusters: int,
    dimension: int,
    seed: int,
    grid: QuantisationGrid = DEFAULT_GRID,
) -> Centroids:
    """Select the first `n_clusters` vectors, ordered by the SHA-256 of `<seed>:<vec_id>`.

    Null ids sort last, and duplicate ids are ordered by vector. If there are fewer than
    `n_clusters` valid vectors, each one becomes a centroid.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    hashed_df = embeddings.where(is_sound(dimension)).select(
        digest.alias("digest"), "embedding"
    )
    sample = (
        hashed_df.orderBy(F.asc_nulls_last("digest"), "embedding")
        .limit(n_clusters)
        .toArrow()
    )
    return Centroids(grid.points(sample["embedding"].combine_chunks(), dimension), grid)


def update_centroids(embeddings: DataFrame, centroids: Centroids) -> Centroids:
    """Run one k-means iteration, moving each centroid to the floored mean of its vectors.

    Empty clusters keep their current centroid.
    """
    (n_clusters, dimension), grid = centroids.points.shape, centroids.grid
    get_tree = share(embeddings.sparkSession, VantagePointTree(centroids.points))

    def compute_sums_and_counts(vectors: pa.Array) -> np.ndarray:
        points = grid.points(vectors, dimension)
        cluster_ids = get_tree().nearest(points).number
        sums = np.zeros((n_clusters, dimension), np.int64)
        np.add.at(sums, cluster_ids, points)
        return np.column_stack([sums, np.bincount(cluster_ids, minlength=n_clusters)])

    valid_df = embeddings.where(is_sound(dimension)).select("embedding")
    totals = sum_over_batches(
        valid_df, compute_sums_and_counts, (n_clusters, dimension + 1), exact=True
    )
    sums, counts = totals[:, :-1], totals[:, -1:]
    new_points = np.where(counts > 0, sums // np.maximum(counts, 1), centroids.points)
    return replace(centroids, points=new_points.astype(np.int64))


def fit_centroids(
    embeddings: DataFrame,
    n_clusters: int,
    dimension: int,
    rounds: int,
    seed: int = 1,
    grid: QuantisationGrid = DEFAULT_GRID,
) -> Centroids:
    """Initialise the centroids and run up to `rounds` full iterations, stopping on convergence.

    Vectors that are null, do not match `dimension`, or contain a null or non-finite value are
    skipped. Duplicate rows each count, other columns are ignored, and empty input returns no
    centroids.
    """
    centroids = init_centroids(embeddings, n_clusters, dimension, seed, grid)
    for _ in range(rounds if len(centroids.points) else 0):
        previous = centroids
        centroids = update_centroids(embeddings, centroids)
        if np.array_equal(previous.points, centroids.points):
            break
    return centroids


def with_cluster(embeddings: DataFrame, centroids: Centroids) -> DataFrame:
    """Return the rows with a valid vector, adding the nearest `cluster` and squared `distance`.

    Ties go to the lowest cluster id. Duplicate rows and null ids are kept, and existing `cluster`
    and `distance` columns are overwritten. Returns no rows if there are no centroids.
    """
    dimension = centroids.dimension
    grid = centroids.grid
    get_tree = share(embeddings.sparkSession, VantagePointTree(centroids.points))

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def assign_cluster(vectors: pa.Array) -> pa.Array:
        nearest = get_tree().nearest(grid.points(vectors, dimension))
        columns = [nearest.number.astype(np.int32), nearest.distance]
        return pa.StructArray.from_arrays(columns, ["cluster", "distance"])

    result_col = unique_column_name(embeddings, "result")
    return (
        embeddings.where(is_sound(dimension) & F.lit(len(centroids.points) > 0))
        .withColumn(result_col, assign_cluster("embedding"))
        .withColumns(
            {name: F.col(result_col)[name] for name in ("cluster", "distance")}
        )
        .drop(result_col)
    )


def describe_clusters(assignments: DataFrame, centroids: Centroids) -> DataFrame:
    """Return one row per `cluster`, including empty ones, with its `centroid` and `size`.

    `cluster_inertia` is the within-cluster sum of squared distances, and `inertia` is the total
    over all clusters.
    """
    stats_df = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("cluster_inertia")
    )
    return (
        centroids.as_table(assignments.sparkSession)
        .join(stats_df, "cluster", "left")
        .fillna(0, ["size", "cluster_inertia"])
        .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    )
