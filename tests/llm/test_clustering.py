import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundspark.llm import clustering, queries, vantage_tree
from fundspark.llm.vantage_tree import VantagePointTree
from tests.llm.embeddings import (
    make_embedding_table,
    make_embeddings_df,
    is_sound,
    random_rows,
    make_invalid_rows,
)
from tests.support import get_physical_plan, values

# A coarse grid makes ties, duplicate points and collinear points common.
POINTS = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=40
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nearest(point, centroids):
    """Return the squared distance to the nearest centroid and that centroid's index."""
    return min(
        (sum((x - y) ** 2 for x, y in zip(point, centroid)), index)
        for index, centroid in enumerate(centroids)
    )


def brute_force(rows):
    points = {
        i: [math.floor(64 * x) for x in vector]
        for i, vector in rows
        if is_sound(vector, 64)
    }
    centroids = [points[i] for i in sorted(points, key=lambda i: sha256(f"1:{i}"))[:16]]
    for _ in range(3):
        labels = [nearest(point, centroids)[1] for point in points.values()]
        for cluster in set(labels):
            members = [
                point
                for point, label in zip(points.values(), labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = {i: nearest(point, centroids) for i, point in points.items()}
    inertias = [
        sum(d for d, label in assignments.values() if label == cluster)
        for cluster in range(16)
    ]
    return sorted(
        (i, c, d, inertias[c], sum(inertias), sha256(",".join(map(str, centroids[c]))))
        for i, (d, c) in assignments.items()
    )


@given(
    POINTS, POINTS, st.sampled_from([None, 1, 5]), st.sampled_from([1, 7, 100_000_007])
)
@settings(deadline=None, max_examples=300)
def test_tree_finds_nearest_point_and_breaks_ties_by_index(
    points, vectors, leaf_size, scale
):
    points, vectors = np.array(points) * scale, np.array(vectors) * scale
    actual = VantagePointTree(points, leaf_size).nearest(vectors)
    expected = [nearest(vector, points.tolist()) for vector in vectors.tolist()]
    assert list(zip(actual.distance.tolist(), actual.number.tolist())) == expected


def test_distances_are_compared_exactly_beyond_double_precision():
    offset = 2**30
    actual = VantagePointTree(
        np.array([[offset, 1], [offset, 0], [0, offset]]), 1
    ).nearest(np.zeros((1, 2), int))
    assert (actual.number[0], actual.distance[0]) == (1, offset**2)


def test_tree_prunes_most_distance_computations(monkeypatch):
    monkeypatch.setattr(vantage_tree, "_QUEUE_CELLS", 10_000)
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (1024, 4))
    vectors = centroids + rng.integers(-20, 20, centroids.shape)
    actual = VantagePointTree(centroids).nearest(vectors)
    all_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    assert (actual.number == all_distances.argmin(axis=1)).all()
    assert actual.measured.mean() < 50


@pytest.mark.parametrize("distinct", [5, 120])
def test_query_matches_brute_force(spark, tmp_path, tiny_batches, distinct):
    """Duplicate vectors produce identical initial centroids, so some clusters start out empty."""
    rows = random_rows(distinct, 64)
    rows += [
        *((-i, rows[0][1]) for i in range(1, distinct // 2)),
        *make_invalid_rows(64),
    ]
    pq.write_table(make_embedding_table(rows), tmp_path / "embeddings.parquet")
    assert values(queries.embedding_clusters(spark, str(tmp_path))) == brute_force(rows)


def test_centroids_are_independent_of_partitioning(spark):
    rows = random_rows(200, 5)
    single_partition, multi_partition = (
        clustering.fit_centroids(make_embeddings_df(spark, rows, n), 7, 5, 2)
        for n in (1, 6)
    )
    assert np.array_equal(single_partition.points, multi_partition.points)


def test_update_floors_means_counts_duplicates_and_keeps_empty_clusters(spark):
    df = make_embeddings_df(spark, [(1, [-1 / 64]), (1, [-1 / 64]), (None, [1 / 64])])
    initial = clustering.Centroids(np.array([[0], [0], [99]]), clustering.DEFAULT_GRID)
    updated = clustering.update_centroids(df, initial)
    summary_df = clustering.describe_clusters(
        clustering.with_cluster(df, updated), updated
    )
    assert values(summary_df) == [
        (0, [-1], 2, 0, 1),
        (1, [0], 1, 1, 1),
        (2, [99], 0, 0, 1),
    ]


def test_init_centroids_orders_null_ids_last_and_breaks_ties_by_vector(spark):
    df = make_embeddings_df(spark, [(None, [0.0]), (7, [2.0]), (7, [1.0])])
    assert clustering.init_centroids(df, 5, 1, seed=1).points.tolist() == [
        [64],
        [128],
        [0],
    ]


def test_assignment_avoids_shuffle_and_preserves_other_columns(spark):
    df = spark.createDataFrame(make_embedding_table([(1, [0.0]), (2, [1.0])]))
    clashing_df = df.withColumns(
        {name: F.lit("own") for name in ("result", "Cluster", "digest")}
    )
    assigned_df = clustering.with_cluster(
        clashing_df, clustering.fit_centroids(clashing_df, 1, 1, rounds=9)
    )
    assert "Exchange" not in get_physical_plan(assigned_df)
    actual = values(assigned_df, "result", "digest", "cluster", "distance")
    assert actual == [("own", "own", 0, 1024)] * 2


def test_assignment_returns_no_rows_without_centroids(spark):
    centroids = clustering.fit_centroids(make_embeddings_df(spark, []), 4, 1, rounds=2)
    assert clustering.with_cluster(
        make_embeddings_df(spark, [(1, [0.0])]), centroids
    ).isEmpty()
