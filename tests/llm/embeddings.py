"""Small synthetic embedding tables and a NumPy reference implementation of whitening."""

import math

import numpy as np
import pyarrow as pa

SCHEMA = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))])


def make_embedding_table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_embeddings_df(spark, rows, num_partitions=3):
    return spark.createDataFrame(make_embedding_table(rows)).repartition(num_partitions)


def random_rows(count, dimension, seed=0):
    std_devs = np.linspace(0.1, 0.5, dimension)
    vectors = np.random.default_rng(seed).normal(size=(count, dimension)) * std_devs
    return list(enumerate(vectors.astype(np.float32).tolist()))


def make_invalid_rows(dimension):
    invalid_vectors = [
        [0.5] * (dimension - 1) + [value]
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    return list(enumerate([None, [], [0.5] * (dimension + 1), *invalid_vectors], 10**6))


def is_sound(vector, dimension):
    elements = vector or ()
    return len(elements) == dimension and all(
        c is not None and math.isfinite(c) for c in elements
    )


def assert_whitened_like_numpy(result_df, rows, dimension=64):
    points = {
        vec_id: tuple(math.floor(64 * c) + 1_000_000 for c in vector)
        for vec_id, vector in sorted(rows)
        if is_sound(vector, dimension)
    }
    distinct_points = set(points.values())
    n = len(distinct_points)
    sums = [sum(column) for column in zip(*distinct_points)]
    scaled = {
        point: [n * x - total for x, total in zip(point, sums)]
        for point in distinct_points
    }
    centred = np.array(list(scaled.values())) / n
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    top_k = slice(None, -min(16, dimension) - 1, -1)
    scaled_rows = np.array([scaled[point] for point in points.values()])
    expected = scaled_rows / n @ eigenvectors[:, top_k] / np.sqrt(eigenvalues[top_k])

    table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(expected.shape)
        for name in table.column_names
    }
    assert (actual["vec_id"].T == list(points)).all()
    assert (actual["component"] == np.arange(expected.shape[1]) + 1).all()
    assert (actual["n"] == n).all()
    assert (actual["deviation"].T == np.square(scaled_rows).sum(axis=1)).all()
    assert np.allclose(
        actual["explained"], eigenvalues[top_k] / eigenvalues.sum(), rtol=1e-12, atol=0
    )
    assert actual["identity_error"].min() == actual["identity_error"].max() < 1e-12
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.allclose(actual["whitened"] * signs, expected, rtol=0, atol=1e-10)
