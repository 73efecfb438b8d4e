"""Quantise embeddings to an integer grid, so sums and distances are exact and order-independent.

Embedding operators take a DataFrame with a `vec_id` column and a numeric array column `embedding`.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class QuantisationGrid:
    """Quantises each element c, cast to double, to the integer floor(`scale` * c) + `offset`."""

    scale: int = 64
    offset: int = 0

    def points(self, vectors: pa.Array, dimension: int) -> np.ndarray:
        """Quantise valid vectors (see `is_sound`) into an int64 matrix with one row per vector.

        Raises `OverflowError` if an element is so large that a squared distance could overflow.
        """
        quantised = np.floor(
            vectors.flatten().to_numpy().astype(np.float64) * self.scale
        )
        if np.abs(quantised).max(initial=0) > math.isqrt((2**63 - 1) // dimension) // 2:
            raise OverflowError(
                f"an embedding is too large for a grid of scale {self.scale}"
            )
        return quantised.astype(np.int64).reshape(-1, dimension) + self.offset


DEFAULT_GRID = QuantisationGrid()


def is_sound(dimension: int | None = None) -> Column:
    """Check that `embedding` is non-empty, all finite and, if given, of length `dimension`."""
    # array_contains returns null rather than false if the array contains a null, so the null-safe
    # comparison also rejects null elements.
    is_valid = F.expr(
        """array_contains(embedding, float('NaN')) <=> false
           AND array_min(embedding) > double('-inf') AND array_max(embedding) < double('inf')"""
    )
    return (
        is_valid
        if dimension is None
        else (F.array_size("embedding") == dimension) & is_valid
    )


def infer_dimension(embeddings: DataFrame) -> int | None:
    """Return the most common valid vector length (the larger on a tie), or None if none is valid."""
    by_length = embeddings.where(is_sound()).groupBy(
        F.array_size("embedding").alias("length")
    )
    most_common = by_length.count().orderBy(F.desc("count"), F.desc("length")).first()
    return most_common["length"] if most_common else None


def share[T](spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast `model` with its class definitions and return a loader for tasks to call."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(broadcast.value)


def sum_over_batches(
    vectors: DataFrame,
    batch_fn: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, ...],
    exact: bool,
) -> np.ndarray:
    """Sum the arrays that `batch_fn` returns for each Arrow batch of the single-column `vectors`.

    Each task pre-aggregates its batches and Spark sums the partial results element-wise, so the
    driver collects one array of `shape` regardless of the task count. If `exact` is true,
    `batch_fn` must return integers and the result holds Python integers.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64 if exact else np.float64)
        for batch in batches:
            total += batch_fn(batch.column(0))
        indices = np.flatnonzero(total)
        yield pa.record_batch([indices, total.ravel()[indices]], ["cell", "value"])

    value_col = F.col("value").cast("decimal(28)" if exact else "double")
    partial_sums = vectors.mapInArrow(
        sum_partition, f"cell long, value {'long' if exact else 'double'}"
    )
    indices, values = (
        partial_sums.groupBy("cell").agg(F.sum(value_col)).toArrow().columns
    )
    total = np.zeros(math.prod(shape), object if exact else np.float64)
    total[indices.to_numpy()] = (
        list(map(int, values.to_pylist())) if exact else values.to_numpy()
    )
    return total.reshape(shape)
