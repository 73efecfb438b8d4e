"""PCA whitening: project embeddings onto their top principal components, scaled to unit variance.

The model is fitted on the distinct points of a `QuantisationGrid`, so duplicate vectors carry no
extra weight. Only aggregates are collected to the driver, and their size depends on the dimension
alone. The `spectrum` module then computes the components.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.llm.rows import unique_column_name
from fundspark.llm.spectrum import leading_eigenpairs
from fundspark.llm.vectors import (
    DEFAULT_GRID,
    QuantisationGrid,
    is_sound,
    share,
    sum_over_batches,
    infer_dimension,
)
from fundspark.session import pin, pin_scope


@dataclass(frozen=True)
class ExactMean:
    """The exact mean of `n` points, represented as `whole` + `remainder` / `n`."""

    n: int
    whole: np.ndarray
    remainder: np.ndarray

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Subtract the mean, integer part first, to preserve precision for points far from 0."""
        return (points - self.whole) - self.remainder / max(self.n, 1)

    def deviations(self, points: np.ndarray) -> pa.Array:
        """Return n^2 times each point's squared distance from the mean; null on int64 overflow."""
        int_values = np.square(self.n * (points - self.whole) - self.remainder).sum(
            axis=1
        )
        float_estimates = np.square(self.n * self.centred(points)).sum(axis=1)
        return pa.array(
            int_values, mask=(int_values < 0) | (float_estimates > 1.5 * 2**63)
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform.

    `components` holds one unit eigenvector per column, and `variances` holds their eigenvalues in
    descending order. `identity_error` is the maximum absolute difference between the covariance of
    the whitened training points and the identity matrix.
    """

    grid: QuantisationGrid
    mean: ExactMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def dimension(self) -> int:
        return len(self.components)

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def apply(self, points: np.ndarray) -> np.ndarray:
        return self.mean.centred(points) @ (self.components / np.sqrt(self.variances))


def fit_whitening(
    embeddings: DataFrame,
    n_components: int,
    grid: QuantisationGrid = DEFAULT_GRID,
    dimension: int | None = None,
) -> WhiteningModel:
    """Fit a model on the distinct quantised `embeddings`, using population covariance (divisor n).

    Vectors are skipped if they are null or empty, contain a null or non-finite element, or do not
    match `dimension` (by default the most common length). IDs and other columns are ignored. The
    model has fewer than `n_components` if the covariance has lower rank, and none for empty input
    or a single point. Components with equal variance form an arbitrary orthogonal basis.
    """
    dim = dimension or infer_dimension(embeddings) or 1

    @F.arrow_udf("binary")
    def pack_points(vectors: pa.Array) -> pa.Array:
        buffer = pa.py_buffer(
            (grid.points(vectors, dim) - grid.offset).astype("<i4").tobytes()
        )
        packed = pa.Array.from_buffers(pa.binary(4 * dim), len(vectors), [None, buffer])
        return packed.cast(pa.binary())

    def unpack_points(batch: pa.Array) -> np.ndarray:
        values = np.frombuffer(b"".join(batch.to_pylist()), "<i4")
        return values.astype(np.int64).reshape(-1, dim) + grid.offset

    def sum_and_count(batch: pa.Array) -> np.ndarray:
        return np.append(unpack_points(batch).sum(axis=0), len(batch))

    with pin_scope(embeddings.sparkSession):
        points_df = pin(
            embeddings.where(is_sound(dim)).select(pack_points("embedding")).distinct()
        )
        *sums, n = sum_over_batches(points_df, sum_and_count, (dim + 1,), exact=True)
        mean = ExactMean(
            n, *np.array([divmod(total, max(n, 1)) for total in sums], np.int64).T
        )
        covariance = _compute_covariance(
            points_df, lambda batch: mean.centred(unpack_points(batch)), dim, n
        )
        eigenpairs = leading_eigenpairs(covariance, n_components)
        model = WhiteningModel(
            grid,
            mean,
            components=np.array([pair.vector for pair in eigenpairs])
            .reshape(-1, dim)
            .T,
            variances=np.array([pair.value for pair in eigenpairs]),
            total_variance=float(np.trace(covariance)),
        )
        whitened_cov = _compute_covariance(
            points_df,
            lambda batch: model.apply(unpack_points(batch)),
            len(eigenpairs),
            n,
        )
    return replace(
        model,
        identity_error=float(
            np.abs(whitened_cov - np.eye(len(eigenpairs))).max(initial=0)
        ),
    )


def apply_whitening(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add `whitened` and `deviation` to the rows with a valid vector of the model's dimension.

    `whitened` has one value per component; see `ExactMean.deviations` for `deviation`. Existing
    columns with those names are overwritten. Rows with any other vector are dropped, but duplicate
    rows and rows without an ID are kept.
    """
    load_model = share(embeddings.sparkSession, model)

    @F.arrow_udf("struct<whitened: array<double>, deviation: long>")
    def whiten(vectors: pa.Array) -> pa.Array:
        local_model = load_model()
        points = local_model.grid.points(vectors, local_model.dimension)
        offsets = np.arange(len(points) + 1, dtype=np.int32) * len(
            local_model.variances
        )
        whitened = pa.ListArray.from_arrays(offsets, local_model.apply(points).ravel())
        columns = [whitened, local_model.mean.deviations(points)]
        return pa.StructArray.from_arrays(columns, ["whitened", "deviation"])

    result_col = unique_column_name(embeddings, "result")
    return (
        embeddings.where(is_sound(model.dimension))
        .withColumn(result_col, whiten("embedding"))
        .withColumns(
            {name: F.col(result_col)[name] for name in ("whitened", "deviation")}
        )
        .drop(result_col)
    )


def _compute_covariance(
    points_df: DataFrame, centre_fn: Callable[[pa.Array], np.ndarray], dim: int, n: int
) -> np.ndarray:
    def compute_scatter_matrix(batch: pa.Array) -> np.ndarray:
        centred = centre_fn(batch)
        return centred.T @ centred

    return sum_over_batches(
        points_df, compute_scatter_matrix, (dim, dim), exact=False
    ) / max(n, 1)
