"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing.

By Sylvester's law of inertia, V - sI = LDLᵀ has as many positive pivots in D as V has eigenvalues
above s. Bisection on that count isolates each eigenvalue in an interval, Rayleigh quotient
iteration converges within the interval, and two more counts certify which eigenvalue was found.
"""

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Near-zero pivots are clamped to this magnitude, equivalent to a negligible increase in the shift.
_MIN_PIVOT = 1e-290
_MAX_STEPS = 120


@dataclass(frozen=True)
class Eigenpair:
    """An eigenvalue and its unit eigenvector, with the residual norm and iteration count."""

    value: float
    vector: np.ndarray
    residual: float
    steps: int


@dataclass(frozen=True)
class SpectrumSlice:
    """The interval (`low`, `high`] of a spectrum, with the eigenvalue count above each bound."""

    low: float
    high: float
    above_low: int
    above_high: int

    @property
    def middle(self) -> float:
        return (self.low + self.high) / 2


class InertiaCounter:
    """Counts the eigenvalues above a shift for a symmetric matrix with norm at most 1.

    The matrix is first reduced to tridiagonal form by Householder reflections. Shifts preserve that
    form, so LDLᵀ gives the correct count in linear time without pivoting.
    """

    def __init__(self, matrix: np.ndarray):
        reduced = matrix.copy()
        for row in range(len(reduced) - 2):
            off_diagonal = reduced[row, row + 1 :]
            submatrix = reduced[row + 1 :, row + 1 :]
            signed_norm = np.copysign(np.linalg.norm(off_diagonal), off_diagonal[0])
            if abs(signed_norm) > _EPSILON**2:
                reflector = off_diagonal.copy()
                reflector[0] += signed_norm
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = 2 * np.outer(
                    reflector, product - (reflector @ product) * reflector
                )
                submatrix -= update + update.T
                off_diagonal[0] = -signed_norm
        self._rows = list(
            zip(np.diag(reduced).tolist(), [0.0, *np.diag(reduced, 1).tolist()])
        )

    def above(self, shift: float) -> int:
        """Count the positive pivots in the LDLᵀ factorization of the shifted matrix."""
        pivot, n_positive = 1.0, 0
        for diagonal, off_diagonal in self._rows:
            pivot = diagonal - shift - off_diagonal * off_diagonal / pivot
            if abs(pivot) < _MIN_PIVOT:
                pivot = -_MIN_PIVOT
            n_positive += pivot > 0
        return n_positive

    def halve(self, interval: SpectrumSlice, k: int) -> SpectrumSlice:
        """Bisect `interval` and return the half containing the `k`-th largest eigenvalue."""
        count = self.above(interval.middle)
        if count >= k:
            return SpectrumSlice(
                interval.middle, interval.high, count, interval.above_high
            )
        return SpectrumSlice(interval.low, interval.middle, interval.above_low, count)

    def certifies(self, k: int, low: float, high: float) -> bool:
        """Return whether the `k`-th largest eigenvalue lies between `low` and `high`."""
        return self.above(high) < k <= self.above(low)


def leading_eigenpairs(covariance: np.ndarray, count: int) -> list[Eigenpair]:
    """Return up to `count` eigenpairs by descending eigenvalue, omitting numerically zero ones.

    Repeated eigenvalues get orthogonal eigenvectors. Each vector's sign is chosen so that its
    largest-magnitude entry is positive.
    """
    norm = float(np.abs(covariance).sum(axis=1).max(initial=0))
    if norm == 0:
        return []
    matrix = (covariance + covariance.T) / (2 * norm)
    inertia = InertiaCounter(matrix)
    tol = 8 * len(matrix) * _EPSILON
    zero_threshold = 8 * tol
    rank = inertia.above(zero_threshold)
    eigenpairs = []
    for k in range(1, min(count, rank) + 1):
        interval = SpectrumSlice(zero_threshold, 1 + tol, rank, 0)
        while (
            interval.above_low - interval.above_high > 1
            and interval.high - interval.low > tol / 8
        ):
            interval = inertia.halve(interval, k)
        eigenpairs.append(
            _rayleigh_quotient_iteration(matrix, inertia, interval, eigenpairs, tol)
        )
    return [
        Eigenpair(p.value * norm, p.vector, p.residual * norm, p.steps)
        for p in eigenpairs
    ]


def _rayleigh_quotient_iteration(
    matrix: np.ndarray,
    inertia: InertiaCounter,
    interval: SpectrumSlice,
    prev_pairs: list[Eigenpair],
    tol: float,
) -> Eigenpair:
    """Compute the next eigenpair after `prev_pairs`, whose eigenvalue lies in `interval`.

    A Rayleigh quotient outside the interval would converge to a neighbouring eigenvalue, so the
    midpoint is used as the shift instead. The interval is bisected at each step, so this fallback
    shift also converges. Iteration stops after two consecutive certified steps.

    Eigenvalues within `tol` of each other may be found in either order. One skipped for that reason
    lies at most `max_drift` above the interval and is treated as belonging to it.
    """
    k, dim = len(prev_pairs) + 1, len(matrix)
    prev_vectors = np.array([pair.vector for pair in prev_pairs]).reshape(-1, dim)
    rng = np.random.default_rng(k)
    vector = rng.standard_normal(dim)
    shift = interval.middle
    was_certified = False
    max_drift, shift_offset = (k + 1) * tol, 0.0
    for step in range(1, _MAX_STEPS + 1):
        vector = _solve_shifted(matrix, shift, tol / 4, vector)
        for _ in range(2):
            vector -= prev_vectors.T @ (prev_vectors @ vector)
            vector /= np.linalg.norm(vector)
        product = matrix @ vector
        value = float(vector @ product)
        residual = product - value * vector
        # Ignore components along previous eigenvectors: iterating cannot fix their rounding error.
        is_converged = (
            np.linalg.norm(residual - prev_vectors.T @ (prev_vectors @ residual)) <= tol
        )
        is_certified = is_converged and inertia.certifies(
            k, value - max_drift, value + tol
        )
        if is_certified and was_certified:
            signed_vector = vector * np.sign(max(vector, key=abs))
            return Eigenpair(
                value, signed_vector, float(np.linalg.norm(residual)), step
            )
        if is_converged and not is_certified:
            # Converged to a neighbour. Restart, alternating shifts in and just above the interval.
            vector = rng.standard_normal(dim)
            shift_offset = 0.0 if shift_offset else rng.uniform(0, max_drift)
        is_in_range = is_certified or interval.low < value <= interval.high + max_drift
        shift = value if is_in_range else interval.middle + shift_offset
        interval = inertia.halve(interval, k)
        was_certified = is_certified
    raise ArithmeticError(f"eigenpair {k} was not certified within {_MAX_STEPS} steps")


def _solve_shifted(
    matrix: np.ndarray, shift: float, perturbation: float, rhs: np.ndarray
) -> np.ndarray:
    """Solve the shifted linear system, perturbing the shift to avoid an exactly singular matrix."""
    try:
        return np.linalg.solve(
            matrix - (shift + perturbation) * np.eye(len(matrix)), rhs
        )
    except np.linalg.LinAlgError:
        return _solve_shifted(matrix, shift + perturbation / 2, perturbation, rhs)
