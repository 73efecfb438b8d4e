import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from fundspark.llm import queries
from fundspark.llm.spectrum import InertiaCounter, leading_eigenpairs
from fundspark.llm.whitening import ExactMean, fit_whitening, apply_whitening
from tests.llm.corpus import collect_records
from tests.llm.embeddings import (
    assert_whitened_like_numpy,
    make_embedding_table,
    make_embeddings_df,
    random_rows,
    make_invalid_rows,
)

# Sample from a small set so that eigenvalues repeat, differ only by rounding error, or are zero.
SPECTRA = st.lists(
    st.sampled_from([0, 1e-8, 0.5, 1, 1 + 1e-15, 1 + 3e-14, 1 + 1e-12, 1 + 1e-7, 2, 7]),
    min_size=1,
    max_size=24,
)


def make_matrix_with_spectrum(spectrum, seed):
    """Build a symmetric matrix. Seed 0 keeps it diagonal, so shifts can hit eigenvalues exactly."""
    size = len(spectrum)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    return (
        rotation @ np.diag(spectrum) @ rotation.T
        if seed
        else np.diag(np.array(spectrum, float))
    )


@given(SPECTRA, st.integers(0, 5), st.sampled_from([-0.3, 0.01, 0.07, 0.15, 0.5, 0.9]))
@settings(deadline=None)
def test_inertia_counts_eigenvalues_above_shift(spectrum, seed, shift):
    inertia = InertiaCounter(make_matrix_with_spectrum(spectrum, seed) / 10)
    assert inertia.above(shift) == sum(value / 10 > shift for value in spectrum)


@given(SPECTRA, st.integers(0, 5), st.sampled_from([1e-30, 1, 1e30]))
@settings(deadline=None, max_examples=300)
def test_eigenpairs_are_accurate_for_repeated_clustered_and_zero_eigenvalues(
    spectrum, seed, scale
):
    matrix = make_matrix_with_spectrum(spectrum, seed)
    pairs = leading_eigenpairs(matrix * scale, 16)
    eigenvalues = np.array([pair.value for pair in pairs]) / scale
    eigenvectors = np.array([pair.vector for pair in pairs]).reshape(-1, len(matrix)).T
    assert eigenvalues == pytest.approx(
        sorted(filter(None, spectrum), reverse=True)[:16], abs=1e-10
    )
    assert np.allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(pairs)), rtol=0, atol=1e-14
    )
    assert np.allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=1e-10
    )


def test_tightly_clustered_eigenvalues_are_all_certified():
    for seed, gap in enumerate(np.geomspace(1e-15, 1e-12, 400), 1):
        spectrum = 1 + gap * np.arange(8)
        eigenvalues = [
            pair.value
            for pair in leading_eigenpairs(make_matrix_with_spectrum(spectrum, seed), 8)
        ]
        assert eigenvalues == pytest.approx(spectrum[::-1], rel=1e-12)


def test_iteration_converges_to_machine_precision_in_few_steps():
    pairs = leading_eigenpairs(
        make_matrix_with_spectrum(np.linspace(60, 70, 64), seed=1), 16
    )
    assert np.median([pair.steps for pair in pairs]) <= 6
    assert max(pair.residual / pair.value for pair in pairs) < 1e-14


def test_adjacent_eigenvalue_is_not_certified():
    inertia = InertiaCounter(make_matrix_with_spectrum([0.3, 0.2, 0.1], seed=1))
    assert [inertia.certifies(rank, 0.19, 0.21) for rank in (1, 2, 3)] == [
        False,
        True,
        False,
    ]


@pytest.mark.parametrize("dimension", [3, 20])
def test_query_matches_numpy_and_counts_duplicates_once(
    spark, tmp_path, tiny_batches, dimension
):
    rows = random_rows(60, dimension)
    duplicates = [(1000 + i, rows[0][1]) for i in range(30)]
    rows += [*duplicates, *make_invalid_rows(dimension)]
    pq.write_table(make_embedding_table(rows), tmp_path / "embeddings.parquet")
    result_df = queries.whitened_embeddings(spark, str(tmp_path))
    assert_whitened_like_numpy(result_df, rows, dimension)
    assert [dtype for _, dtype in result_df.dtypes][:4] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


def test_coplanar_points_with_equal_variances_yield_two_components(spark):
    corners = [[x, y, 3.0] for x in (0.0, 1.0) for y in (0.0, 1.0)]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(corners), (0, corners[0]), (None, corners[1])]
    )
    model = fit_whitening(embeddings_df, n_components=16)
    assert (model.mean.n, model.explained) == (4, pytest.approx([0.5, 0.5]))

    clashing_df = embeddings_df.withColumns(
        {name: F.lit("own") for name in ("result", "Whitened", "cell")}
    )
    rows = collect_records(apply_whitening(clashing_df, model))
    assert [np.square(row["whitened"]).sum() for row in rows] == pytest.approx([2] * 6)
    assert {(row["result"], row["cell"], row["deviation"]) for row in rows} == {
        ("own", "own", 2 * (4 * 32) ** 2)
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]])
def test_fewer_than_two_distinct_points_yield_no_components(spark, rows):
    embeddings_df = make_embeddings_df(spark, rows)
    model = fit_whitening(embeddings_df, n_components=2)
    assert (model.explained, model.identity_error) == ([], 0)
    actual = [
        (row["whitened"], row["deviation"])
        for row in collect_records(apply_whitening(embeddings_df, model))
    ]
    assert actual == [([], 0) for _, vector in rows if vector]


def test_deviation_is_exact_within_int64_and_null_on_overflow():
    mean = ExactMean(1, np.array([0]), np.array([0]))
    int64_max_sqrt = 3_037_000_499
    points = np.array([[int64_max_sqrt], [int64_max_sqrt + 1], [2**32], [2**40]])
    assert mean.deviations(points).to_pylist() == [int64_max_sqrt**2, None, None, None]


def test_rejects_value_too_large_for_exact_sums(spark):
    with pytest.raises(PythonException, match="too large for a grid"):
        fit_whitening(make_embeddings_df(spark, [(1, [1e30])]), n_components=1)
