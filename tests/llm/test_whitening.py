"""Test whitening by contour integration against a dense eigensolver and exact integer arithmetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import whitening
from shelfcast.llm.contour import (
    EigenvalueCounter,
    eigenpairs_in_interval,
    slice_spectrum,
)
from shelfcast.llm.queries import whitening_report
from shelfcast.llm.whitening import fit_whitening, identity_error, whiten
from shelfcast.operators import reduction
from tests.llm.vectors import INVALID_VECTOR_ROWS, create_vectors_df

SPECTRA = {
    "one": [1],
    "flat": [1] * 40,
    "dense": np.linspace(1, 1.2, 64),
    "steep": np.geomspace(1, 1e-9, 30),
    "tied across the cut": [9] * 3 + [5] * 40 + [1] * 5,
    "nearly tied": [2, 1 + 1e-13, 1, 1 - 1e-9, 1 - 1e-5, 0.5],
    "without full rank": [3, 2, 1] + [0] * 50,
    "wide": np.random.default_rng(0).exponential(size=200),
}


def make_matrix_with_spectrum(eigenvalues):
    basis = np.linalg.qr(
        np.random.default_rng(len(eigenvalues)).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    ).Q
    return basis * (np.array(eigenvalues) / sum(eigenvalues)) @ basis.T


@pytest.mark.parametrize("name", SPECTRA)
def test_intervals_contain_all_leading_eigenpairs(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    eigenpairs = [
        eigenpairs_in_interval(matrix, interval)
        for interval in slice_spectrum(matrix, 32)
    ]
    eigenvalues = np.concatenate([pair[0] for pair in eigenpairs])
    eigenvectors = np.hstack([pair[1] for pair in eigenpairs])
    assert len(eigenvalues) >= min(32, np.count_nonzero(SPECTRA[name]))
    np.testing.assert_allclose(
        np.sort(eigenvalues),
        np.linalg.eigvalsh(matrix)[-len(eigenvalues) :],
        rtol=0,
        atol=1e-14,
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=1e-14
    )
    whitening_matrix = eigenvectors / np.sqrt(eigenvalues)
    np.testing.assert_allclose(
        whitening_matrix.T @ matrix @ whitening_matrix,
        np.eye(len(eigenvalues)),
        rtol=0,
        atol=1e-6,
    )


def test_inertia_counts_eigenvalues_above_shift():
    shifts = np.random.default_rng(1).uniform(-0.01, 0.05, 200)
    for matrix in (
        make_matrix_with_spectrum(SPECTRA["wide"]),
        np.diag([0.01, 0.02, 0.02, 0.0]),
    ):
        assert (
            EigenvalueCounter(matrix).above(shifts)
            == (np.linalg.eigvalsh(matrix) > shifts[:, None]).sum(axis=1)
        ).all()


def test_raises_when_subspace_misses_an_eigenpair():
    matrix = make_matrix_with_spectrum(SPECTRA["dense"])
    interval = slice_spectrum(matrix, 8)[0]
    with pytest.raises(ArithmeticError, match=f"of the {interval.inside} eigenvalues"):
        eigenpairs_in_interval(matrix, interval._replace(nearby=interval.inside - 1))


def test_report_matches_dense_solver(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(int) + 1_000_000
    )
    scaled_deviations = len(quantized) * quantized - quantized.sum(axis=0)
    centred = scaled_deviations / len(quantized)
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / len(quantized))
    )
    expected = centred @ eigenvectors[:, :32] / np.sqrt(eigenvalues[:32])

    report = whitening_report(spark, sample_dir).sort("vec_id", "component").toArrow()
    actual = {
        name: report[name].to_numpy().reshape(-1, 32) for name in report.column_names
    }
    assert (actual["vec_id"].T == table["vec_id"].to_numpy()).all() and (
        actual["component"] == np.arange(1, 33)
    ).all()
    assert (actual["n"] == len(quantized)).all() and (
        actual["deviation"].T == (scaled_deviations**2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]),
        expected,
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual["explained"][0], eigenvalues[:32] / eigenvalues.sum(), rtol=1e-12
    )
    assert 0 < actual["identity_error"].max() < 1e-12


def test_drops_invalid_vectors_pads_short_vectors_and_keeps_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(reduction, "FAN_IN", 2)
    dense = np.random.default_rng(2).standard_normal((90, 70)) * np.arange(1, 71)
    rows = [
        *enumerate(dense.tolist()),
        (3, dense[3].tolist()),
        (None, dense[0].tolist()),
        (91, [5.0]),
        (92, []),
    ]
    vectors_df = create_vectors_df(spark, rows + INVALID_VECTOR_ROWS)
    padded = np.array([vector + [0] * (70 - len(vector)) for _, vector in rows])

    model = fit_whitening(vectors_df, components=100)
    np.testing.assert_allclose(
        model.moments.covariance, np.cov(padded.T, bias=True), atol=1e-10
    )
    whitened_df = whiten(vectors_df, model)
    assert sorted(str(row.vec_id) for row in whitened_df.collect()) == sorted(
        str(row[0]) for row in rows
    )
    assert len(model.variances) == 70 and identity_error(whitened_df) < 1e-9


def test_large_constant_offset_does_not_lose_precision(spark):
    base_vectors = np.random.default_rng(3).integers(-3, 4, (64, 5))
    model = fit_whitening(
        create_vectors_df(spark, enumerate((base_vectors + 1e12).tolist()))
    )
    np.testing.assert_allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(base_vectors.T, bias=True))[::-1],
        rtol=1e-12,
    )


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([[0.5, 0.25]] * 3, 0),
        ([[0.5, 0.25, 1.0], [0.25, 0.5, 1.0]], 1),
        ([[], []], 0),
    ],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, components):
    create_vectors_df(spark, [*enumerate(vectors), *INVALID_VECTOR_ROWS]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    report = whitening_report(spark, str(tmp_path))
    assert report.columns == [
        "vec_id",
        "component",
        "n",
        "deviation",
        "whitened",
        "explained",
        "identity_error",
    ]
    assert sorted(row.whitened for row in report.collect()) == pytest.approx(
        [-1, 1] * components
    )


def test_rejects_covariance_too_large_to_collect(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="3 entries"):
        fit_whitening(create_vectors_df(spark, [(1, [1.0, 2.0, 3.0])]))
