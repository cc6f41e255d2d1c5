"""Test whitening against a reference eigendecomposition on synthetic vectors and the sample table."""

import numpy as np
import pytest

from foldwise.llm import jobs
from foldwise.llm.subspace import leading_eigenpairs
from foldwise.llm.whitening import fit_whitening
from foldwise.sources.outputs import create_summary_df
from tests.support import assert_close

SPECTRA = {
    "flat": np.linspace(1.1, 0.9, 300),
    "steep": 0.5 ** np.arange(60.0),
    "power law": 1 / np.arange(1.0, 400),
    "spike": np.r_[1e6, np.linspace(2, 1, 99)],
    "wide cluster": np.r_[1 + np.arange(60.0)[::-1] * 1e-7, np.full(60, 0.5)],
    "all equal": np.ones(50),
    "rank two": np.r_[3.0, 1, np.zeros(70)],
    "narrow": np.array([2.0, 1]),
}


def make_matrix_with_spectrum(spectrum: np.ndarray) -> np.ndarray:
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2)).Q
    return basis * spectrum @ basis.T


@pytest.mark.parametrize("name", SPECTRA)
def test_subspace_iteration_converges_to_leading_eigenpairs(name):
    spectrum = SPECTRA[name]
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    result = leading_eigenpairs(
        lambda block: matrix @ block, len(spectrum), 4, 1e-13, max_passes=150
    )
    np.testing.assert_allclose(result.values, spectrum[:4], rtol=1e-9, atol=1e-13)
    assert (
        np.linalg.norm(
            matrix @ result.vectors - result.vectors * result.values, axis=0
        ).max()
        < 2e-13 * spectrum[0]
    )
    assert_close(result.vectors.T @ result.vectors, np.eye(len(result.values)))


def test_filter_converges_faster_than_power_iteration_and_raises_at_max_passes():
    spectrum = SPECTRA["flat"]
    matrix = make_matrix_with_spectrum(SPECTRA["flat"])
    power_iteration_passes = np.log(1e-13) / np.log(spectrum[24] / spectrum[3])
    assert (
        leading_eigenpairs(lambda block: matrix @ block, 300, 4, 1e-13, 500).passes
        < power_iteration_passes / 20
    )
    with pytest.raises(RuntimeError, match="residual"):
        leading_eigenpairs(lambda block: matrix @ block, 300, 4, 1e-13, 5)


def test_whitened_embeddings_match_reference_eigendecomposition(spark, tables):
    embeddings = tables.read("embeddings").sort_values("vec_id")
    x = np.floor(256 * np.stack(embeddings.embedding).astype(float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, ddof=0))
    expected = (
        (x - distinct.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )

    actual = (
        jobs.whitened_embeddings(spark, tables.folder)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    whitened = actual.whitened.to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-9
    )
    assert list(actual.vec_id[::4]) == list(embeddings.vec_id) and set(actual.n) == {
        len(distinct)
    }
    assert list(actual.deviation[::4]) == list(
        np.square(len(distinct) * x - distinct.sum(axis=0)).sum(axis=1)
    )
    assert_close(actual.explained[:4], eigenvalues[:-5:-1] / eigenvalues.sum())
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-12


def test_handles_edge_case_vectors_column_collisions_and_empty_input(spark):
    offset = 1e9
    valid_vectors = [
        [offset, 1.0, 0.0],
        [offset + 2, 1.0],
        [offset + 2, 1.0],
        [offset + 4, 7.0, 0.0],
    ]
    invalid_vectors = [None, [1.0, None], [float("nan")], [1.0, float("-inf")]]
    rows = [
        (None, vector, "old", "x", "y") for vector in valid_vectors + invalid_vectors
    ]
    df = create_summary_df(
        spark,
        rows,
        "id long, `a.b` array<double>, whitened string, vector string, _computed string",
    )
    model = fit_whitening(df, "a.b", components=4)
    result = model.transform(df, "a.b")
    whitened = [row.whitened for row in result.collect()]
    assert result.columns == df.columns and whitened[4:] == [None] * 4
    assert (model.n, len(model.variances)) == (4, 2)
    assert_close(np.cov(np.transpose(whitened[:4]), ddof=0), np.eye(2))
    assert whitened[1] == whitened[2] and model.explained.sum() == pytest.approx(1)

    for small_df in (df.limit(0), df.limit(1)):
        empty_model = fit_whitening(small_df, "a.b")
        assert [
            row.whitened for row in empty_model.transform(df.limit(1), "a.b").collect()
        ] == [[]]
    assert model.transform(df.limit(0), "a.b").collect() == []
