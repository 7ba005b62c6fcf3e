import numpy as np
import pytest

from lexiflow.llm.whitening import eigenvectors, whitened

SCHEMA = "vec_id long, vector array<float>, label int, n string"


def _rows(vectors):
    return [(i, None if v is None else [None if x is None else float(x) for x in v], 0, "x") for i, v in enumerate(vectors)]


def test_eigenvectors_are_exact_with_clusters():
    rng = np.random.default_rng(1)
    turn, _ = np.linalg.qr(rng.normal(size=(24, 24)))
    values = np.sort(np.concatenate([[5, 5, 5], 3 + 1e-9 * np.arange(5), 1 + rng.random(10), [1e-4] * 6]))[::-1]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    np.testing.assert_allclose(found, values, atol=2e-14)
    assert np.abs(vectors.T @ vectors - np.eye(24)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14
    assert np.abs(vectors.T @ matrix @ vectors - np.diag(found)).max() < 1e-14


def test_components_match_a_plain_solution(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(500, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] @ rng.normal(size=(6, 6))).astype(np.float32)
    odd = [None, [], [1, 2, 3], [None] * 6, [float("nan")] * 6, [float("inf"), 0, 0, 0, 0, 0], list(vectors[0]), [3e38] * 6]
    df = spark.createDataFrame(_rows([*vectors, *odd]), SCHEMA).repartition(7)
    found = whitened(df, 4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * np.vstack([vectors, vectors[:1]]).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    assert list(found["vec_id"].unique()) == [*range(500), 506] and set(found["n"]) == {n}
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]
    assert found["deviation"].tolist() == [v for v in deviation for _ in range(4)]
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    z = (x - sums / n) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    w = found["whitened"].to_numpy().reshape(-1, 4)
    w = w * np.sign((w * z).sum(0))
    np.testing.assert_allclose(w, z, atol=1e-8)
    np.testing.assert_allclose(found["explained"][:4], values[::-1][:4] / values.sum(), rtol=1e-10)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-10


@pytest.mark.parametrize("vectors", [[], [None, [float("nan"), 1]], [[1, 2], [1, 2]]])
def test_nothing_to_whiten_gives_no_rows(spark, vectors):
    assert whitened(spark.createDataFrame(_rows(vectors), SCHEMA)).count() == 0


def test_fewer_rows_than_dimensions(spark):
    vectors = np.random.default_rng(3).normal(size=(4, 10))
    found = whitened(spark.createDataFrame(_rows(vectors), SCHEMA)).toPandas()
    assert found["component"].max() == 3 and found["identity_error"].max() < 1e-8
