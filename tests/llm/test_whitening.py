import numpy as np
import pytest

from reviewlens.llm import queries
from reviewlens.llm.whitening import leading_eigenvectors, whiten


@pytest.mark.parametrize("dims,count", [(1, 1), (6, 6), (64, 32), (200, 8)])
def test_eigenvectors_match_a_dense_solver(dims, count):
    rows = np.random.default_rng(dims).standard_normal((4 * dims + 10, dims)) * np.linspace(1, 2, dims)
    matrix = rows.T @ rows
    values, vectors = leading_eigenvectors(lambda x: matrix @ x, dims, count)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-11 * values[0]
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)


def test_equal_and_vanishing_eigenvalues():
    matrix = np.diag([3.0, 3, 3, 1, 1, 0, 0, 0])
    values, _ = leading_eigenvectors(lambda x: matrix @ x, 8, 6)
    assert np.allclose(values, [3, 3, 3, 1, 1, 0], atol=1e-12)


def check(rows, vectors, components):
    """Compare whitened rows with a dense eigendecomposition; signs are free."""
    x = np.array(list(vectors.values()), float)
    away = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(away.T @ away / len(x))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    want = away @ directions / np.sqrt(values)
    got = np.zeros_like(want)
    at = {vec_id: i for i, vec_id in enumerate(vectors)}
    for r in rows:
        got[at[r["vec_id"]], r["component"] - 1] = r["whitened"]
        assert r["n"] == len(x) and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / np.square(away).sum() * len(x), rel=1e-9)
    assert len(rows) == want.size
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-6)


def test_whitened_rows(spark):
    draw = np.random.default_rng(3)
    vectors = {i: [int(v) for v in 1_000_000 + draw.integers(-99, 99, 5) * [1, 2, 3, 4, 5]] for i in range(300)}
    odd = [(900, None), (901, []), (902, [1, None, 2, 3, 4]), (903, [7, 7])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, vector array<long>").withColumn("component", df_null())
    rows = whiten(df, 3).collect()
    check(rows, vectors, 3)
    total = np.sum(list(vectors.values()), axis=0)
    assert all(r["deviation"] == np.square(300 * np.array(vectors[r["vec_id"]]) - total).sum() for r in rows)


def df_null():
    from pyspark.sql import functions as F
    return F.lit(None).cast("string")


def test_without_variance_there_are_no_coordinates(spark):
    schema = "vec_id long, vector array<long>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], schema)).count() == 0
    assert {r["component"] for r in whiten(spark.createDataFrame([(1, [5, 1]), (2, [5, 3]), (None, [5, 8])], schema)).collect()} == {1}


def test_whitened_table(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    vectors = {r["vec_id"]: list(np.floor(np.array(r["embedding"], float) * 64) + 1_000_000) for r in stored}
    check(queries.whitened_vectors(spark, sf0001).collect(), vectors, 32)
