"""Whitening against numpy's own decomposition, with vectors that need every digit."""

import numpy as np
from pyspark.sql import functions as F

from shoprec.llm import whitening


def frame(spark, vectors, entry="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], f"vec_id long, x array<{entry}>")


def test_components_match_a_full_decomposition(spark):
    pick = np.random.default_rng(3)
    x = np.floor(pick.normal(size=(500, 7)) @ np.diag([900, 500, 90, 40, 9, 3, 1]) @ pick.normal(size=(7, 7))) + 100_000
    rows = frame(spark, x.astype(int).tolist(), "long").repartition(5)
    found = whitening.moments(rows, "x")
    assert found.n == 500 and found.sums == x.sum(axis=0).astype(int).tolist()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    model = whitening.fit(found, 7)
    assert np.allclose(model.eigenvalues, values[::-1], rtol=1e-9)
    assert np.allclose(np.abs((model.components * vectors[:, ::-1]).sum(axis=0)), 1, atol=1e-9)
    w = np.array([r.w for r in rows.select(whitening.whitened(F.col("x"), model).alias("w")).collect()])
    assert np.allclose(w.T @ w / 500, np.eye(7), atol=1e-7)
    got = {r.vec_id: r.d for r in rows.select("vec_id", whitening.squared_deviation(F.col("x"), found).alias("d")).collect()}
    whole = x.astype(int)
    assert [got[i] for i in range(500)] == ((500 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_lower_rank_gives_fewer_components(spark):
    flat = [[float(i), 2.0 * i, 5.0] for i in range(20)]
    found = whitening.moments(frame(spark, flat), "x")
    model = whitening.fit(found, 3)
    assert model.components.shape == (3, 1)
    assert np.allclose(np.abs(model.components[:, 0]), np.array([1, 2, 0]) / np.sqrt(5))
    same = whitening.fit(whitening.moments(frame(spark, [[1.0, 2.0]] * 3), "x"), 2)
    assert same.components.shape == (2, 0)


def test_only_finite_vectors_of_the_usual_length_count(spark):
    odd = [[1.0, 2.0], [3.0, 5.0], [2.0, 9.0], None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [], [4.0]]
    rows = frame(spark, odd)
    found = whitening.moments(rows, "x")
    assert found.n == 3 and found.sums == [6.0, 16.0]
    assert sorted(r.vec_id for r in whitening.fitting(rows, "x", found).collect()) == [0, 1, 2]
    none = whitening.moments(frame(spark, [None]), "x")
    assert none.n == 0 and not whitening.fitting(rows.filter("x is null"), "x", none).collect()
    assert whitening.fit(none, 8).components.shape == (0, 0)


def test_deviation_beyond_64_bits_is_null(spark):
    rows = frame(spark, [[0], [4 << 30], [4 << 30]], "long")
    got = rows.select("vec_id", whitening.squared_deviation(F.col("x"), whitening.moments(rows, "x")).alias("d")).collect()
    assert [r.d for r in got] == [None] * 3
