"""Whitened vectors, against floating-point eigenvectors and exact fractions."""

from fractions import Fraction
from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlog.llm import jobs, whitening
from tests.llm.rows import write_tables

ROWS = "vec_id long, embedding array<float>, spans int"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in enumerate(vectors)], ROWS)


def projected(vectors, model):
    rows = vectors.where(whitening.usable(F.col("embedding"))).select(
        "vec_id", whitening.whitened(F.col("embedding"), model).alias("w")
    )
    return {r["vec_id"]: r["w"] for r in rows.collect()}


def test_components_match_a_floating_point_solution(spark):
    chance = np.random.default_rng(4)
    data = (chance.normal(size=(300, 9)) @ chance.normal(size=(9, 9)) + 5).astype(np.float32)
    model = whitening.fit(table(spark, data), components=5)
    steps = np.floor(data.astype(float) * 64)
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    np.testing.assert_allclose(model.variances, values[::-1][:5], rtol=1e-9)
    np.testing.assert_allclose(np.abs(model.components.T @ vectors[:, ::-1][:, :5]), np.eye(5), atol=1e-9)
    found = np.array([w["components"] for _, w in sorted(projected(table(spark, data), model).items())])
    np.testing.assert_allclose(np.cov(found.T, bias=True), np.eye(5), atol=1e-9)


def test_polynomial_is_exact(spark):
    chance = np.random.default_rng(1)
    half = chance.integers(-(10**6), 10**6, size=(7, 5)).astype(object)
    matrix = half @ half.T  # two eigenvalues are zero
    found = whitening.characteristic_polynomial(spark, matrix)
    assert found[:2] == [0, 0] and found[2] and found[7] == 1 and found[6] == -np.trace(matrix)
    # A matrix solves its own characteristic equation.
    total = np.zeros((7, 7), dtype=object)
    for c in reversed(found):
        total = total @ matrix + c * np.eye(7, dtype=int).astype(object)
    assert not total.any()


def test_equal_variances_and_missing_directions(spark):
    corners = [[a, b, 3 * c, 7, a] for a in (0, 1) for b in (0, 2) for c in (0, 1)]
    corners = [[x[0], x[1] / 2, x[2], x[3], 0] for x in corners]  # two equal variances, two constants
    model = whitening.fit(table(spark, corners))
    np.testing.assert_allclose(model.variances, [(1.5 * 64) ** 2, 32**2, 32**2])
    np.testing.assert_allclose(model.components.T @ model.components, np.eye(3), atol=1e-12)


def test_distances_are_exact_for_large_entries(spark):
    data = [[2.0**40, 1.0], [3.0, 0.015], [5.0, -2.0**30]]
    model = whitening.fit(table(spark, data))
    cut = [[floor(64 * Fraction(float(np.float32(x)))) for x in v] for v in data]
    sums = [sum(c) for c in zip(*cut)]
    want = [sum((3 * x - s) ** 2 for x, s in zip(v, sums)) for v in cut]
    for i, w in projected(table(spark, data), model).items():
        assert w["deviation"] == (want[i] if want[i] < 2**63 else None)


def test_odd_rows(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    data = [None, [1, None], [nan, 1], [inf, 1], [1, 2], [1, 2], [2], [], [3, 5]]
    result = jobs.whiten_vectors(spark, write_tables(table(spark, data), str(tmp_path), embeddings=table(spark, data))).collect()
    assert {(r["vec_id"], r["component"]) for r in result} == {(i, c) for i in range(4, 9) for c in (1, 2)}
    assert {r["n"] for r in result} == {5} and {r["identity_error"] for r in result}.pop() < 1e-9
    assert sum({r["explained"] for r in result}) == pytest.approx(1)
    for few in (data[:4], data[4:6]):  # nothing usable, and nothing that varies
        model = whitening.fit(table(spark, few))
        assert model.components.shape[1] == 0 and model.n == len(few) % 4
