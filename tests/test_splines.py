"""Regression splines: planted kinks, an exact fit against NumPy, and the price model's laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators.splines import Hinge, fit_splines, term_values
from tablelearn.plans.home_splines import home_mars


def planted(n=3000, seed=1):
    draw = np.random.default_rng(seed)
    x = np.round(draw.uniform(0, 100, (n, 3)), 1)
    y = 5 + 3 * np.maximum(0, x[:, 0] - 40) - 0.05 * np.maximum(0, 60 - x[:, 1]) * np.maximum(0, x[:, 0] - 40)
    return x, y + draw.normal(0, 1, n)


def test_finds_planted_kinks_and_interaction(spark):
    x, y = planted()
    rows = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)] + [(1.0, None, 2.0, None)], "a double, b double, c double, y double")
    model = fit_splines(rows, ["a", "b", "c"], F.col("y"))
    knots = {(h.column, round(h.knot, -1)) for t in model.terms for h in t}
    assert (0, 40.0) in knots and (1, 60.0) in knots
    strongest = {h.column for t, rise in zip(model.terms, model.gcv_increase) for h in t if rise > 1}
    assert strongest <= {0, 1}
    error = rows.where("y is not null").agg(F.avg((F.col("y") - model.prediction()) ** 2)).first()[0]
    assert error < 1.5
    assert all(b <= a * (1 + 1e-9) for a, b in zip(model.history, model.history[1:]))
    # the weights and the criterion are those of least squares on the chosen terms
    basis = np.column_stack([term_values(x, t, np.ones(3)) for t in model.terms])
    weights, rss, *_ = np.linalg.lstsq(basis, y, rcond=None)
    assert np.allclose(basis @ weights, basis @ model.coefficients, atol=1e-4)
    used = len(model.terms) + 3 * (len(model.terms) - 1) / 2
    assert model.gcv == pytest.approx(rss[0] / len(y) / (1 - used / len(y)) ** 2, rel=1e-6)


def test_first_pair_is_the_best_of_all_knots(spark):
    draw = np.random.default_rng(2)
    x = draw.integers(0, 12, (200, 2)).astype(float)
    y = np.abs(x[:, 1] - 7) + 0.1 * x[:, 0] + draw.normal(0, 0.3, 200)
    rows = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, y double")
    model = fit_splines(rows, ["a", "b"], F.col("y"), max_terms=3)

    def error(v, t):
        basis = np.column_stack([term_values(x, h, np.ones(2)) for h in ((), (Hinge(v, t, 1),), (Hinge(v, t, -1),))])
        return ((y - basis @ np.linalg.lstsq(basis, y, rcond=None)[0]) ** 2).sum()

    assert model.history[0] == pytest.approx(min(error(v, t) for v in (0, 1) for t in range(12)), rel=1e-6)


def test_constant_and_missing_columns(spark):
    rows = spark.createDataFrame([(1.0, None, float(i % 3)) for i in range(60)], "a double, b double, y double")
    model = fit_splines(rows, ["a", "b"], F.col("y"))
    assert model.terms == [()] and model.coefficients[0] == pytest.approx(1.0)
