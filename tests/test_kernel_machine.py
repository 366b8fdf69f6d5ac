"""Kernel classifiers: the feature map, optimal fits, a problem no line can solve, and calibrated leavers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators.kernel_machine import Waves, auc_per_cost, calibrate, fit_kernel_folds, held_out_decisions, hinge
from tablelearn.operators.roc import auc_from_counts, class_counts
from tablelearn.plans.attrition_kernel import attrition_svm


@pytest.fixture(scope="module")
def ring(spark):
    draw = np.random.default_rng(7)
    x = draw.normal(size=(600, 2))
    y = (np.hypot(*x.T) > 1.2).astype(float)
    fold = np.arange(600) % 3 + 1
    rows = spark.createDataFrame([(int(f), float(t), [float(v) for v in r]) for r, t, f in zip(x, y, fold)], "fold int, y double, x array<double>")
    return x, y, fold, rows


def test_products_of_waves_approach_the_kernel():
    x = np.random.default_rng(1).normal(size=(40, 5))
    z = Waves.draw(5, 4000, 1.5, 3)(x)[:, 1:]
    apart = ((x[:, None] - x[None]) ** 2).sum(-1)
    assert np.abs(z @ z.T - np.exp(-apart / (2 * 1.5 ** 2))).max() < 0.06


def test_separates_a_ring_and_every_fit_is_optimal(spark, ring):
    x, y, fold, rows = ring
    waves, costs = Waves.draw(2, 60, 1.0, 5), [0.1, 10.0]
    weights = fit_kernel_folds(rows, waves, costs, 3, tol=1e-9)
    z, side = waves(x), 2 * y - 1
    for k in range(4):
        use = fold != k
        for j, cost in enumerate(costs):
            w = weights[k, j]
            _, slope = hinge(side[use] * (z[use] @ w))
            gradient = np.r_[0.0, w[1:]] / cost + z[use].T @ (slope * side[use])
            assert np.abs(gradient).max() < 1e-2 * use.sum()
            value = lambda v: (v[1:] @ v[1:]) / 2 / cost + hinge(side[use] * (z[use] @ v))[0].sum()
            nudges = np.random.default_rng(k).normal(0, 0.05, (20, len(w)))
            assert all(value(w) <= value(w + d) for d in nudges)
    decisions = held_out_decisions(rows, waves, weights)
    assert auc_per_cost(decisions, 2)[1] > 0.97
    slope, intercept = calibrate(decisions.where("cost = 1"))
    p = 1 / (1 + F.exp(-(F.col("decision") * slope + intercept)))
    means = decisions.where("cost = 1").agg(F.avg(p), F.avg("y")).first()
    assert slope > 0 and means[0] == pytest.approx(means[1], abs=0.02)


def test_leavers_are_ranked_and_calibrated(spark, sf01):
    found = attrition_svm(spark, sf01).cache()
    auc = auc_from_counts(class_counts(found.withColumn("g", F.lit(0)), ["g"], F.col("decision"), F.col("label") == 1), ["g"]).first()["auc"]
    assert auc >= 0.70
    rows = sorted(found.collect(), key=lambda r: r["decision"])
    assert all(a["probability"] <= b["probability"] for a, b in zip(rows, rows[1:]))
    assert np.mean([r["probability"] for r in rows]) == pytest.approx(np.mean([r["label"] for r in rows]), abs=0.05)
