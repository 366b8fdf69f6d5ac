import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators.penalized_logistic import Penalty, fit_logistic_folds, held_out_auc
from tablelearn.plans import employees as P


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4))
    y = (rng.random(300) < 1 / (1 + np.exp(-(0.5 + x @ [2.0, -1.0, 0.0, 0.2])))).astype(float)
    return x, y, np.arange(300) % 3 + 1


def test_every_fit_meets_the_optimality_conditions(spark, sample):
    x, y, fold = sample
    penalties = [Penalty(0.0, 0.05), Penalty(0.5, 0.05), Penalty(1.0, 0.02), Penalty(1.0, 10.0)]
    rows = spark.createDataFrame([(int(f), float(t), [float(v) for v in r]) for r, t, f in zip(x, y, fold)],
                                 "fold int, y double, x array<double>")
    coef = fit_logistic_folds(rows, 4, penalties, 3)
    for k in range(4):
        use = fold != k
        for j, pen in enumerate(penalties):
            b0, b = coef[k, j, 0], coef[k, j, 1:]
            error = 1 / (1 + np.exp(-(b0 + x[use] @ b))) - y[use]
            slope = x[use].T @ error / use.sum() + pen.lam * (1 - pen.alpha) * b
            assert abs(error.mean()) < 1e-6
            l1 = pen.lam * pen.alpha
            assert np.allclose(slope[b != 0], -l1 * np.sign(b[b != 0]), atol=1e-6)
            assert (np.abs(slope[b == 0]) <= l1 + 1e-6).all()
    auc = held_out_auc(rows, coef)
    eta = (coef[2, 0, 0] + x[fold == 2] @ coef[2, 0, 1:]).round(3)
    left, right = eta[y[fold == 2] == 1], eta[y[fold == 2] == 0]
    wins = (left[:, None] > right).mean() + 0.5 * (left[:, None] == right).mean()
    assert auc[2, 0] == pytest.approx(wins)
    assert auc[1, 3] == 0.5   # nothing is left in the model


def test_held_out_staff_are_ranked(spark, data_root):
    base = f"{data_root}/sf0.1"
    scored = P.attrition_classifier(spark, base).toPandas()
    test = {r.employee_id for r in P.attrition_split(spark, base).filter(F.col("split") == "test").collect()}
    assert set(scored.employee_id) == test and len(scored) == len(test)
    assert scored.probability.between(0, 1).all()
    ranks, leaves = scored.probability.rank(), scored.label == 1
    n = leaves.sum()
    assert (ranks[leaves].sum() - n * (n + 1) / 2) / (n * (~leaves).sum()) >= 0.7


def test_odd_rows_are_scored(spark, odd_dir):
    scored = P.attrition_classifier(spark, odd_dir)
    assert scored.filter(F.col("probability").isNull()).count() == 0
