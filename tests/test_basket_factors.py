import numpy as np
from pyspark.sql import functions as F

from tablelearn.operators.ranking import rank_by_value
from tablelearn.plans import basket_factors as BF


def test_als_reaches_best_rank_loss_and_never_rises():
    rng = np.random.default_rng(1)
    z = rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12))
    C = z.T @ z
    Y, losses = BF.als_on_gram(C, 4)
    assert all(b <= a * (1 + 1e-12) for a, b in zip(losses, losses[1:]))
    assert losses[-1] <= 1.01 * BF.best_rank_loss(C, 4)
    # The loss from the cross-product equals the loss computed from the rows.
    X = z @ (Y.T @ np.linalg.pinv(Y @ Y.T))
    assert np.isclose(((z - X @ Y) ** 2).sum(), losses[-1], rtol=1e-8)


def test_low_rank_output(spark, sf001):
    out = BF.basket_low_rank(spark, sf001)
    assert out.count() == 8 * 42
    assert out.select("archetype").distinct().count() == 8


def test_rank_by_value_ties_by_id(spark):
    # Made-up values with repeats and a null-free tie block.
    rows = [(i, float(v)) for i, v in enumerate([3, 1, 3, 2, 2, 2, 5, 0, 3, 1])]
    df = spark.createDataFrame(rows, "id long, v double")
    got = {r.id: r["rank"] for r in rank_by_value(df, "v", "id").collect()}
    want = {i: k + 1 for k, (i, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert got == want
