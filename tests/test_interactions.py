"""The interaction statistic against its definition, for models with and without interactions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators.interactions import interaction_strength
from tablelearn.plans.home_explain import home_interaction_strength
from tablelearn.plans.home_linear import PRICE_NOMINAL, PRICE_NUMERIC

NAMES = ["a", "b", "c"]


def measured(rows, model):
    found = interaction_strength(rows, "id", NAMES, lambda df: df.withColumn("prediction", model))
    return {r["feature"]: r["h"] for r in found.collect()}


def test_statistic(spark):
    draw = np.random.default_rng(3).normal(size=(40, 3)).round(3)
    rows = spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(draw)], "id long, a double, b double, c double")
    assert measured(rows, 2 * F.col("a") - F.col("b") ** 2) == pytest.approx(dict.fromkeys(NAMES, 0.0), abs=1e-6)
    assert measured(rows, F.lit(3.0)) == dict.fromkeys(NAMES, 0.0)
    assert measured(rows.limit(0), F.lit(3.0)) == {}

    def predict(x):
        return x[:, 0] * x[:, 1] + x[:, 2]

    def definition(j):
        joint, alone, others = predict(draw), [], []
        for point in draw:
            moved, rest = draw.copy(), np.repeat(point[None], len(draw), axis=0)
            moved[:, j], rest[:, j] = point[j], draw[:, j]
            alone.append(predict(moved).mean())
            others.append(predict(rest).mean())
        centred = [v - np.mean(v) for v in (joint, alone, others)]
        return np.sqrt(((centred[0] - centred[1] - centred[2]) ** 2).sum() / (centred[0] ** 2).sum())

    got = measured(rows, F.col("a") * F.col("b") + F.col("c"))
    assert got == pytest.approx({c: definition(j) for j, c in enumerate(NAMES)}, abs=1e-6)
    assert got["a"] > 0.3


def test_prices(spark, sf001):
    rows = home_interaction_strength(spark, sf001, points=20).collect()
    assert {r["feature"] for r in rows} == set(PRICE_NUMERIC + PRICE_NOMINAL)
    assert all(0 <= r["h"] < 2 for r in rows) and any(r["h"] > 0 for r in rows)
