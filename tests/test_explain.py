"""Explanations of the price model: shuffled predictors and dependence on living area."""

import pytest

from tablelearn.plans.home_explain import home_partial_dependence, home_permutation_importance, shuffled_partners
from tablelearn.plans.home_linear import PRICE_NOMINAL, PRICE_NUMERIC


def test_partners_are_a_permutation(spark):
    pairs = shuffled_partners(spark.range(50).withColumnRenamed("id", "sale_id"), "sale_id", 3, 7).toPandas()
    orders = set()
    for _, one in pairs.groupby("shuffle"):
        assert sorted(one.sale_id) == sorted(one.partner) == list(range(50))
        orders.add(tuple(one.sort_values("sale_id").partner))
    assert len(orders) == 3


def test_permutation_importance(spark, sf01):
    rows = home_permutation_importance(spark, sf01).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert {r.feature for r in rows} == set(PRICE_NUMERIC + PRICE_NOMINAL)
    assert {"gr_liv_area", "overall_qual"} <= {r.feature for r in rows[:5]}
    # Nearly always 0, so the model's screen drops it.
    assert next(r.rmse_increase for r in rows if r.feature == "screen_porch") == 0.0


def test_partial_dependence(spark, sf001):
    rows = home_partial_dependence(spark, sf001).orderBy("gr_liv_area").collect()
    assert len(rows) == 20 and rows[0].centred_pdp == 0.0 and rows[-1].pdp > rows[0].pdp
    for r in rows:
        assert r.centred_pdp == pytest.approx(r.pdp - rows[0].pdp, abs=1e-6)
