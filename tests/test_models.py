import math

import numpy as np
import pytest
from tablelearn.plans import employees as P
from tablelearn.plans import home_models as M
from tablelearn.plans.homes import CLEAN_SALES_SQL
from tests.oracle import duck


def test_cluster_profile_laws(spark, sf01):
    rows = M.home_cluster_profile(spark, sf01, starts=2).collect()
    sizes = {r.cluster: r.size for r in rows}
    _, n = duck(f"SELECT count(*) FROM ({CLEAN_SALES_SQL})", sf01)
    assert sum(sizes.values()) == n[0][0]
    by_feature = {}
    for r in rows:
        by_feature.setdefault(r.feature, 0.0)
        by_feature[r.feature] += r.size * r.mean_z
    assert all(abs(v) < 1e-6 * sum(sizes.values()) for v in by_feature.values())
    assert len(by_feature) == len(M.CLUSTER_COLUMNS)


def test_mixed_kmeans_nearest(spark, sf01):
    rows = P.employee_mixed_kmeans(spark, sf01, starts=2).collect()
    assert {r.cluster for r in rows} == set(range(1, 7))
    assert all(r.sq_distance >= 0 for r in rows)


def test_logistic_intervals_contain_estimate(spark, sf01):
    rows = P.attrition_logistic(spark, sf01).collect()
    assert [r.term for r in rows] == ["intercept", "over_time", "monthly_income", "num_companies_worked"]
    for r in rows:
        assert r.lower < r.estimate < r.upper
        assert math.isclose(r.odds_ratio, math.exp(r.estimate))
        # Profile intervals are close to Wald intervals for a well-determined fit.
        assert abs((r.upper - r.lower) / (2 * 1.959964 * r.std_error) - 1) < 0.1
