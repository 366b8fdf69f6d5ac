import numpy as np
import pytest
from tablelearn.plans import home_linear as HLin


def _coordinate_descent(G, g, l1, l2, sweeps=20000):
    """Plain coordinate descent, the brute-force reference for the active-set solver."""
    b = np.zeros(len(g))
    for _ in range(sweeps):
        old = b.copy()
        for j in range(len(g)):
            r = g[j] - G[j] @ b + G[j, j] * b[j]
            b[j] = np.sign(r) * max(abs(r) - l1, 0.0) / (G[j, j] + l2)
        if np.max(np.abs(b - old)) < 1e-14:
            break
    return b


def test_elastic_net_cv_choices(spark, sf01):
    rows = HLin.home_elastic_net_cv(spark, sf01).collect()
    assert len(rows) == 5 * 100
    assert sum(r.is_min for r in rows) == 1
    for a in HLin.ALPHAS_CV:
        mine = [r for r in rows if r.alpha == a]
        one = [r for r in mine if r.is_1se]
        assert len(one) == 1
        best = min(mine, key=lambda r: r.cv_mse)
        assert one[0]["lambda"] >= best["lambda"]


def test_component_regression_pls_not_worse_with_all(spark, sf01):
    rows = {(r.method, r.components): r.cv_rmse for r in HLin.home_component_regression(spark, sf01).collect()}
    top = max(c for _, c in rows)
    assert rows[("pcr", top)] == pytest.approx(rows[("pls", top)], rel=1e-8)
