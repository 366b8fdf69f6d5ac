import math

import numpy as np
import pytest

from tablelearn.operators.power import power_lambdas
from tablelearn.plans import employees as P
from tablelearn.plans import home_models as M
from tablelearn.plans.homes import CLEAN_SALES_SQL
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_roc_curve_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches(P.attrition_roc_curve(spark, base), P.ATTRITION_ROC_CURVE_SQL, base, key=["threshold"])


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_feature_auc_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches(P.attrition_feature_auc(spark, base), P.attrition_feature_auc_sql(), base, key=["feature"])


def _clean_xy(base):
    _, rows = duck(f"SELECT sale_id, ln(sale_price), gr_liv_area, year_built FROM ({CLEAN_SALES_SQL}) "
                   "ORDER BY sale_id", base)
    a = np.array([r[1:] for r in rows], dtype=float)
    x = np.column_stack([np.ones(len(a)), a[:, 1], a[:, 2], a[:, 1] * a[:, 2]])
    return [r[0] for r in rows], a[:, 0], x


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_ols_summary_against_numpy(spark, request, which):
    base = request.getfixturevalue(which)
    ids, y, x = _clean_xy(base)
    n, p = x.shape
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    sigma = math.sqrt(resid @ resid / (n - p))
    se = sigma * np.sqrt(np.diag(np.linalg.inv(x.T @ x)))
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    got = {r.term: r for r in M.home_ols_summary(spark, base).collect()}
    assert list(got) == ["intercept", "gr_liv_area", "year_built", "gr_liv_area:year_built"]
    for i, term in enumerate(got):
        assert math.isclose(got[term].estimate, beta[i], rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(got[term].std_error, se[i], rel_tol=1e-6)
        assert 0 <= got[term].p_value <= 1
    row = next(iter(got.values()))
    assert math.isclose(row.sigma, sigma, rel_tol=1e-9)
    assert math.isclose(row.r_squared, r2, rel_tol=1e-9)


def test_ols_diagnostics_against_numpy(spark, sf01):
    ids, y, x = _clean_xy(sf01)
    n, p = x.shape
    hat = np.einsum("ij,jk,ik->i", x, np.linalg.inv(x.T @ x), x)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    sigma = math.sqrt(resid @ resid / (n - p))
    cooks = (resid / (sigma * np.sqrt(1 - hat))) ** 2 * hat / (p * (1 - hat))
    got = {r.sale_id: r for r in M.home_ols_diagnostics(spark, sf01).collect()}
    assert len(got) == n
    for i, sid in enumerate(ids):
        assert math.isclose(got[sid].leverage, hat[i], rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(got[sid].residual, resid[i], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[sid].cooks_distance, cooks[i], rel_tol=1e-5, abs_tol=1e-12)
    assert math.isclose(sum(r.leverage for r in got.values()), p, rel_tol=1e-6)


def _profile_ll(v, lam, family):
    if family == "yj":
        pos, neg = v >= 0, v < 0
        mixed = pos.any() and neg.any()
        t = np.empty_like(v)
        t[pos] = np.log1p(v[pos]) if abs(lam) < 1e-12 else (v[pos] + 1) ** lam / lam - (1 / lam if mixed else 0)
        t[neg] = (-np.log1p(-v[neg]) if abs(lam - 2) < 1e-12
                  else -(1 - v[neg]) ** (2 - lam) / (2 - lam) + (1 / (2 - lam) if mixed else 0))
        jac = np.sum(np.sign(v) * np.log1p(np.abs(v)))
    else:
        t = np.log(v) if abs(lam) < 1e-12 else v ** lam / lam
        jac = np.sum(np.log(v))
    return -len(v) / 2 * np.log(t.var()) + (lam - 1) * jac


def test_power_transform_brute_force(spark, sf01):
    got = {r.column_name: r for r in M.home_power_transform(spark, sf01).collect()}
    names, rows = duck(f"SELECT * FROM ({CLEAN_SALES_SQL})", sf01)
    grid = np.round(np.arange(-5, 5.0001, 0.01), 10)
    for col in ["gr_liv_area", "sale_price", "year_built", "latitude", "longitude", "screen_porch", "lot_frontage"]:
        j = names.index(col)
        v = np.array([r[j] for r in rows if r[j] is not None], dtype=float)
        for family, attr in (("yj", "yeo_johnson_lambda"), ("bc", "box_cox_lambda")):
            lam = getattr(got[col], attr)
            if family == "bc" and v.min() <= 0:
                assert lam is None
                continue
            best = max(_profile_ll(v, g, family) for g in grid)
            assert _profile_ll(v, lam, family) >= best - 1e-6 * abs(best), (col, family, lam)


def test_design_matrix_properties(spark, sf01):
    dm = P.employee_design_matrix(spark, sf01).toPandas()
    per = dm.groupby("employee_id")["feature"].apply(frozenset)
    assert per.nunique() == 1
    ind = dm[dm.feature.str.startswith("department_")]
    assert set(ind.value.unique()) <= {0.0, 1.0}
    income = dm[dm.feature == "monthly_income"].value
    assert abs(income.mean()) < 1e-9 and math.isclose(income.std(ddof=1), 1.0, rel_tol=1e-9)
    assert dm.value.notna().all()


def test_power_of_values_far_from_zero(spark):
    x = np.exp(np.random.default_rng(8).normal(0.0, 1e-3, 3000)) * 1e6
    row = power_lambdas(spark.createDataFrame([(float(v),) for v in x], "v double"), ["v"]).first()

    def loglik(lam):
        # Relative to the mean log, so that no digits cancel.
        logs = np.log1p(x)
        t = np.expm1(lam * (logs - logs.mean())) / lam
        return -len(x) / 2 * (np.log(t.var()) + 2 * lam * logs.mean()) + (lam - 1) * logs.sum()

    grid = np.linspace(-5, 5, 2000)
    assert loglik(row.yeo_johnson_lambda) >= max(map(loglik, grid)) - 1e-3
