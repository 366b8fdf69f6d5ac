"""Least squares from distributed cross-products.

The fit reads the data twice: one aggregate for column means, one for the
centred cross-product matrix of the regressors and the response. Both are
partial aggregates (a few dozen sums per task), so only a p x p matrix
reaches the driver, whatever the row count. Centring first keeps the
cross-products well conditioned when regressors are large (years, areas,
their products). Per-row diagnostics are then plain column expressions with
the inverse cross-product matrix inlined as literals.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.distributions import t_two_sided_p


@dataclass
class OlsFit:
    terms: list[str]
    coef: np.ndarray          # intercept first
    cov_unscaled: np.ndarray  # (X'X)^-1 in the original (uncentred) coordinates
    n: int
    rank: int
    sse: float
    sst: float
    aliased: list[bool]

    @property
    def df_resid(self) -> int:
        return self.n - self.rank

    @property
    def sigma(self) -> float:
        return math.sqrt(self.sse / self.df_resid) if self.df_resid > 0 else float("nan")

    @property
    def r_squared(self) -> float:
        return 1.0 - self.sse / self.sst if self.sst > 0 else float("nan")

    @property
    def adj_r_squared(self) -> float:
        if self.df_resid <= 0 or self.sst <= 0:
            return float("nan")
        return 1.0 - (1.0 - self.r_squared) * (self.n - 1) / self.df_resid

    @property
    def f_statistic(self) -> float:
        k = self.rank - 1
        if k <= 0 or self.df_resid <= 0 or self.sse <= 0:
            return float("nan")
        return ((self.sst - self.sse) / k) / (self.sse / self.df_resid)


def ols_fit(df: DataFrame, y: Column, xs: dict[str, Column], tol: float = 1e-10) -> OlsFit:
    """Ordinary least squares of ``y`` on the named regressor expressions plus an intercept.

    Rows with a null or NaN in ``y`` or any regressor are left out. A
    regressor that is (numerically) a linear combination of earlier ones is
    aliased: its coefficient and statistics are NaN.
    """
    names = list(xs)
    cols = [y.cast("double").alias("_y")] + [c.cast("double").alias(f"_x{i}") for i, c in enumerate(xs.values())]
    data = df.select(*cols)
    for c in data.columns:
        data = data.filter(F.col(c).isNotNull() & ~F.isnan(c))
    k = len(names)
    first = data.agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in data.columns]).first()
    n = int(first["n"])
    means = np.array([first[c] if n else 0.0 for c in data.columns], dtype=float)
    centred = [(F.col(c) - F.lit(float(m))) for c, m in zip(data.columns, means)]
    prods = [(i, j) for i in range(k + 1) for j in range(i, k + 1)]
    row = data.agg(*[F.sum(centred[i] * centred[j]).alias(f"s{i}_{j}") for i, j in prods]).first()
    m = np.zeros((k + 1, k + 1))
    for i, j in prods:
        v = row[f"s{i}_{j}"] or 0.0
        m[i, j] = m[j, i] = v
    sst = m[0, 0]
    sxx, sxy = m[1:, 1:], m[1:, 0]

    # Sequential pivoting: drop a regressor whose residual variance given earlier ones vanishes.
    keep: list[int] = []
    aliased = [False] * k
    for i in range(k):
        trial = keep + [i]
        sub = sxx[np.ix_(trial, trial)]
        scale = np.sqrt(np.maximum(np.diag(sub), 1e-300))
        corr = sub / np.outer(scale, scale)
        if sxx[i, i] <= 0 or np.linalg.eigvalsh(corr).min() < tol:
            aliased[i] = True
        else:
            keep.append(i)
    beta = np.full(k, np.nan)
    cov_slopes = np.full((k, k), np.nan)
    if keep:
        inv = np.linalg.inv(sxx[np.ix_(keep, keep)])
        b = inv @ sxy[keep]
        beta[keep] = b
        cov_slopes[np.ix_(keep, keep)] = inv
        sse = float(sst - b @ sxy[keep])
    else:
        sse = float(sst)
    mx = means[1:]
    intercept = means[0] - float(np.nansum(np.where(np.isnan(beta), 0.0, beta) * mx))

    # (X'X)^-1 in uncentred coordinates: intercept row/col from the means.
    full = np.full((k + 1, k + 1), np.nan)
    if keep:
        kk = np.array(keep)
        inv = cov_slopes[np.ix_(kk, kk)]
        mk = mx[kk]
        full[0, 0] = 1.0 / n + mk @ inv @ mk
        full[0, 1 + kk] = full[1 + kk, 0] = -(inv @ mk)
        full[np.ix_(1 + kk, 1 + kk)] = inv
    else:
        full[0, 0] = 1.0 / n if n else np.nan
    coef = np.concatenate([[intercept], beta])
    return OlsFit(["intercept"] + names, coef, full, n, 1 + len(keep), max(sse, 0.0), float(sst),
                  [False] + aliased)


def coefficient_rows(fit: OlsFit) -> list[tuple]:
    """(term, estimate, std_error, t_value, p_value) per term; NaN statistics for aliased terms."""
    rows = []
    for i, term in enumerate(fit.terms):
        if fit.aliased[i]:
            rows.append((term, None, None, None, None))
            continue
        se = fit.sigma * math.sqrt(fit.cov_unscaled[i, i])
        est = float(fit.coef[i])
        t = est / se if se > 0 else float("nan")
        rows.append((term, est, se, t, t_two_sided_p(t, fit.df_resid)))
    return rows


def fitted_expr(fit: OlsFit, xs: dict[str, Column]) -> Column:
    """The fitted value as a column expression."""
    out = F.lit(float(fit.coef[0]))
    for i, c in enumerate(xs.values(), start=1):
        if not fit.aliased[i]:
            out = out + F.lit(float(fit.coef[i])) * c.cast("double")
    return out


def leverage_expr(fit: OlsFit, xs: dict[str, Column]) -> Column:
    """Diagonal of the hat matrix, x' (X'X)^-1 x, as a column expression."""
    vec = [F.lit(1.0)] + [c.cast("double") for c in xs.values()]
    idx = [i for i in range(len(vec)) if not fit.aliased[i]]
    out = F.lit(0.0)
    for a in idx:
        for b in idx:
            if b < a:
                continue
            w = fit.cov_unscaled[a, b] * (1.0 if a == b else 2.0)
            out = out + F.lit(float(w)) * vec[a] * vec[b]
    return out
