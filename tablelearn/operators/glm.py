"""Logistic regression by Newton-Raphson over distributed aggregates.

Each Newton step is one aggregate: the weighted cross-products X'WX, the
score X'(y - mu) and the deviance, summed per task and merged, so only a
p x p matrix reaches the driver. Regressors are scaled by their SD inside
the fit for conditioning; results are reported on the original scale.
Fixing one coefficient (an offset) gives the profile likelihood used for
likelihood-ratio intervals.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.distributions import normal_quantile, normal_two_sided_p


@dataclass
class LogitFit:
    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray
    deviance: float
    n: int


def _newton(data: DataFrame, k: int, intercept: bool, scale: np.ndarray, offset: bool,
            start: np.ndarray | None, max_iter: int = 50, tol: float = 1e-10):
    """Fit on scaled columns x0..x{k-1}; returns (beta_scaled, inverse information, deviance, n)."""
    p = k + (1 if intercept else 0)
    beta = np.zeros(p) if start is None else start.copy()
    prev_dev = None
    for _ in range(max_iter):
        xs = ([F.lit(1.0)] if intercept else []) + [F.col(f"x{i}") / F.lit(float(scale[i])) for i in range(k)]
        eta = F.lit(0.0)
        for b, x in zip(beta, xs):
            eta = eta + F.lit(float(b)) * x
        if offset:
            eta = eta + F.col("off")
        mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        w = mu * (F.lit(1.0) - mu)
        y = F.col("y")
        # Deviance of a 0/1 outcome: -2 log-likelihood, via log1p(exp(.)) in a stable form.
        ll = y * eta - F.greatest(eta, F.lit(0.0)) - F.log1p(F.exp(-F.abs(eta)))
        aggs = [F.count("*").alias("n"), F.sum(ll).alias("ll")]
        aggs += [F.sum(x * (y - mu)).alias(f"g{i}") for i, x in enumerate(xs)]
        aggs += [F.sum(w * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(p) for j in range(i, p)]
        row = data.agg(*aggs).first()
        g = np.array([row[f"g{i}"] for i in range(p)], dtype=float)
        h = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                h[i, j] = h[j, i] = row[f"h{i}_{j}"]
        dev = -2.0 * row["ll"]
        step = np.linalg.solve(h, g) if p else np.zeros(0)
        beta = beta + step
        if prev_dev is not None and abs(prev_dev - dev) < tol * (abs(dev) + 0.1) and np.max(np.abs(step)) < 1e-8:
            break
        prev_dev = dev
    # Information and deviance at the final beta.
    inv = np.linalg.inv(h) if p else np.zeros((0, 0))
    return beta, inv, dev, int(row["n"])


def prepare(df: DataFrame, y: Column, xs: dict[str, Column]) -> DataFrame:
    """Complete cases with columns y, x0..x{k-1}, persisted for the Newton passes."""
    cols = [y.cast("double").alias("y")] + [c.cast("double").alias(f"x{i}") for i, c in enumerate(xs.values())]
    data = df.select(*cols)
    for c in data.columns:
        data = data.filter(F.col(c).isNotNull() & ~F.isnan(c))
    return data.persist(StorageLevel.MEMORY_AND_DISK)


def column_scales(data: DataFrame, k: int) -> np.ndarray:
    row = data.agg(*[F.stddev_samp(f"x{i}").alias(f"s{i}") for i in range(k)]).first()
    return np.array([row[f"s{i}"] if row[f"s{i}"] else 1.0 for i in range(k)], dtype=float)


def logit_fit(data: DataFrame, names: list[str], scale: np.ndarray) -> LogitFit:
    k = len(names)
    b, inv, dev, n = _newton(data, k, True, scale, False, None)
    d = np.diag(np.concatenate([[1.0], 1.0 / scale]))
    return LogitFit(["intercept"] + names, d @ b, d @ inv @ d, dev, n)


def profile_deviance(data: DataFrame, k: int, scale: np.ndarray, term: int, value: float,
                     start: np.ndarray | None):
    """Minimum deviance with coefficient ``term`` (0 = intercept) fixed at ``value``."""
    if term == 0:
        fixed = data.withColumn("off", F.lit(float(value)))
        b, _, dev, _ = _newton(fixed, k, False, scale, True, start)
    else:
        others = [i for i in range(k) if i != term - 1]
        renamed = data.select("y", (F.col(f"x{term - 1}") * F.lit(float(value))).alias("off"),
                              *[F.col(f"x{i}").alias(f"x{j}") for j, i in enumerate(others)])
        b, _, dev, _ = _newton(renamed, k - 1, True, scale[others], True, start)
    return dev, b


def profile_interval(data: DataFrame, fit: LogitFit, scale: np.ndarray, term: int, level: float = 0.95,
                     tol: float = 1e-4) -> tuple[float, float]:
    """Likelihood-ratio interval: where the signed root deviance reaches -z and +z, by secant steps."""
    z = normal_quantile(0.5 + level / 2.0)
    est, se = fit.coef[term], math.sqrt(fit.cov[term, term])
    k = len(fit.terms) - 1
    bounds = []
    for side in (-1.0, 1.0):
        target = side * z
        start = None

        def root(v):
            nonlocal start
            dev, start = profile_deviance(data, k, scale, term, v, start)
            return math.copysign(math.sqrt(max(dev - fit.deviance, 0.0)), v - est)

        x0, x1 = est + side * 0.5 * z * se, est + side * z * se
        r0, r1 = root(x0), root(x1)
        for _ in range(30):
            if abs(r1 - target) < tol or r1 == r0:
                break
            x0, x1, r0 = x1, x1 + (target - r1) * (x1 - x0) / (r1 - r0), r1
            r1 = root(x1)
        bounds.append(x1)
    return bounds[0], bounds[1]


def wald_rows(fit: LogitFit):
    """(term, estimate, std_error, z_value, p_value) per term."""
    out = []
    for i, t in enumerate(fit.terms):
        se = math.sqrt(fit.cov[i, i])
        zv = fit.coef[i] / se
        out.append((t, float(fit.coef[i]), se, zv, normal_two_sided_p(zv)))
    return out
