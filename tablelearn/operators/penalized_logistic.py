"""Elastic-net logistic regressions for every cross-validation fold and penalty at once.

All fits advance together: one Spark pass sums, for every fit, the weighted
cross-products, the score and the log-likelihood of its rows. What reaches the
driver is one small matrix per fit, whatever the row count; there each fit
takes a penalized Newton step, halved when its objective got worse.

The objective is ``-loglik / n + lambda * (alpha |b|_1 + (1 - alpha) |b|^2 / 2)``;
the intercept is not penalized. Features should be standardized.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.penalized import feature_sign
from tablelearn.operators.roc import auc_from_counts, class_counts


@dataclass(frozen=True)
class Penalty:
    alpha: float
    lam: float


def _sums(rows: DataFrame, coef: np.ndarray):
    """Per fit (fold left out x penalty): n, log-likelihood, score and weighted cross-products.

    ``coef`` is folds + 1 x penalties x features + 1; the fit at fold 0 uses all rows.
    """
    outs, settings, p = coef.shape
    upper = np.triu_indices(p)
    width = 2 + p + len(upper[0])

    def add(batches):
        total = np.zeros((outs, settings, width))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf)), np.stack(pdf["x"].to_numpy())])
            y, fold = pdf["y"].to_numpy(dtype=float), pdf["fold"].to_numpy()
            products = x[:, upper[0]] * x[:, upper[1]]
            for k in range(outs):
                use = fold != k
                eta = x[use] @ coef[k].T
                mu = 1.0 / (1.0 + np.exp(-np.clip(eta, -500, 500)))
                total[k, :, 0] += use.sum()
                total[k, :, 1] += (y[use, None] * eta - np.logaddexp(0.0, eta)).sum(axis=0)
                total[k, :, 2:2 + p] += (y[use, None] - mu).T @ x[use]
                total[k, :, 2 + p:] += (mu * (1.0 - mu)).T @ products[use]
        yield pd.DataFrame({"cell": np.arange(total.size), "v": total.ravel()})

    found = rows.select("fold", "y", "x").mapInPandas(add, "cell long, v double").groupBy("cell") \
        .agg(F.sum("v").alias("v")).toArrow()
    total = np.zeros(outs * settings * width)
    total[found["cell"].to_numpy()] = found["v"].to_numpy()
    total = total.reshape(outs, settings, width)
    cross = np.zeros((outs, settings, p, p))
    cross[:, :, upper[0], upper[1]] = cross[:, :, upper[1], upper[0]] = total[:, :, 2 + p:]
    return total[:, :, 0], total[:, :, 1], total[:, :, 2:2 + p], cross


def _newton_target(n: float, score: np.ndarray, cross: np.ndarray, beta: np.ndarray, penalty: Penalty) -> np.ndarray:
    """Minimizer of the penalized quadratic that touches the objective at ``beta``."""
    h = cross / n + 1e-10 * np.eye(len(beta))
    g = h @ beta + score / n
    # The unpenalized intercept is solved for and put back afterwards.
    inner = h[1:, 1:] - np.outer(h[1:, 0], h[0, 1:]) / h[0, 0] + penalty.lam * (1.0 - penalty.alpha) * np.eye(len(g) - 1)
    slopes = feature_sign(inner, g[1:] - h[1:, 0] * g[0] / h[0, 0], penalty.lam * penalty.alpha, beta[1:])
    return np.append((g[0] - h[0, 1:] @ slopes) / h[0, 0], slopes)


def fit_logistic_folds(rows: DataFrame, width: int, penalties: list[Penalty], folds: int, tol: float = 1e-8,
                       max_passes: int = 200) -> np.ndarray:
    """Coefficients (folds + 1 x penalties x width + 1), intercept first.

    ``rows`` has ``fold`` 1..folds, ``y`` 0/1 and the array ``x``. Entry 0 is
    fitted on all rows, entry k on all folds but k. A fit that has not settled
    after ``max_passes`` passes is an error.
    """
    shape = (folds + 1, len(penalties))
    accepted = np.zeros((*shape, width + 1))
    tried = accepted.copy()
    best = np.full(shape, np.inf)
    settled = np.zeros(shape, dtype=bool)
    for _ in range(max_passes):
        n, loglik, score, cross = _sums(rows, tried)
        for k, j in np.argwhere(~settled):
            pen, b = penalties[j], tried[k, j]
            size = max(n[k, j], 1.0)
            value = -loglik[k, j] / size + pen.lam * (pen.alpha * np.abs(b[1:]).sum()
                                                      + (1 - pen.alpha) * b[1:] @ b[1:] / 2)
            if value > best[k, j] + 1e-12:
                tried[k, j] = (b + accepted[k, j]) / 2
            else:
                best[k, j], accepted[k, j] = value, b
                tried[k, j] = _newton_target(size, score[k, j], cross[k, j], b, pen)
            settled[k, j] = np.abs(tried[k, j] - accepted[k, j]).max() <= tol * (1 + np.abs(accepted[k, j]).max())
            if settled[k, j]:
                tried[k, j] = accepted[k, j]
        if settled.all():
            return accepted
    raise RuntimeError(f"{(~settled).sum()} logistic fits did not settle in {max_passes} passes")


def held_out_auc(rows: DataFrame, coef: np.ndarray) -> dict[tuple[int, int], float]:
    """AUC per (fold, penalty position) of the fit that left the fold out, on the fold's rows.

    Log-odds are compared to three decimals, which bounds the distinct values to order.
    """
    settings = coef.shape[1]

    def scores(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf)), np.stack(pdf["x"].to_numpy())])
            eta = np.einsum("ij,isj->is", x, coef[pdf["fold"].to_numpy()])
            yield pd.DataFrame({"fold": np.repeat(pdf["fold"].to_numpy(), settings),
                                "penalty": np.tile(np.arange(settings), len(pdf)),
                                "y": np.repeat(pdf["y"].to_numpy(), settings), "eta": eta.round(3).ravel()})

    scored = rows.select("fold", "y", "x").mapInPandas(scores, "fold int, penalty int, y double, eta double")
    counts = class_counts(scored, ["fold", "penalty"], F.col("eta"), F.col("y") == 1)
    return {(r.fold, r.penalty): r.auc for r in auc_from_counts(counts, ["fold", "penalty"]).collect()}
