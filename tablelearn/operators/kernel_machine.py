"""Support vector classifiers with a radial kernel, for every cross-validation fold and cost at once.

The kernel ``exp(-|a - b|^2 / (2 width^2))`` is replaced by random waves: the mean of
products of cosines and sines over ``waves`` random directions approaches it, so a
classifier with as many weights as waves stands for one with a weight per row. All
fits advance together; one Spark pass sums loss and gradient of every fit, and each
fit takes its own quasi-Newton step on the driver.

The hinge is rounded off within ``ROUNDING`` of its corner, so that it has a gradient
everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.roc import auc_from_counts, class_counts

ROUNDING = 0.1
MEMORY = 10


@dataclass(frozen=True)
class Waves:
    """A random feature map: ``directions`` has a column per wave."""
    directions: np.ndarray

    @staticmethod
    def draw(columns: int, waves: int, width: float, seed: int) -> Waves:
        return Waves(np.random.default_rng(seed).normal(0.0, 1.0 / width, (columns, waves)))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Features of every row and a leading one; their products approach the kernel."""
        angle = x @ self.directions
        return np.column_stack([np.ones(len(x)), np.cos(angle) / np.sqrt(angle.shape[1]), np.sin(angle) / np.sqrt(angle.shape[1])])


def hinge(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Loss of each margin and its slope."""
    short = 1.0 - margin
    bend = np.abs(short) < ROUNDING
    return (np.where(bend, (short + ROUNDING) ** 2 / (4 * ROUNDING), np.maximum(short, 0.0)),
            -np.where(bend, (short + ROUNDING) / (2 * ROUNDING), short > 0))


def _loss_sums(rows: DataFrame, waves: Waves, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summed loss and gradient per fit; ``weights`` is folds + 1 x costs x features, and the fit at 0 uses all rows."""
    outs, costs, width = weights.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((outs, costs, 1 + width))
        for pdf in batches:
            if pdf.empty:
                continue
            z = waves(np.stack(pdf["x"].to_numpy()))
            side, fold = 2 * pdf["y"].to_numpy() - 1, pdf["fold"].to_numpy()
            loss, slope = hinge(side[:, None] * (z @ weights.reshape(-1, width).T))
            used = np.repeat(fold[:, None] != np.arange(outs), costs, axis=1)
            total[..., 0] += (loss * used).sum(axis=0).reshape(outs, costs)
            total[..., 1:] += ((slope * used * side[:, None]).T @ z).reshape(outs, costs, width)
        yield pd.DataFrame({"cell": np.arange(total.size), "v": total.ravel()})

    found = rows.mapInPandas(add, "cell long, v double").groupBy("cell").agg(F.sum("v").alias("v")).toArrow()
    total = np.zeros(outs * costs * (1 + width))
    total[found["cell"].to_numpy()] = found["v"].to_numpy()
    total = total.reshape(outs, costs, 1 + width)
    return total[..., 0], total[..., 1:]


class QuasiNewton:
    """One fit's search: give it value and gradient at ``point``, and it moves ``point`` on (limited-memory BFGS)."""

    def __init__(self, size: int):
        self.point = self.at = np.zeros(size)
        self.value, self.gradient, self.step = np.inf, np.zeros(size), np.zeros(size)
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []
        self.settled, self.slow = False, 0

    def tell(self, value: float, gradient: np.ndarray, tol: float) -> None:
        if self.value < np.inf and value > self.value + 1e-4 * self.gradient @ self.step:
            self.step = self.step / 4
            if np.abs(self.step).max() <= 1e-9 * (1 + np.abs(self.at).max()):
                self.settled, self.point = True, self.at
                return
        else:
            if self.value < np.inf:
                moved, turned = self.point - self.at, gradient - self.gradient
                if moved @ turned > 1e-12 * (turned @ turned):
                    self.pairs = [*self.pairs[1 - MEMORY:], (moved, turned)]
                self.slow = self.slow + 1 if self.value - value <= tol * max(1.0, abs(value)) else 0
                self.settled = self.slow == 3
            self.at, self.value, self.gradient = self.point, value, gradient
            if self.settled:
                return
            self.step = self.direction()
        self.point = self.at + self.step

    def direction(self) -> np.ndarray:
        g, used = self.gradient.copy(), []
        for s, t in reversed(self.pairs):
            a = s @ g / (s @ t)
            g -= a * t
            used.append(a)
        if self.pairs:
            s, t = self.pairs[-1]
            g *= s @ t / (t @ t)
        else:
            g /= max(1.0, np.abs(g).max())
        for (s, t), a in zip(self.pairs, reversed(used)):
            g += (a - t @ g / (s @ t)) * s
        return -g


def fit_kernel_folds(rows: DataFrame, waves: Waves, costs: list[float], folds: int, tol: float = 1e-5,
                     max_passes: int = 400) -> np.ndarray:
    """Weights (folds + 1 x costs x features) minimizing ``|w|^2 / 2 + cost * sum of hinges``, the first one free.

    ``rows`` has ``fold`` 1..folds, ``y`` 0/1 and the array ``x``. Entry 0 is fitted on
    all rows, entry k on all but fold k. A fit stops when three steps in a row lower its
    mean objective by less than ``tol``; one that hasn't after ``max_passes`` passes is an error.
    """
    rows = rows.select("fold", "y", "x").persist()
    counts = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    width = 1 + 2 * waves.directions.shape[1]
    fits = [[QuasiNewton(width) for _ in costs] for _ in range(folds + 1)]
    try:
        for _ in range(max_passes):
            weights = np.array([[fit.point for fit in of_fold] for of_fold in fits])
            loss, gradient = _loss_sums(rows, waves, weights)
            for k, of_fold in enumerate(fits):
                n = max(1, sum(counts.values()) - (counts.get(k, 0) if k else 0))
                for j, fit in enumerate(of_fold):
                    if not fit.settled:
                        shrink = np.r_[0.0, fit.point[1:]] / (costs[j] * n)     # all is divided by cost and rows
                        fit.tell(loss[k, j] / n + shrink @ fit.point / 2, gradient[k, j] / n + shrink, tol)
            if all(fit.settled for of_fold in fits for fit in of_fold):
                return np.array([[fit.at for fit in of_fold] for of_fold in fits])
    finally:
        rows.unpersist()
    raise RuntimeError(f"classifiers did not settle in {max_passes} passes")


def held_out_decisions(rows: DataFrame, waves: Waves, weights: np.ndarray) -> DataFrame:
    """``fold``, ``cost`` (position), ``y`` and ``decision`` of every row by the fits that left its fold out."""
    costs = weights.shape[1]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if not pdf.empty:
                fold = pdf["fold"].to_numpy()
                found = np.einsum("if,icf->ic", waves(np.stack(pdf["x"].to_numpy())), weights[fold])
                yield pd.DataFrame({"fold": np.repeat(fold, costs), "cost": np.tile(np.arange(costs), len(fold)),
                                    "y": np.repeat(pdf["y"].to_numpy(), costs), "decision": found.ravel()})

    return rows.select("fold", "y", "x").mapInPandas(score, "fold int, cost int, y double, decision double")


def auc_per_cost(decisions: DataFrame, costs: int) -> list[float]:
    """Mean area under the ROC curve over the folds that have both classes."""
    counts = class_counts(decisions, ["fold", "cost"], F.round("decision", 4), F.col("y") == 1)
    found: list[list[float]] = [[] for _ in range(costs)]
    for r in auc_from_counts(counts, ["fold", "cost"]).collect():
        if r["auc"] is not None:
            found[r["cost"]].append(r["auc"])
    return [sum(a) / len(a) if a else 0.0 for a in found]


def calibrate(decisions: DataFrame) -> tuple[float, float]:
    """Slope and intercept of the log-odds of ``y`` on ``decision`` (Platt's scaling, with his smoothed targets)."""
    n = decisions.agg(F.sum("y").alias("yes"), F.sum(1 - F.col("y")).alias("no")).first()
    yes, no = (n["yes"] or 0.0), (n["no"] or 0.0)
    target = F.when(F.col("y") == 1, F.lit((yes + 1) / (yes + 2))).otherwise(F.lit(1 / (no + 2)))
    data = decisions.select(F.col("decision").alias("d"), target.alias("t")).persist()
    slope, intercept = 0.0, float(np.log((yes + 1) / (no + 1)))
    try:
        for _ in range(100):
            p = 1 / (1 + F.exp(-(F.col("d") * slope + intercept)))
            w, off = p * (1 - p), F.col("t") - p
            s = data.agg(F.sum(w * F.col("d") ** 2).alias("dd"), F.sum(w * F.col("d")).alias("d"), F.sum(w).alias("one"),
                         F.sum(off * F.col("d")).alias("gd"), F.sum(off).alias("g")).first()
            if s["one"] is None:
                break
            step = np.linalg.solve([[s["dd"] + 1e-9, s["d"]], [s["d"], s["one"] + 1e-9]], [s["gd"], s["g"]])
            step /= max(1.0, np.abs(step).max() / 5)
            slope, intercept = slope + float(step[0]), intercept + float(step[1])
            if np.abs(step).max() < 1e-8:
                break
    finally:
        data.unpersist()
    return slope, intercept
