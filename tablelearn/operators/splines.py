"""Multivariate adaptive regression splines.

A model is a weighted sum of terms; a term is a product of hinges
``max(0, x - t)`` or ``max(0, t - x)``. Terms are added in mirrored pairs: every
step tries each knot of each column below each term so far, and takes the pair that
lowers the squared error most. The error of a candidate follows from sums of
products of terms over the rows above its knot. One Spark pass adds up these sums
between neighbouring knots, for the newest terms only, and running totals give
every knot at once. Afterwards terms are removed one by one, down to the set with
the least generalized cross-validation error; that needs no further pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.mixtures import sized_for_passes
from tablelearn.operators.scaling import learn_medians

KNOTS = 50
#: A step that explains less of the outcome's variance than this ends the search.
LEAST_GAIN = 0.0001
#: Charge per knot in the effective number of parameters.
KNOT_CHARGE = 3.0


@dataclass(frozen=True)
class Hinge:
    column: int
    knot: float
    sign: int        # 1: max(0, x - knot), -1: max(0, knot - x)


Term = tuple[Hinge, ...]     # the empty product is the intercept


@dataclass
class Splines:
    """A fitted model: ``coefficients`` and ``gcv_increase`` belong to ``terms``; ``medians`` fill nulls."""
    columns: list[str]
    medians: dict[str, float]
    terms: list[Term]
    coefficients: np.ndarray
    gcv_increase: np.ndarray
    gcv: float
    history: list[float] = field(default_factory=list)   # squared error after each step of growth

    def name(self, term: Term) -> str:
        def text(h: Hinge) -> str:
            column, knot = self.columns[h.column], f"{h.knot:.15g}"
            return f"h({column}-{knot})" if h.sign > 0 else f"h({knot}-{column})"

        return "*".join(map(text, term)) or "(Intercept)"

    def prediction(self) -> Column:
        """The fitted value as an expression over the model's columns."""
        def hinge(h: Hinge) -> Column:
            name = self.columns[h.column]
            x = F.coalesce(F.col(name).cast("double"), F.lit(self.medians[name]))
            return F.greatest(F.lit(0.0), (x - F.lit(h.knot)) * h.sign)

        parts = [reduce(lambda a, b: a * b, map(hinge, term), F.lit(float(c))) for term, c in zip(self.terms, self.coefficients)]
        return reduce(lambda a, b: a + b, parts)


def term_values(x: np.ndarray, term: Term, scale: np.ndarray) -> np.ndarray:
    out = np.ones(len(x))
    for h in term:
        out *= np.maximum(0.0, (x[:, h.column] - h.knot) * h.sign / scale[h.column])
    return out


class KnotSums:
    """Sums of products of two terms (or a term and the outcome) between the knots of every column.

    ``between[a, b]`` holds, per column and stretch between knots, the sums of
    ``a * b``, ``a * b * x`` and ``a * b * x * x``. Term ``-1`` is the outcome.
    """

    def __init__(self, rows: DataFrame, knots: np.ndarray, scale: np.ndarray):
        self.rows, self.knots, self.scale = rows, knots, scale
        self.between: dict[tuple[int, int], np.ndarray] = {}
        self.products: dict[tuple[int, int], float] = {}

    def add(self, terms: list[Term], parents: list[int]) -> None:
        """One pass that sums what is not known yet: each parent with every term, and every two terms as a whole."""
        others = [-1, *range(len(terms))]
        split = [(a, b) for a in parents for b in others if (a, b) not in self.between]
        whole = [(a, b) for a in others for b in others if a <= b and (a, b) not in self.products]
        knots, scale, width, bins = self.knots, self.scale, len(self.knots), self.knots.shape[1] + 1

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            at_knots, in_all = np.zeros((width, bins, 3, len(split))), np.zeros(len(whole))
            for pdf in batches:
                if pdf.empty:
                    continue
                x, y = np.stack(pdf["x"].to_numpy()), pdf["y"].to_numpy()
                value = np.column_stack([*(term_values(x, t, scale) for t in terms), y])    # the outcome is last, at -1
                in_all += [value[:, a] @ value[:, b] for a, b in whole]
                if not split:
                    continue
                product = value[:, [a for a, _ in split]] * value[:, [b for _, b in split]]
                for v in range(width):
                    place = np.searchsorted(knots[v], x[:, v], "left")
                    order = np.argsort(place, kind="stable")
                    filled, first = np.unique(place[order], return_index=True)
                    own, z = product[order], x[order, v, None] / scale[v]
                    for power in range(3):
                        at_knots[v, filled, power] += np.add.reduceat(own, first, axis=0)
                        own = own * z
            total = np.r_[at_knots.ravel(), in_all]
            filled = np.flatnonzero(total)
            yield pd.DataFrame({"cell": filled, "s": total[filled]})

        found = self.rows.mapInPandas(sums, "cell long, s double").groupBy("cell").agg(F.sum("s").alias("s")).toArrow()
        total = np.zeros(width * bins * 3 * len(split) + len(whole))
        total[found["cell"].to_numpy()] = found["s"].to_numpy()
        at_knots = total[:len(total) - len(whole)].reshape(width, bins, 3, len(split))
        self.between |= {pair: at_knots[..., i] for i, pair in enumerate(split)}
        self.products |= dict(zip(whole, total[len(total) - len(whole):]))

    def above(self, a: int, b: int) -> np.ndarray:
        """Per column and knot: the sums over rows with ``x > knot``."""
        return np.cumsum(self.between[a, b][:, ::-1], axis=1)[:, ::-1][:, 1:]

    def gram(self, terms: list[int]) -> np.ndarray:
        return np.array([[self.products[min(a, b), max(a, b)] for b in terms] for a in terms])


def _solve(gram: np.ndarray, with_y: np.ndarray) -> np.ndarray:
    """Least squares from products; terms are scaled to unit length and repeated ones share their weight."""
    size = np.sqrt(np.maximum(np.diag(gram), 1e-300))
    return np.linalg.lstsq(gram / np.outer(size, size), with_y / size, rcond=1e-10)[0] / size


def _error(sums: KnotSums, kept: list[int]) -> float:
    with_y = np.array([sums.products[-1, k] for k in kept])
    return max(0.0, sums.products[-1, -1] - with_y @ _solve(sums.gram(kept), with_y)) if kept else sums.products[-1, -1]


def _gcv(error: float, n: int, size: int) -> float:
    used = size + KNOT_CHARGE * (size - 1) / 2
    return error / n / (1 - used / n) ** 2 if used < n else float("inf")


def _best_pair(sums: KnotSums, terms: list[Term], parents: list[int]) -> tuple[float, int, int, float]:
    """(drop in squared error, parent, column, knot) of the best mirrored pair.

    The pair spans the same functions as ``parent * x`` and ``parent * max(0, x - knot)``.
    """
    own = list(range(len(terms)))
    gram = sums.gram(own)
    size = np.sqrt(np.diag(gram))
    inverse = np.linalg.pinv(gram / np.outer(size, size), rcond=1e-10, hermitian=True) / np.outer(size, size)
    beta = inverse @ np.array([sums.products[-1, k] for k in own])
    best = (0.0, -1, -1, 0.0)
    for m in parents:
        hinge, line = [], []     # products with each term, then with the outcome
        for other in [*own, -1]:
            above, full = sums.above(m, other), sums.between[m, other].sum(axis=1)
            t = sums.knots / sums.scale[:, None]
            hinge.append(above[..., 1] - t * above[..., 0])
            line.append(full[..., 1])
        square = sums.above(m, m)
        hh = square[..., 2] - 2 * t * square[..., 1] + t ** 2 * square[..., 0]
        hl = square[..., 2] - t * square[..., 1]
        ll = sums.between[m, m].sum(axis=1)[:, None, 2]
        h, l = np.stack(hinge[:-1], -1), np.stack(line[:-1], -1)[:, None, :]
        a, b, c = hh - ((h @ inverse) * h).sum(-1), hl - ((h @ inverse) * l).sum(-1), ll - ((l @ inverse) * l).sum(-1)
        u, w = hinge[-1] - h @ beta, line[-1][:, None] - l @ beta
        one = np.where(a > 1e-8 * hh, u ** 2 / np.maximum(a, 1e-300), 0.0)     # the line is known already
        apart = (a > 1e-8 * hh) & (c > 1e-8 * ll) & (a * c - b * b > 1e-8 * a * c)
        gain = np.where(apart, (c * u ** 2 - 2 * b * u * w + a * w ** 2) / np.where(apart, a * c - b * b, 1.0), one)
        gain[[h.column for h in terms[m]]] = 0.0
        v, k = np.unravel_index(np.argmax(gain), gain.shape)
        best = max(best, (float(gain[v, k]), m, int(v), float(sums.knots[v, k])))
    return best


def fit_splines(train: DataFrame, columns: list[str], label: Column, degree: int = 2, max_terms: int = 31,
                knots: int = KNOTS) -> Splines:
    """Fit ``label`` on numeric ``columns`` with terms of up to ``degree`` hinges.

    Knots are observed values: ``knots`` of them per column, near evenly spaced quantiles.
    Nulls in a column get its median; rows without a label are left out.
    """
    medians = dict.fromkeys(columns, 0.0) | learn_medians(train, columns)
    x = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in columns])
    rows = sized_for_passes(train.select(x.alias("x"), label.cast("double").alias("y")).where(F.col("y").isNotNull()))
    try:
        probs = [(i + 1) / (knots + 1) for i in range(knots)]
        stats = rows.agg(F.count("*").alias("n"), F.avg("y").alias("y"),
                         *[F.stddev_samp(F.col("x")[i]).alias(f"s{i}") for i in range(len(columns))],
                         *[F.percentile_approx(F.col("x")[i], probs).alias(f"k{i}") for i in range(len(columns))]).first()
        n, middle = stats["n"], stats["y"] or 0.0
        scale = np.array([stats[f"s{i}"] or 1.0 for i in range(len(columns))])
        places = np.array([stats[f"k{i}"] or [0.0] * knots for i in range(len(columns))])
        sums = KnotSums(rows.withColumn("y", F.col("y") - F.lit(middle)), places, scale)
        terms, parents, history = [()], [0], []
        sums.add(terms, parents)
        while n and len(terms) + 2 <= max_terms:
            gain, parent, column, knot = _best_pair(sums, terms, parents)
            if parent < 0 or gain <= LEAST_GAIN * sums.products[-1, -1]:
                break
            terms += [(*terms[parent], Hinge(column, knot, sign)) for sign in (1, -1)]
            parents = [i for i, t in enumerate(terms) if len(t) < degree]
            sums.add(terms, parents)
            history.append(_error(sums, list(range(len(terms)))))
    finally:
        rows.unpersist()
    return _pruned(sums, terms, columns, medians, n, middle, scale, history)


def _pruned(sums: KnotSums, terms: list[Term], columns, medians, n: int, middle: float, scale: np.ndarray, history) -> Splines:
    """Remove the least useful term again and again; keep the set with the least GCV."""
    kept = [i for i in range(len(terms)) if sums.products[i, i] > 0]
    best = (_gcv(_error(sums, kept), n, len(kept)), kept)
    while len(kept) > 1:
        kept = min(([k for k in kept if k != gone] for gone in kept[1:]), key=lambda rest: _error(sums, rest))
        best = min(best, (_gcv(_error(sums, kept), n, len(kept)), kept), key=lambda b: b[0])
    gcv, kept = best
    # back to the outcome as it came: the intercept can be judged like any other term
    with_one = {k: sums.products[0, k] for k in kept}
    sums.products[-1, -1] += n * middle ** 2
    sums.products |= {(-1, k): sums.products[-1, k] + middle * with_one[k] for k in kept}
    coefficients = _solve(sums.gram(kept), np.array([sums.products[-1, k] for k in kept])) if n else np.zeros(len(kept))
    rise = [_gcv(_error(sums, [k for k in kept if k != gone]), n, len(kept) - 1) - gcv for gone in kept]
    units = np.array([np.prod([scale[h.column] for h in terms[k]]) for k in kept])
    return Splines(columns, medians, [terms[k] for k in kept], coefficients / units, np.array(rise), gcv, history)
