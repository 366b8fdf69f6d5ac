"""Regression trees grown deep and cut back by cost-complexity pruning.

The tree on all rows and one tree without each fold grow in the same passes: per
level, one Spark pass sums the outcome per open node, column and bin. Pruning needs
no pass: a node's weakest-link value is the squared error its subtree saves per
split. A last pass adds up each fold's left-out rows per leaf of the tree grown
without them, from which follows the error of every pruned tree on that fold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.boosting import Binning, best_splits
from tablelearn.operators.mixtures import sized_for_passes

#: A split that saves less than this share of the whole squared error is not made.
LEAST_GAIN = 0.0002
LEAST_LEAF = 7


@dataclass
class Tree:
    """Nodes in order of growth; node 0 is the root and ``left[i] + 1`` is the right child of ``i`` (-1: a leaf)."""
    rows: list[float]
    mean: list[float]
    feature: list[int] = field(default_factory=lambda: [-1])
    goes_left: list[np.ndarray | None] = field(default_factory=lambda: [None])
    left: list[int] = field(default_factory=lambda: [-1])
    gain: list[float] = field(default_factory=lambda: [0.0])

    def split(self, node: int, feature: int, goes_left: np.ndarray, gain: float, rows: tuple, means: tuple) -> list[int]:
        self.feature[node], self.goes_left[node], self.gain[node], self.left[node] = feature, goes_left, gain, len(self.left)
        for n, m in zip(rows, means):
            for values, v in ((self.rows, n), (self.mean, m), (self.feature, -1), (self.goes_left, None), (self.left, -1), (self.gain, 0.0)):
                values.append(v)
        return [self.left[node], self.left[node] + 1]

    def leaf_of(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of every row."""
        node, left = np.zeros(len(bins), np.int64), np.array(self.left)
        waiting = [0]
        members = {0: np.arange(len(bins))}
        while waiting:
            at = waiting.pop()
            rows = members.pop(at)
            if left[at] < 0 or not len(rows):
                node[rows] = at
                continue
            side = self.goes_left[at][bins[rows, self.feature[at]]]
            members[left[at]], members[left[at] + 1] = rows[side], rows[~side]
            waiting += [left[at], left[at] + 1]
        return node

    def pruning_order(self) -> tuple[np.ndarray, list[tuple[float, int, float]]]:
        """Per node the complexity at which it becomes a leaf, and (complexity, splits, error saved) per pruned tree.

        The list begins with the full tree. Of equal weakest links all go at once.
        """
        cut_at = [0.0 if left < 0 else np.inf for left in self.left]
        inner = [i for i, left in enumerate(self.left) if left >= 0]
        sequence: list[tuple[float, int, float]] = []
        level = 0.0
        while True:
            saved, splits = [0.0] * len(cut_at), [0] * len(cut_at)
            inner = [i for i in inner if cut_at[i] == np.inf]
            for i in reversed(inner):            # children come after their parents
                a = self.left[i]
                saved[i], splits[i] = self.gain[i] + saved[a] + saved[a + 1], 1 + splits[a] + splits[a + 1]
            least = min((saved[i] / splits[i] for i in inner), default=np.inf)
            if least > level * (1 + 1e-12):
                sequence.append((level, splits[0], float(saved[0])))
                if not inner:
                    return np.array(cut_at), sequence
                level = float(least)
            for i in inner:                      # nothing is left below a node that is cut
                if cut_at[i] == level or saved[i] <= level * (1 + 1e-12) * splits[i]:
                    cut_at[i] = level
                    for child in (self.left[i], self.left[i] + 1):
                        cut_at[child] = min(cut_at[child], level)


def _node_sums(rows: DataFrame, trees: list[Tree], open_nodes: list[list[int]], width: int, bins: int) -> np.ndarray:
    """Rows and outcome sums per open node, column and bin; left-out rows don't count."""
    place = {(m, node): i for i, (m, node) in enumerate((m, node) for m, nodes in enumerate(open_nodes) for node in nodes)}
    size = len(place) * width * bins

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, size))
        for pdf in batches:
            if pdf.empty:
                continue
            b, y, fold = np.stack(pdf["bins"].to_numpy()), pdf["y"].to_numpy(), pdf["fold"].to_numpy()
            cells = np.arange(width) * bins + b
            for m, nodes in enumerate(open_nodes):
                if not nodes:
                    continue
                lookup = np.full(len(trees[m].left), -1)
                lookup[nodes] = [place[m, node] for node in nodes]
                at = lookup[trees[m].leaf_of(b)]
                use = (at >= 0) & (fold != m)
                cell = (at[use, None] * width * bins + cells[use]).ravel()
                total[0] += np.bincount(cell, minlength=size)
                total[1] += np.bincount(cell, weights=np.repeat(y[use], width), minlength=size)
        filled = np.flatnonzero(total[0])
        yield pd.DataFrame({"cell": filled, "n": total[0, filled], "s": total[1, filled]})

    return _added(rows, sums, ["n", "s"], size).reshape(2, len(place), width, bins)


def _added(rows: DataFrame, sums, names: list[str], size: int) -> np.ndarray:
    found = rows.mapInPandas(sums, "cell long, " + ", ".join(f"{n} double" for n in names)).groupBy("cell").agg(
        *[F.sum(n).alias(n) for n in names]).toArrow()
    total = np.zeros((len(names), size))
    total[:, found["cell"].to_numpy()] = [found[n].to_numpy() for n in names]
    return total


def grow(rows: DataFrame, binning: Binning, bins: int, folds: int, least_gain: float, least_leaf: int) -> tuple[list[Tree], list[float]]:
    """One tree on all rows and one without each fold, with each one's whole squared error."""
    sums = {r["fold"]: np.array([r["n"], r["s"], r["q"]]) for r in rows.groupBy("fold").agg(
        F.count("*").alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("q")).collect()}
    whole = sum(sums.values(), np.zeros(3))
    of_model = [whole - (sums.get(m, np.zeros(3)) if m else 0) for m in range(folds + 1)]
    trees = [Tree([n], [s / n if n else 0.0]) for n, s, _ in of_model]
    errors = [max(0.0, q - s * s / n) if n else 0.0 for n, s, q in of_model]
    width, usable = len(binning.names), np.ones(len(binning.names), bool)
    open_nodes = [[0] for _ in trees]
    while any(open_nodes):
        n, s = _node_sums(rows, trees, open_nodes, width, bins)
        feature, goes_left, values = best_splits(n, s, binning.ordered, usable, least_leaf, 0.0)
        i, following = 0, []
        for tree, nodes, error in zip(trees, open_nodes, errors):
            fresh = []
            for node in nodes:
                f, side = feature[i], goes_left[i]
                count = n[i, f, side].sum(), n[i, f, ~side].sum()
                total = s[i, f, side].sum(), s[i, f, ~side].sum()
                if min(count) >= least_leaf:
                    gain = sum(t * t / c for t, c in zip(total, count)) - sum(total) ** 2 / sum(count)
                    if gain > least_gain * error:
                        fresh += [c for c in tree.split(node, f, side, gain, count, tuple(values[i])) if tree.rows[c] >= 2 * least_leaf]
                i += 1
            following.append(fresh)
        open_nodes = following
    return trees, errors


def pruning_table(train: DataFrame, label: Column, binning: Binning, folds: int = 10, least_gain: float = LEAST_GAIN,
                  least_leaf: int = LEAST_LEAF) -> tuple[Tree, list[tuple]]:
    """The tree on all rows, and one row per pruned tree from the root to the full one.

    ``train`` carries a ``fold`` 1..folds. Rows are (cp, splits, rel_error, cv_error,
    cv_se, chosen). ``cp`` is the least share of the whole squared error that a split
    of that tree must save; errors are shares of the whole squared error, and
    ``cv_error`` is the mean over the folds. Chosen is the smallest tree within one
    standard error of the best.
    """
    bins = 1 + max([len(e) + 1 for e in binning.edges.values()] + [len(v) for v in binning.levels.values()])
    value = label.cast("double")
    middle = train.agg(F.avg(value)).first()[0] or 0.0
    rows = sized_for_passes(train.where(value.isNotNull()).select(
        F.col("fold").cast("int").alias("fold"), (value - F.lit(middle)).alias("y"), binning.column().alias("bins")))
    try:
        trees, errors = grow(rows, binning, bins, folds, least_gain, least_leaf)
        starts = np.cumsum([0] + [len(t.left) for t in trees])

        def held_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((3, starts[-1]))
            for pdf in batches:
                if pdf.empty:
                    continue
                b, y, fold = np.stack(pdf["bins"].to_numpy()), pdf["y"].to_numpy(), pdf["fold"].to_numpy()
                for m in np.unique(fold):
                    own = fold == m
                    at = starts[m] + trees[m].leaf_of(b[own])
                    for k in range(3):
                        total[k] += np.bincount(at, weights=y[own] ** k, minlength=starts[-1])
            filled = np.flatnonzero(total[0])
            yield pd.DataFrame({"cell": filled, "n": total[0, filled], "s": total[1, filled], "q": total[2, filled]})

        left_out = _added(rows, held_out, ["n", "s", "q"], starts[-1])
    finally:
        rows.unpersist()
    tree = trees[0]
    _, sequence = tree.pruning_order()
    levels = [level for level, *_ in sequence]
    # each pruned tree stands for the complexities up to the next one
    typical = [np.sqrt(a * b) for a, b in zip(levels, levels[1:])] + [np.inf]
    scores = []
    for m in range(1, folds + 1):
        own = left_out[:, starts[m]:starts[m + 1]]
        for i in reversed(range(own.shape[1])):     # from the leaves up to the root
            if trees[m].left[i] >= 0:
                own[:, i] = own[:, trees[m].left[i]] + own[:, trees[m].left[i] + 1]
        if own[0, 0]:
            cut_at, _ = trees[m].pruning_order()
            share = errors[m] / errors[0] if errors[m] else 1.0
            scores.append([pruned_error(trees[m], cut_at, own, level * share) / own[0, 0] for level in typical])
    variance = errors[0] / tree.rows[0] if errors[0] else 1.0
    cv = np.array(scores).reshape(-1, len(levels)) / variance
    mean = cv.mean(axis=0) if len(cv) else np.zeros(len(levels))
    spread = cv.std(axis=0, ddof=1) / np.sqrt(len(cv)) if len(cv) > 1 else np.zeros(len(levels))
    best = int(np.argmin(mean))
    chosen = max(i for i in range(len(levels)) if mean[i] <= mean[best] + spread[best])
    whole = errors[0] or 1.0
    return tree, [(float(level / whole), splits, float(1 - saved / whole), float(mean[i]), float(spread[i]), i == chosen)
                  for i, (level, splits, saved) in reversed(list(enumerate(sequence)))]


def pruned_error(tree: Tree, cut_at: np.ndarray, held: np.ndarray, level: float) -> float:
    """Squared error of left-out rows, given as sums per node, when the tree is pruned at ``level``."""
    error, waiting = 0.0, [0]
    while waiting:
        i = waiting.pop()
        if tree.left[i] >= 0 and cut_at[i] > level:
            waiting += [tree.left[i], tree.left[i] + 1]
        else:
            n, s, q = held[:, i]
            error += q - 2 * tree.mean[i] * s + n * tree.mean[i] ** 2
    return error
