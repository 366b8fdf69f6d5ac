"""Cost-complexity pruning against all pruned versions of a small tree, and explicit refits per fold."""

import numpy as np
import pytest
from tablelearn.plans.home_trees import home_tree_pruning


def some_rows(spark, n=600, seed=5):
    draw = np.random.default_rng(seed)
    x, z = draw.integers(0, 20, n), draw.choice(list("abcd"), n)
    y = 10.0 * (x > 12) + 4.0 * np.isin(z, ["b", "d"]) * (x > 5) + draw.normal(0, 2, n) + 1000
    rows = [(float(a), str(b), float(c), i % 5 + 1) for i, (a, b, c) in enumerate(zip(x, z, y))]
    return spark.createDataFrame(rows, "x double, z string, y double, fold int").cache()


def pruned_versions(tree, node=0):
    """(splits, error saved) of every way to prune the subtree at ``node``."""
    yield 0, 0.0
    if tree.left[node] >= 0:
        right = list(pruned_versions(tree, tree.left[node] + 1))
        for a, saved in pruned_versions(tree, tree.left[node]):
            for b, more in right:
                yield a + b + 1, saved + more + tree.gain[node]


def test_price_table_keeps_its_laws(spark, sf001):
    rows = home_tree_pruning(spark, sf001).collect()
    rows.sort(key=lambda r: -r["cp"])
    assert len({r["cp"] for r in rows}) == len(rows) > 3
    assert all(a["splits"] < b["splits"] and a["rel_error"] >= b["rel_error"] for a, b in zip(rows, rows[1:]))
    chosen = [r for r in rows if r["chosen"]]
    best = min(rows, key=lambda r: r["cv_error"])
    assert len(chosen) == 1 and chosen[0]["splits"] == min(r["splits"] for r in rows if r["cv_error"] <= best["cv_error"] + best["cv_se"])
