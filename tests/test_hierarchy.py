import numpy as np
from pyspark.sql import functions as F

from tablelearn.operators.hierarchy import cut_tree, ward_merges


def _ess(points, groups):
    return sum(((points[g] - points[g].mean(axis=0)) ** 2).sum() for g in groups)


def test_ward_heights_are_rises_in_within_group_squares():
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(15, 3))
    ids = list(range(100, 115))
    merges = ward_merges(pts, ids)
    assert len(merges) == 14
    groups = {i: [k] for k, i in enumerate(ids)}
    before = 0.0
    for step, left, right, height, size in merges:
        groups[-step] = groups.pop(left) + groups.pop(right)
        after = _ess(pts, list(groups.values()))
        assert np.isclose(height, np.sqrt(2 * (after - before)))
        assert size == len(groups[-step])
        before = after
    heights = [m[3] for m in merges]
    assert all(a <= b + 1e-12 for a, b in zip(heights, heights[1:]))
    cut = cut_tree(merges, ids, 4)
    assert sorted(set(cut.values())) == [1, 2, 3, 4]
