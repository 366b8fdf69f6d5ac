"""Agglomerative Ward clustering of a bounded set of profiles, and tree cuts.

The rows clustered here are aggregates (one profile per store, per group),
so their count is the number of entities, not of records; Spark computes the
profiles and this module works on the resulting small matrix. The merge
cost is Ward's: the rise in total within-group squared distance, reported
as the square root of twice that rise, so heights are on the distance scale.
"""

import numpy as np


def ward_merges(points: np.ndarray, ids: list[int]):
    """Merge table rows (step, left, right, height, size).

    ``left`` and ``right`` are an original id, or minus the step that formed
    the group. Equal costs are resolved by the smallest member ids; the group
    with the smaller least member is the left one.
    """
    groups = {i: (points[i].astype(float), 1, ids[i], ids[i]) for i in range(len(ids))}
    merges = []
    step = 0
    while len(groups) > 1:
        keys = list(groups)
        best = None
        for a_pos, a in enumerate(keys):
            ca, na, ma, _ = groups[a]
            for b in keys[a_pos + 1:]:
                cb, nb, mb, _ = groups[b]
                cost = na * nb / (na + nb) * float(((ca - cb) ** 2).sum())
                key = (round(cost, 12), tuple(sorted((ma, mb))))
                if best is None or key < best[0]:
                    best = (key, a, b, cost)
        _, a, b, cost = best
        ca, na, ma, la = groups.pop(a)
        cb, nb, mb, lb = groups.pop(b)
        if mb < ma:
            ca, na, ma, la, cb, nb, mb, lb = cb, nb, mb, lb, ca, na, ma, la
        step += 1
        merges.append((step, int(la), int(lb), float(np.sqrt(2.0 * cost)), na + nb))
        groups[f"s{step}"] = ((na * ca + nb * cb) / (na + nb), na + nb, min(ma, mb), -step)
    return merges


def cut_tree(merges, ids: list[int], groups: int) -> dict[int, int]:
    """Group number (1..groups, by least member id) of every id after ``len(ids) - groups`` merges."""
    members = {i: [i] for i in ids}
    for step, left, right, _, _ in merges[:max(len(ids) - groups, 0)]:
        members[-step] = members.pop(left) + members.pop(right)
    order = sorted(members.values(), key=min)
    return {m: g + 1 for g, ms in enumerate(order) for m in ms}
