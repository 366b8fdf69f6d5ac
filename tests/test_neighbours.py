import numpy as np
import pandas as pd
from tablelearn.plans import digit_neighbours as DN


def _brute(q, c, k):
    out = {}
    for qi, qv in q:
        d = sorted((float(np.sqrt(((np.array(qv) - np.array(cv)) ** 2).sum())), ci) for ci, cv in c)
        out[qi] = [ci for _, ci in d[:k]]
    return out


def test_knn_metrics_laws(spark, sf001):
    rows = DN.digit_knn_metrics(spark, sf001).collect()
    n = sum(r.support for r in rows)
    assert len(rows) == 10
    assert sum(r.true_pos for r in rows) == round(rows[0].accuracy * n)
    assert sum(r.predicted_n for r in rows) == n
