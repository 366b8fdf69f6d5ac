from collections import Counter

import numpy as np

from tablelearn.llm import substring_dedup as S


def slow(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[a:a + length] for _, t in texts for a in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        hit = np.zeros(len(t) + 2, bool)
        for a in range(len(t) - length + 1):
            if seen[t[a:a + length]] > 1:
                hit[a + 1:a + 1 + length] = True
        out.append((i, len(t), int(hit.sum()), int((hit[1:] & ~hit[:-1]).sum()),
                    bytes(b for b, h in zip(t, hit[1:]) if not h)))
    return sorted(out)


def test_equals_brute_force_also_for_names_with_many_members(spark, monkeypatch):
    rng = np.random.default_rng(4)
    letters = np.array(list("abcdefgh é"))
    text = lambda n: "".join(rng.choice(letters, n))
    shared = [text(900), text(420), text(380), "ab" * 400]
    rows = [(0, None), (1, ""), (2, "z" * 400), (3, "y" * 401), (4, "x" * 5000), (5, shared[0]), (6, shared[0])]
    for i in range(7, 50):
        parts = "".join(text(rng.integers(0, 500)) + shared[rng.integers(0, 4)] for _ in range(rng.integers(1, 4)))
        if i % 3 == 0:  # a changed letter splits a shared string
            at = int(rng.integers(0, len(parts)))
            parts = parts[:at] + "#" + parts[at + 1:]
        rows.append((i, parts))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, size string")
    for suffixes in (20_000, 600):
        monkeypatch.setattr(S.repeated_strings, "__defaults__", (400, 48, suffixes))
        got = sorted((*r[:4], bytes(r[4])) for r in S.remove_repeated_strings(df).collect())
        assert got == slow(rows, 400)
    assert S.remove_repeated_strings(df.limit(0)).count() == 0


def test_maximal_repeats_report_every_place():
    a, b = b"x" + b"0123456789" + b"A", b"y" + b"0123456789" + b"B"
    tree = S.RepeatTree([(a, 5), (b, 5), (b"z0123456C", 3)], 6)
    assert {(size, tuple(sorted(tree.places[first:last + 1]))) for size, first, last in tree.repeats} == {
        (10, ((0, 1), (1, 1))), (7, ((0, 1), (1, 1), (2, 1)))}
    assert sorted(tree.covered()) == [(0, 1, 10), (1, 1, 10), (2, 1, 7)]
