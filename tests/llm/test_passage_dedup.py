import numpy as np

from tablelearn.llm.passage_dedup import remove_repeated_passages


def slow(rows, length):
    first, out = {}, []
    order = sorted((r for r in rows), key=lambda r: r[0])
    for i, text in order:
        words = (text or "").split()
        for a in range(len(words) - length + 1):
            first.setdefault(tuple(words[a:a + length]), i)
    for i, text in order:
        words = (text or "").split()
        hit = set()
        for a in range(len(words) - length + 1):
            if first[tuple(words[a:a + length])] < i:
                hit |= set(range(a, a + length))
        out.append((i, len(words), len(hit), " ".join(w for k, w in enumerate(words) if k not in hit)))
    return out


def test_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    word = lambda n: [f"w{x}" for x in rng.integers(0, 400, n)]
    shared = [word(90), word(50), word(49), ["same"] * 300]
    rows = [(0, None), (1, ""), (2, "a " * 49), (3, "a " * 50), (4, "a " * 2500), (5, "a " * 51)]
    for i in range(6, 60):
        parts = []
        for _ in range(rng.integers(1, 4)):
            parts += word(rng.integers(0, 120)) + shared[rng.integers(0, 4)]
        if i % 3 == 0:  # a changed word splits a shared passage
            parts[rng.integers(0, len(parts))] = "changed"
        rows.append((i, " ".join(parts)))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, start string")
    got = sorted(tuple(r) for r in remove_repeated_passages(df).collect())
    assert got == slow(rows, 50)
    assert sum(r[2] for r in got) > 1000
    assert remove_repeated_passages(df.limit(0)).count() == 0
