import numpy as np
import xxhash

from tablelearn.llm import simhash as S


def slow_fingerprint(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            words += [word] if word else []
            word = ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    if not words:
        return 0
    k = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]).encode(), 42) for i in range(len(words) - k + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_plain_definition():
    rng = np.random.default_rng(1)
    texts = [None, "", " \t", "One", "one two", "A b\x0bC  d É", "x " * 700]
    texts += [" ".join(rng.choice(["aa", "B", "cé", "d\xa0d", "e"], rng.integers(1, 600))) for _ in range(20)]
    assert [S.fingerprint(t) for t in texts] == [slow_fingerprint(t) for t in texts]


def slow_components(codes, bits):
    root = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if bin(codes[i] ^ codes[j]).count("1") <= bits:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_links_equal_all_pairs_also_when_partitions_are_divided(spark):
    rng = np.random.default_rng(2)
    codes = {0, 2**64 - 1}
    for centre in rng.integers(0, 2**63, 12).tolist():
        for _ in range(25):  # a cluster whose members differ from the centre in up to four bits
            codes.add(centre ^ sum({1 << int(b) for b in rng.integers(0, 64, 4)}))
    codes = sorted(codes)
    df = spark.createDataFrame([(c - 2**64 if c >> 63 else c,) for c in codes], "bits bigint")
    expected = slow_components(codes, 2)
    for size in (2048, 8):
        links = [(u % 2**64, v % 2**64) for u, v in S.near_links(df, size=size).collect()]
        place = {c: i for i, c in enumerate(codes)}
        root = S._roots(len(codes), np.array([place[u] for u, _ in links]), np.array([place[v] for _, v in links]))
        assert root.tolist() == expected


def test_groups_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, "same words here now", "x"), (3, "Same words HERE now", "x"), (9, None, "x"), (8, "", None),
            (None, "same words here now", "x"), (4, long, "x"), (6, long + " end", "x"), (6, long + " end", "x")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    got = sorted(((r["doc_id"] or -1, r["component_id"]) for r in S.near_copy_groups(df).collect()))
    assert got == [(-1, 3), (3, 3), (4, 4), (5, 3), (6, 4), (6, 4), (8, 8), (9, 8)]
    assert sorted(r["doc_id"] for r in S.keep_one_per_group(df).collect()) == [3, 4, 8]
    assert S.near_copy_groups(df.limit(0)).count() == 0
