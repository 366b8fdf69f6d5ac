"""Ranked search against a plain scoring of every document for every query."""

import math
import random
import re
from collections import Counter

from tablelearn.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, queries, top):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms(text))
    out = set()
    for item, own in wanted.items():
        ranked = []
        for doc, c in counts:
            if c:
                m = 50 + 50 * c.total() * n_docs // total
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                            for t in own)
                if score > 0:
                    ranked.append((-score, doc is None, doc or 0))
        out |= {(item, r, None if none else doc, -score) for r, (score, none, doc) in enumerate(sorted(ranked)[:top], 1)}
    return out


def test_equals_scoring_every_document(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["Été", "x1", "A"]
    text = lambda n: " ".join(draw.choices(words, [1 / (i + 1) for i in range(43)], k=n))
    docs = [(i, text(draw.randint(0, 60))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(120)] + [(3, docs[3][1]), (None, "w1 w39"), (-4, None), (-5, ""), (-6, "w7 " * 20_000)]
    queries = [(i, text(12)) for i in range(12)] + [(3, "w30. W31"), (None, "w2"), (50, None), (51, "unseen"), (52, "")]
    frame = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id bigint, text string, item_id string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    for blocks in (10**6, 200):
        got = {tuple(r) for r in best_documents(frame, asked, 50, blocks).select("item_id", "rank", "doc_id", "score").collect()}
        assert got == plain_ranking(docs, queries, 50)


def test_no_documents_or_queries(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    queries = spark.createDataFrame([("a", "one two")], "item_id string, text string")
    assert best_documents(docs, queries).count() == 0
    some = spark.createDataFrame([(1, "one two")], "doc_id bigint, text string")
    assert best_documents(some, queries.limit(0)).count() == 0
