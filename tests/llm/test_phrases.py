"""Phrase counts and collocations against counting every phrase of every text."""

import random
import re
from collections import Counter

from tablelearn.llm import phrases


def plain_counts(docs):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    return counts, totals


def plain_collocations(docs, least, top):
    counts, totals = plain_counts(docs)
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    longer = Counter()
    for (lang, words), a in found.items():
        for m in range(2, len(words)):
            for i in range(len(words) - m + 1):
                key = (lang, words[i:i + m])
                longer[key] = max(longer[key], a)
    out = []
    for lang in totals:
        rows = []
        for (of, words), a in found.items():
            if of == lang and 100 * longer[of, words] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (counts[of, words[:k]] + counts[of, words[k:]]), k, counts[of, words[:k]],
                                      counts[of, words[k:]]) for k in range(1, len(words)))
                rows.append((-score, -a, " ".join(words).encode(), l, r))
        out += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def some_texts():
    draw = random.Random(8)
    words = ["the", "of", "New", "york", "city", "hall", "é", "a\x01", "a", "b-c", *(f"w{i}" for i in range(60))]
    def text(n):
        out = []
        for _ in range(n):
            out.append("New York City Hall" if draw.random() < 0.1 else draw.choice(words[:draw.choice((4, 12, 70))]))
            out.append(draw.choice((" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n")))
        return "".join(out)
    return [(draw.choice(("en", "en", "en", "fr", None)), text(draw.randint(0, 80))) for _ in range(400)] + [
        ("en", None), ("en", ""), ("de", "..."), ("fr", "to be " * 3000), ("en", "New York"), ("en", "New York")]


def test_equals_counting_every_phrase(spark, monkeypatch):
    docs = some_texts()
    frame = spark.createDataFrame([(l, t, 1) for l, t in docs], "lang string, text string, phrase int").repartition(4)
    wanted = plain_collocations(docs, 5, 150)
    got = lambda: sorted(tuple(r) for r in phrases.collocations(frame, 5, 150).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())
    assert got() == wanted
    monkeypatch.setattr(phrases, "GROUP_WORDS", 800)  # many groups, heavy words and pairs
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 500)
    assert got() == wanted


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
