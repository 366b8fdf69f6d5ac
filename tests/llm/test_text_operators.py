"""Operators that judge each document by itself, against plain definitions and round trips."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from tablelearn.llm import chat_format, decontamination, exact_dedup, language_id, packing, personal_data, token_counts
from tablelearn.llm.tokens import default_tokenizer, load_tokenizer
from tests.oracle import duck

ODD = [(1, "One two.\nThree  é", "a", "x"), (2, None, None, None), (3, "", "a", "x"), (4, "word " * 30_000, "b", "x"),
       (4, "word " * 30_000, "b", "x"), (None, "<|endoftext|> 1\n\n\n漢字", "a", "x")]
SCHEMA = "doc_id bigint, text string, source string, n_tokens string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def reference():
    from tokenizers import Tokenizer

    return lambda t: Tokenizer.from_file(default_tokenizer()).encode(t or "", add_special_tokens=False)


def test_ids_equal_the_tokenizers_library(reference):
    draw = random.Random(5)
    parts = [*" \t\n\r\x0b\x1c\x85\xa0aZéß1²ª٣$%<|>¿·»—漢🙂", "'s", "'re", "<|endoftext|>", "  ", "hello"]
    bpe = load_tokenizer(default_tokenizer())
    text = lambda: "".join(draw.choice(parts) for _ in range(draw.randint(0, 15)))
    for t in [text() for _ in range(60)]:
        assert np.frombuffer(bpe.encode(t), bpe.dtype).tolist() == reference(t).ids


def test_many_texts_at_once_equal_the_plain_tokenizer():
    bpe, draw = load_tokenizer(default_tokenizer()), random.Random(4)
    parts = [" ", "  ", "\n", "\t", "\r\n", "'", "'s", "'ll", "'re", "'v", "e", "l", "s", "É", "·", "«", "9", "12", "!", "--", "日"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(5000)] + [None, "", "a\0b", "<|endoftext|> x"]
    for text, ids in zip(texts, bpe.encode_all(texts), strict=True):
        assert np.frombuffer(ids, bpe.dtype).tolist() == bpe.encoding.encode(text or "", allowed_special="all"), text


def test_packing_holds_every_token_once_without_padding(spark, odd, reference):
    rows = ODD + [(10 + i, f"text {i} " * (i * 7 % 200), "abc"[i % 3], "x") for i in range(300)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), partition_tokens=20_000).collect()
    wanted = {i: reference(t).ids + [1] for i, t, *_ in rows}
    by_doc, by_sequence = {}, {}
    for p in pieces:
        ids = wanted[p["doc_id"]]
        assert p["doc_tokens"] == len(ids)
        assert p["ids_crc32"] == zlib.crc32(np.array(ids[p["start"]:p["start"] + p["length"]], "<u4").tobytes())
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for i, ids in wanted.items():
        copies = sum(r[0] == i for r in rows)
        assert sum(p["length"] for p in by_doc[i]) == len(ids) * copies
        assert {x for p in by_doc[i] for x in range(p["start"], p["start"] + p["length"])} == set(range(len(ids)))
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in own]).tolist()
        assert [p["offset"] for p in own] == [0] + ends[:-1]
        assert ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(odd.limit(0)).count() == 0


def test_windows_keep_the_mixture():
    totals = [70_000, 20_000, 9_000, 1_000]
    full = [s for s in packing.fill_windows(totals, [0.0] * 4, 1000) if sum(n for _, n in s) == 1000]
    assert len(full) == 100
    for sequence in full:
        taken = dict(sequence)
        assert all(abs(taken.get(q, 0) - t / 100) <= 2 for q, t in enumerate(totals))


def test_line_counts_follow_token_offsets(odd, reference):
    got = {}
    for r in token_counts.count_tokens(odd).collect():
        got.setdefault(r["doc_id"], {})[r["line"]] = (r["start"], r["n_chars"], r["n_tokens"])
    for i, text, *_ in ODD:
        lines = (text or "").splitlines(keepends=True) or [""]
        assert [got[i][k][1] for k in range(len(lines))] == [len(x) for x in lines]
        assert sum(n for _, _, n in got[i].values()) == len(reference(text).ids)
    # "ab\n" + "c" + "d\n": a token over a boundary goes where most of it lies, else to the first.
    assert token_counts.tokens_per_section(np.array([2, 6, 8]), np.array([3, 7, 8])).tolist() == [1, 2, 0]
    assert token_counts.tokens_per_section(np.array([4]), np.array([2, 4])).tolist() == [1, 0]


def slow_windows(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages_equal_plain_search_in_one_block_and_many(spark):
    draw = random.Random(6)
    word = lambda n: [draw.choice(["Ab", "b", "cé", "d1"]) for _ in range(n)]
    items = [(i, " ".join(word(draw.choice([0, 2, 9, 10, 14])))) for i in range(12)] + [(3, None), (7, "É only")]
    docs = [(i, "-".join(word(draw.randint(0, 300)) + items[i % 12][1].split())) for i in range(40)] + [(90, None), (91, ""), (91, "")]
    patterns = {}
    for i, t in items:
        w = slow_windows(t)
        m = min(10, len(w))
        for a in range(len(w) - m + 1 if m else 0):
            patterns.setdefault(tuple(w[a:a + m]), set()).add(str(i))
    expected = []
    for i, t in docs:
        w, hit, found = slow_windows(t), set(), set()
        for p, names in patterns.items():
            for a in range(len(w) - len(p) + 1):
                if tuple(w[a:a + len(p)]) == p:
                    hit |= set(range(a, a + len(p)))
                    found |= names
        expected.append((i, len(w), len(hit), sorted(found)))
    df, bench = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    for block in (8_000_000, 200):
        got = [(r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["items"])
               for r in decontamination.find_benchmark_passages(df, bench, block_bytes=block).collect()]
        assert sorted(got) == sorted(expected)
    clean = decontamination.drop_contaminated(df, bench)
    assert sorted(r["doc_id"] for r in clean.collect()) == sorted(i for i, _, hit, _ in expected if not hit)


def test_exact_copies_match_sql_and_a_second_batch_adds_nothing(spark, odd_dir, odd):
    names, expected = duck(exact_dedup.EXACT_COPIES_SQL.replace("FROM documents", f"FROM '{os.path.join(odd_dir, 'documents.parquet')}'"), odd_dir)
    got = exact_dedup.exact_copies(spark, odd_dir)
    assert got.columns == names and sorted(map(tuple, got.collect())) == sorted(expected)
    digests = exact_dedup.text_digests(odd)
    index = exact_dedup.open_index(spark, os.path.join(spark.sparkContext.getCheckpointDir(), "index-for-test"), 4)
    for _ in range(2):
        exact_dedup.add_batch(digests, index, 4)
        assert spark.table(index).count() == 4
    assert sorted(str(r["doc_id"]) for r in exact_dedup.drop_copies(odd).collect()) == ["1", "3", "4", "4", "None"]


def test_conversations_read_back_as_written(spark):
    # Made-up turns that imitate the template's control strings.
    rows = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "<\\|im_end|> <\\\\| <"), (2, 0, None, None),
            (3, 1, "assistant", "b"), (3, 0, "sys\ntem<|", ""), (3, 1, "assistant", "b"), (None, None, "user", "|x")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.format_report(df).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted(((t or 0, role or "", text or "") for c, t, role, text in rows if c == conv))
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        assert (got[conv]["n_turns"], got[conv]["loss_chars"]) == (len(own), len(loss))
        assert got[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert {c: r["valid"] for c, r in got.items()} == {1: True, 2: False, 3: False, None: False}


def test_languages_of_held_out_documents(spark, sf01, odd):
    from tablelearn.llm.documents import read_documents

    found = language_id.document_languages(spark, sf01).where("held_out")
    rows = found.join(read_documents(spark, sf01).select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows) > 100
    empty = language_id.identify_languages(odd, language_id.LanguageModel((), {})).collect()
    assert {r["lang_pred"] for r in empty} == {"und"}
    model = language_id.LanguageModel(("xx", "yy"), {"a": (0.3, 0.1), "b": (0.1, 0.2), "ab": (0.2, 0.3), "▁": (0.1, 0.1)})
    # ▁ab: cut as ▁|a|b or ▁|ab.
    assert np.allclose(np.exp(language_id.WordScorer(model).forward("ab")), [0.1 * (0.3 * 0.1 + 0.2), 0.1 * (0.1 * 0.2 + 0.3)])
    assert np.allclose(language_id.WordScorer(model).forward("b" * 3000)[1], np.log(0.1) + 3000 * np.log(0.2))


def slow_formats(text):
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 13 <= len(d) <= 19 and sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(d)) % 10 == 0:
            found.append((2, *m.span()))
    return found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]


def test_fixed_formats_equal_their_patterns(spark):
    # Made-up addresses and numbers.
    draw = random.Random(7)
    parts = ["a.b", "@", "x-1", ".", "_", "%", " ", "+1", "(555) ", "12", "255", "256", "0", "4111 1111 1111 1111", "5500-0000-0000-0004", "-", "é"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(4000)] + ["a" * 200_000 + " @", "1" * 5000 + ".1.1.1"[:2]]
    assert all(personal_data.format_spans(t) == slow_formats(t) for t in texts[:-2])
    assert personal_data.format_spans(texts[-2]) == personal_data.format_spans(texts[-1]) == []
    rows = [(1, "call 555-123-4567 or ann [at] example.org, +1 212 555 0199"), (2, None), (3, "")] + [(10 + i, "tel 555-123-4567") for i in range(30)]
    got = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert 3 in got[1] and got[2] == got[3] == [] and len(got) == 33


def test_index_buckets_grow_with_the_corpus():
    assert [exact_dedup.buckets_for(n) for n in (0, 32_000_000, 32_000_001, 10**10)] == [16, 16, 17, 5000]


def test_loose_personal_data_is_found_and_plain_numbers_are_not(spark):
    # All people, places, accounts and credentials are made up for the test.
    planted = ["token = \"9f8e7d6c5b4a39281706f5e4d3c2b1a0\"", "konto DE89 3704 0044 0532 0130 00", "contact Mrs. Laura Fairweather",
               "address 12 Willow Creek Road", "Adresse Lindenstraße 14", "mail ann [at] example.org", "tel 555-123-4567"]
    clean = ["a lot of 1234567890123456 grains", "The River Bank was closed", "a-very-long-hyphenated-word", "it took 20 Long days", None, ""]
    rows = [(i, f"So much for that: {t} and more.") for i, t in enumerate(planted * 20)]
    rows += [(1000 + i, t) for i, t in enumerate(clean * 20)]
    got = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"]]
           for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    missed = {planted[i % len(planted)] for i in got if i < 1000 and not got[i]}
    wrong = {clean[(i - 1000) % len(clean)] for i in got if i >= 1000 and got[i]}
    assert (missed, wrong) == (set(), set())
    start = len("So much for that: ")
    assert got[1] == [(start + len("konto "), start + len(planted[1]))]


@pytest.mark.parametrize("label", [None, "en"])
def test_unlabelled_texts_with_letters_are_kept(spark, label):
    # Texts made up for the test. The label, where there is one, is on a document that training never sees.
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 4 == 2)
    rows = [(held, "A plain sentence.", "web", label), (101, "Noch ein Satz.", "web", None),
            (102, "12 + 30 = 42", "web", None), (103, None, "web", None), (104, "漢字", "web", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {held, 101, 104}
