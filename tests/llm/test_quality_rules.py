"""Quality rules against plain definitions; policies and ablations from stored bits."""

import random
import re
from collections import Counter

from tablelearn.llm import quality_rules

SPACE = r"[\x20\x09-\x0D]"


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        if re.sub(SPACE, "", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def texts():
    draw = random.Random(4)
    parts = ["a", "b", "Ünï", "漢字", "#1", "x|y", "<b>", "WORD", "\x1f", "\x85"]
    gaps = [" ", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\n\n"]
    made = ["".join(draw.choice(parts) + draw.choice(gaps) for _ in range(draw.randint(0, 60))) for _ in range(200)]
    return made + [None, "", "\n", "one", "same line\n" * 70, "word " * 50_000, "to be or not to be or not"]


def test_measures_equal_their_definitions(spark):
    rows = list(enumerate(texts())) + [(3, "again"), (3, "again"), (None, "no id")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, failed string")
    got = quality_rules.rule_ledger(frame).collect()
    assert len(got) == len(rows)
    measured = Counter((r["doc_id"], *(r[m] for m in quality_rules.MEASURES[:5])) for r in got)
    assert measured == Counter((i, *plain_measures(t)) for i, t in rows)


def test_policies_and_ablation_follow_from_the_bits(spark):
    prose = " ".join(f"word{i} and other{i} things." for i in range(40))
    rows = {1: prose, 2: "too short", 3: prose.replace(" ", "### "), 4: prose.upper(), 5: "buy now " * 60, 6: prose + " you pathetic idiot"}
    ledger = quality_rules.rule_ledger(spark.createDataFrame(list(rows.items()), "doc_id bigint, text string")).cache()
    kept = lambda policy: {r["doc_id"] for r in ledger.where(quality_rules.passes(policy)).collect()}
    assert kept("base") == {1, 3, 4, 6}
    assert kept("form") == {1, 6}
    assert kept("form_and_tone") == {1}
    for policy, rules in quality_rules.POLICIES.items():
        for row in quality_rules.ablation(ledger, policy).collect():
            without = quality_rules.policy_bits(tuple(r for r in rules if r != row["rule"]))
            more = ledger.where(f"failed & {without} = 0").count() - len(kept(policy))
            own = ledger.where(f"failed & {quality_rules.policy_bits((row['rule'],))} != 0").count()
            assert (row["only"], row["failed"]) == (more, own)


def test_empty_table(spark):
    empty = quality_rules.rule_ledger(spark.createDataFrame([], "doc_id bigint, text string"))
    assert empty.count() == 0 and quality_rules.ablation(empty).count() == 0
