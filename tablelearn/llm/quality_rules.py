"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger holds what was measured
and one bit per failed rule, so a policy is a set of rules: applying another
version, or asking what a policy would keep without one of its rules, reads the
bits and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.documents import read_documents

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
#: Insults; a text full of them is not wanted in training data.
ABUSIVE = frozenset(w.encode() for w in (
    "asshole bastard bitch clown cretin disgusting dumbass freak idiot idiotic idiots imbecile jerk loser losers moron "
    "moronic morons pathetic scum scumbag stupid trash vermin worthless").split())

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals",
            "n_abusive"]

#: Rules in the order of their bits; new rules go to the end, so that stored ledgers stay valid.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "repeated_lines": "10 * n_dup_lines > 4 * n_lines",
    "capitals": "2 * n_capitals > n_letters",
    "no_letters": "n_letters < n_words",
    "abusive": "1000 * n_abusive > n_words",
}
#: What each version of the policy rejects.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "form": ("few_words", "repeated_windows", "symbols", "word_length", "repeated_lines", "capitals", "no_letters"),
    "form_and_tone": tuple(RULES),
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text has twice or more."""
    n = len(words)
    if n < 4:
        return 0
    ids = np.fromiter(map({}.setdefault, words, count()), np.int64, n)
    pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k:n - 2 + k] |= again
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; null is an empty text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    lower = text.lower()
    letters = len(data.translate(None, bytes(b for b in range(128) if not chr(b).isalpha())))
    return (len(words), len(text) - sum(map(data.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words), len(lines),
            letters, sum(a != b for a, b in zip(text, lower)) if len(text) == len(lower) else sum(map(str.isupper, text)),
            sum(w in ABUSIVE for w in lower.encode().translate(_WORDS).split()))


_WORDS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def failure_bits() -> Column:
    """Bit k is set when the k-th rule fails."""
    bits = F.lit(0).cast("bigint")
    for k, condition in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << k)).otherwise(0).cast("bigint"))
    return bits


def policy_bits(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in set(rules))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``MEASURES`` and ``failed``, the bits of the rules each document fails.

    One row per row of ``docs``, repeated rows and null ids included. A null or
    empty text has no words and fails ``few_words``. Columns of ``docs`` other than
    ``doc_id`` and ``text`` are not read.
    """
    def measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T)], ["doc_id", *MEASURES])

    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        measures, "doc_id bigint, " + ", ".join(f"{m} bigint" for m in MEASURES))
    return found.withColumn("failed", failure_bits())


def passes(policy: str = "form_and_tone") -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_bits(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str = "form_and_tone") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects.

    ``only`` is what the policy would keep in addition without the rule. Documents
    are first counted per set of failed rules, so the rest works on a few rows.
    """
    rules = POLICIES[policy]
    sets = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_bits(rules))).alias("bits")).count()
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_bits((r,))).cast("bigint").alias("bit"))
                               for r in rules]))
    own = F.col("r.bit")
    return sets.select("bits", "count", each.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(own) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == own, F.col("count")).otherwise(0)).alias("only"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its measurements, failed rules and whether the current policy keeps it."""
    names = F.array_compact(F.array(*[F.when(F.col("failed").bitwiseAND(F.lit(1 << k)) != 0, F.lit(r))
                                      for k, r in enumerate(RULES)]))
    base = F.col("failed").bitwiseAND(F.lit(policy_bits(POLICIES["base"]))) != 0
    return rule_ledger(read_documents(spark, base_dir)).select(
        "doc_id", *MEASURES[:5], base.alias("base_failed"), passes().alias("kept"), "failed", names.alias("failed_rules"))
