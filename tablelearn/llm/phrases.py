"""Phrases whose words belong together, per language, from counts of all their occurrences.

Every word starts a suffix of its piece of text, cut after four words. A first
pass over the texts counts words and pairs in a table of hashed slots, which
shows where no frequent phrase can begin or go on; there suffixes end early. Their
first words then send them to groups that fit in memory, longer beginnings where
a word or pair is very common. Each group sorts its suffixes into a subtree, and
the count of a phrase is the sum of the leaves below its node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.documents import read_documents
from tablelearn.llm.rolling import mixed
from tablelearn.session import stage

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
#: Text that is split into words at once, in bytes.
CHUNK_BYTES = 1_000_000
#: Short suffixes that a task adds up before it sends them.
COMBINED_ROWS = 150_000
#: Word positions whose suffixes form one group.
GROUP_WORDS = 500_000

_BREAKS = b".,;:!?\n\v\f\r"
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_BREAKS))


class Words:
    """The words of some text in order: ``codes`` into ``names``, and ``ends``, true for the last word of a piece."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        inside = np.r_[False, (data != 32) & (data != 10), False]
        edges = np.flatnonzero(inside[1:] != inside[:-1]).astype(np.int32)
        if not len(edges):
            self.codes, self.ends, self.names = np.empty(0, np.int64), np.empty(0, bool), pa.array([], pa.string())
            return
        # words and the gaps behind them alternate
        both = pa.Array.from_buffers(pa.binary(), len(edges), [None, pa.py_buffer(np.r_[edges, np.int32(len(data))]), pa.py_buffer(text)])
        words = both.take(pa.array(np.arange(0, len(edges), 2))).dictionary_encode()
        self.codes = words.indices.to_numpy().astype(np.int64)
        self.names = words.dictionary.cast(pa.string())
        breaks = np.r_[0, np.cumsum(data == 10)]
        self.ends = np.r_[breaks[edges[2::2]] > breaks[edges[1:-1:2]], True]

    def hashes(self, lang: str) -> np.ndarray:
        """Hash of every word, the same on all machines, different per language."""
        salt = pd.util.hash_array(np.array([lang], object))[0]
        return mixed(pd.util.hash_array(self.names.to_numpy(zero_copy_only=False), categorize=False) ^ salt)[self.codes]


def pair_hashes(words: np.ndarray) -> np.ndarray:
    return mixed(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of all texts, by language and in portions; a piece is never cut."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text = (text.as_py() or "").encode().translate(_FOLD)
            while len(text) > CHUNK_BYTES and (cut := text.find(b"\n", CHUNK_BYTES)) >= 0:
                yield lang, Words(text[:cut])
                text = text[cut + 1:]
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= CHUNK_BYTES:
                yield lang, Words(b"\n".join(held.pop(lang)))
                del sizes[lang]
    for lang, texts in held.items():
        yield lang, Words(b"\n".join(texts))


def slot_table(texts: DataFrame, bits: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bitmaps over ``2**bits`` hashed slots of words and pairs: counted ``least`` times, and over ``most`` times.

    Only a slot with ``least`` counts can hold a frequent word or pair. The bitmaps
    have a fixed size, whatever the corpus.
    """
    shift = np.uint64(64 - bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            slots, times = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(slots), pa.array(times)], ["slot", "n"])

        for lang, words in _chunks(batches):
            if len(words.codes):
                own = words.hashes(lang)
                held += [(own >> shift).astype(np.int32), (pair_hashes(own)[~words.ends[:-1]] >> shift).astype(np.int32)]
            if sum(map(len, held)) > 1_500_000:
                yield counted()
        if held:
            yield counted()

    slots = texts.mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.expr("shiftleft(1L, slot % 64)")
    cells = slots.groupBy(F.expr("slot div 64").alias("cell")).agg(
        F.bit_or(bit).alias("frequent"), F.bit_or(F.when(F.col("n") > most, bit).otherwise(F.lit(0).cast("bigint"))).alias("heavy")).toArrow()
    maps = np.zeros((2, max(1, 2 ** bits // 64)), np.int64)
    for row, name in zip(maps, ("frequent", "heavy")):
        row[cells.column("cell").to_numpy()] = cells.column(name).to_numpy()
    return maps[0], maps[1]


def _is_set(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63)).astype(np.int64)) & 1 == 1


def suffixes(texts: DataFrame, bits: int, least: int, most: int, groups: int) -> DataFrame:
    """Counted suffixes by ``grp`` and ``lang``, see :func:`packed`; an empty suffix stands for words too rare to matter.

    Every suffix has its count ``n`` and ``spread``: phrases of up to that many words
    that begin it may have more leaves in other groups. Its mark is ``4 * n + spread``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(slot_table(texts, bits, least, most))
    shift = np.uint64(64 - bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Longer suffixes seldom come again; those of one or two words do, and are added up first."""
        held: list[pa.RecordBatch] = []
        for short, long in cut_portions(batches):
            yield packed(long)
            held.append(short)
            if sum(map(len, held)) > COMBINED_ROWS:
                held = combined(held)
                if sum(map(len, held)) > COMBINED_ROWS // 2:
                    yield from map(packed, held)
                    held = []
        if held:
            yield from map(packed, combined(held))

    def combined(portions: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        keys = ["grp", "lang", "suffix", "spread"]
        summed = pa.Table.from_batches(portions).group_by(keys).aggregate([("n", "sum")])
        return summed.rename_columns({"n_sum": "n"}).select([*keys, "n"]).to_batches()

    def cut_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
        frequent, heavy = shared.value
        for lang, words in _chunks(batches):
            n = len(words.codes)
            if not n:
                continue
            own = words.hashes(lang)
            pairs = np.r_[pair_hashes(own), np.uint64(0)]
            goes_on = np.r_[~words.ends[:-1] & _is_set(frequent, pairs[:-1] >> shift), np.zeros(MAX_WORDS, bool)]
            length = _is_set(frequent, own >> shift).astype(np.int64)
            for k in range(1, MAX_WORDS):
                length += (length == k) & goes_on[k - 1:n + k - 1]
            none = len(words.names)
            codes = np.r_[words.codes, np.zeros(MAX_WORDS, np.int64)]
            columns = [np.where(length > k, codes[k:n + k], none) for k in range(MAX_WORDS)]
            key = columns[0]
            for column in columns[1:]:  # numbers below n for the beginnings so far, then one word more
                key = np.unique(key, return_inverse=True)[1] * (none + 1) + column
            _, first, times = np.unique(key, return_index=True, return_counts=True)
            parts = [words.names.take(pa.array(c[first], mask=c[first] == none)) for c in columns]
            parts[0] = parts[0].fill_null("")
            # suffixes are grouped by their first word, below a heavy word by two, below a heavy pair by three
            words_left, third = length[first], np.minimum(first + 2, n - 1)
            spread = ((words_left > 0) & _is_set(heavy, own[first] >> shift)).astype(np.int32)
            spread += (spread == 1) & (words_left > 1) & _is_set(heavy, pairs[first] >> shift)
            group = np.where((spread > 0) & (words_left > 1), pairs[first], own[first])
            group = np.where((spread > 1) & (words_left > 2), mixed(pairs[first] + own[third]), group)
            group = np.where(words_left > 0, group, np.uint64(0))
            rows = pa.RecordBatch.from_arrays(
                [pa.array((group % np.uint64(groups)).astype(np.int32)), pa.array([lang] * len(first), pa.string()),
                 pc.binary_join_element_wise(*parts, " ", null_handling="skip"), pa.array(spread), pa.array(times)],
                ["grp", "lang", "suffix", "spread", "n"])
            yield rows.filter(pa.array(words_left <= 2)), rows.filter(pa.array(words_left > 2))

    return texts.mapInArrow(cut, "grp int, lang string, suffixes string, marks array<bigint>")


def packed(rows: pa.RecordBatch) -> pa.RecordBatch:
    """One row per group and language: its suffixes as lines of one text, which compresses well, with a mark for each."""
    grp, langs = rows.column("grp").to_numpy(), rows.column("lang").dictionary_encode()
    codes = langs.indices.to_numpy()
    order = np.lexsort((codes, grp))
    new = np.ones(len(order), bool)
    new[1:] = (grp[order[1:]] != grp[order[:-1]]) | (codes[order[1:]] != codes[order[:-1]])
    first = np.flatnonzero(new)
    bounds = pa.array(np.r_[first, len(order)].astype(np.int32))
    marks = 4 * rows.column("n").to_numpy() + rows.column("spread").to_numpy()
    return pa.RecordBatch.from_arrays(
        [pa.array(grp[order[first]]), rows.column("lang").take(pa.array(order[first])),
         pc.binary_join(pa.ListArray.from_arrays(bounds, rows.column("suffix").take(pa.array(order))), "\n"),
         pa.ListArray.from_arrays(bounds, pa.array(marks[order]))], ["grp", "lang", "suffixes", "marks"])


def unpacked(group: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes, the row each came in, their counts and spreads."""
    lines = pc.split_pattern(group.column("suffixes").combine_chunks(), "\n")
    marks = group.column("marks").combine_chunks().flatten().to_numpy()
    return lines.flatten(), np.repeat(np.arange(len(group)), np.diff(lines.offsets.to_numpy())), marks // 4, marks % 4


def subtree(group: pa.Table, least: int) -> pa.Table:
    """Nodes of the suffix tree over one group: phrases that begin suffixes, with the sums of their leaves.

    Leaves out what counts fewer than ``least``, unless other groups hold more of it.
    """
    suffix, came_in, leaves, spread = unpacked(group)
    words = pc.split_pattern(suffix, " ")
    sizes = np.diff(words.offsets.to_numpy())
    held = words.flatten().dictionary_encode()
    ids = np.full((len(suffix), MAX_WORDS + 1), -1, np.int32)
    langs = group.column("lang").combine_chunks().dictionary_encode()
    ids[:, 0] = langs.indices.to_numpy()[came_in]
    row = np.repeat(np.arange(len(suffix)), sizes)
    ids[row, 1 + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = held.indices.to_numpy()
    order = np.lexsort(ids.T[::-1])
    ids, leaves, spread = ids[order], leaves[order], spread[order]
    names = np.append(held.dictionary.to_numpy(zero_copy_only=False), "")
    empty = np.flatnonzero(names[:-1] == "")  # the only word of an empty suffix
    starts, out = np.arange(len(ids)) == 0, []
    for depth in range(MAX_WORDS + 1):
        starts[1:] |= ids[1:, depth] != ids[:-1, depth]
        first = np.flatnonzero(starts)
        total = np.add.reduceat(leaves, first)
        kept = (ids[first, depth] >= 0) & ((total >= least) | (depth <= spread[first]))
        if depth:
            kept &= ~np.isin(ids[first, depth], empty)
        out.append((first[kept], total[kept], depth))
    phrase = [" ".join(names[ids[i, 1:depth + 1]]) for first, _, depth in out for i in first]
    return pa.table({"lang": langs.dictionary.take(pa.array(ids[np.concatenate([f for f, *_ in out]), 0])),
                     "phrase": pa.array(phrase, pa.string()),
                     "words": pa.array(np.repeat([d for *_, d in out], [len(f) for f, *_ in out]).astype(np.int32)),
                     "n": pa.array(np.concatenate([t for _, t, _ in out]))})


def phrase_counts(docs: DataFrame, least: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases of up to four words with ``n >= least``.

    The phrase of no words counts all words of its language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(28, max(16, (size // 16).bit_length()))
    groups = max(1, size // (6 * GROUP_WORDS))
    counted = suffixes(texts, bits, least, GROUP_WORDS // 8, groups).groupBy("grp").applyInArrow(
        lambda group: subtree(group, least), "lang string, phrase string, words int, n bigint")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words per language whose parts rarely occur without each other.

    A phrase counts ``a`` times in all, its parts at the weakest cut ``l`` and ``r``
    times; the score is 2,000,000 * a / (l + r), rounded down. Phrases that nearly
    always stand inside one longer phrase are left out. ``n`` counts the words of the
    language. Words are lower-cased (A-Z); phrases don't cross punctuation or line
    ends. A null ``lang`` is ``und``, a null text has no words, repeated rows count as
    often as they come, and other columns are not read. Equal scores go to the more
    frequent phrase, then by its bytes.
    """
    counts = stage(phrase_counts(docs, least), "phrase-counts")
    words = F.split("phrase", " ")
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), words.alias("w"))
    parts = counts.where("words between 1 and 3").select("lang", F.col("phrase").alias("part"), "n")
    cuts = found.select("lang", "phrase", "words", "a", "w", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "lang", "phrase", "words", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("left_part"),
        F.expr("array_join(slice(w, k + 1, words - k), ' ')").alias("right_part"))
    cuts = cuts.join(parts.withColumnsRenamed({"part": "left_part", "n": "l"}), ["lang", "left_part"]).join(
        parts.withColumnsRenamed({"part": "right_part", "n": "r"}), ["lang", "right_part"])
    score = F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "words", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(w, i, m), ' '))))")
    longest = found.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    kept = weakest.join(longest, ["lang", "phrase"], "left").where(
        "longer is null or 100 * cast(longer as decimal(19,0)) < 80 * cast(a as decimal(19,0))")
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    salted = kept.withColumn("salt", F.pmod(F.hash("phrase"), F.lit(64)))
    first = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the corpus."""
    return collocations(read_documents(spark, base_dir))
