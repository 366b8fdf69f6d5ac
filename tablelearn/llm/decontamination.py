"""Benchmark passages in training documents, found by Wu-Manber search over words.

Every run of ten consecutive words of a benchmark item is a pattern. The
search looks at the last two words of the current window: a shift table says
how far the window may move before any pattern can end there, so most words
are never compared. A shift of zero leads to the bucket of patterns that end
in these two words, and comparing all their words decides.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.documents import read_documents, without
from tablelearn.sources.readers import table_path

WINDOW_WORDS = 10
#: Benchmark text that one broadcast pattern table is built from; larger benchmarks take several.
BLOCK_BYTES = 8_000_000

_LETTERS = string.ascii_letters + string.digits
_FOLD = bytes(ord(chr(b).lower()) if chr(b) in _LETTERS or b >= 128 else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode().translate(_FOLD).split()


class PatternTable:
    """Shift table and suffix buckets for patterns of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.default = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.ending: dict[tuple, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))

    def add(self, pattern: tuple, item: str) -> None:
        b, m = self.block, self.length
        for end in range(b, m + 1):
            piece = pattern[end - b:end]
            self.shift[piece] = min(self.shift.get(piece, self.default), m - end)
        self.ending[pattern[m - b:]][pattern].add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start and items of every occurrence of a pattern in ``words``."""
        m, b, default = self.length, self.block, self.default
        shift, n, end = self.shift.get, len(words), self.length
        while end <= n:
            step = shift(tuple(words[end - b:end]), default)
            if step:
                end += step
                continue
            items = self.ending[tuple(words[end - b:end])].get(tuple(words[end - m:end]))
            if items:
                yield end - m, items
            end += 1


def pattern_tables(items: list[tuple[str, str]], window: int) -> list[PatternTable]:
    """One table per pattern length: items shorter than ``window`` words are one pattern each."""
    tables: dict[int, PatternTable] = {}
    for item, text in items:
        words = words_of(text)
        m = min(window, len(words))
        if m:
            table = tables.setdefault(m, PatternTable(m))
            for i in range(len(words) - m + 1):
                table.add(tuple(words[i:i + m]), item)
    return list(tables.values())


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


FOUND = "doc_id bigint, tag int, n_words bigint, spans array<struct<start:int,end:int>>, items array<string>"


def _search_block(docs: DataFrame, items: list[tuple[str, str]], window: int) -> DataFrame:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = pattern_tables(shared.value, window)
        for batch in batches:
            counts, spans, found = [], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                hits, names = [], set()
                for table in tables:
                    for start, which in table.search(words):
                        hits.append((start, start + table.length))
                        names |= which
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in _merge(hits)])
                found.append(sorted(names))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("tag"), pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(found, pa.list_(pa.string()))], ["doc_id", "tag", "n_words", "spans", "items"])

    return docs.mapInArrow(search, FOUND)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Words of each document inside any run of ``window`` words of a benchmark item.

    ``benchmark`` (``item_id``, ``text``) is searched in blocks of at most about
    ``block_bytes`` of text, so that no broadcast outgrows that size. Returns
    ``doc_id``, ``tag``, ``n_words``, ``spans`` (word positions, end exclusive, merged) and
    ``items`` (ids as sorted strings), one row per document. Null texts have no
    words; repeated items count once; an item without words matches nothing.
    """
    texts = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                       F.hash("text").alias("tag"))
    parts = []
    for b in range(blocks):
        block = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        parts.append(_search_block(rows, [(r["item_id"] or "", r["text"]) for r in block.collect()], window))
    if blocks == 1:
        return parts[0]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    joined = found.groupBy("doc_id", "tag").agg(
        F.first("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count("*") / blocks).cast("int").alias("rows"))
    return joined.withColumn("spans", _merged_spans(F.col("spans"))).select(
        "doc_id", "tag", "n_words", "spans", "items", F.explode(F.array_repeat(F.lit(1), F.col("rows"))).alias("rows")).drop("rows")


def _merged_spans(spans):
    """Merge sorted overlapping spans: a span opens a run when it starts after all earlier ends."""
    def step(acc, s):
        last = F.element_at(acc, -1)
        joined = F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.struct(
            last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))))
        return F.when(F.size(acc) == 0, F.array(s)).when(s["start"] <= last["end"], joined).otherwise(
            F.concat(acc, F.array(s)))
    return F.aggregate(spans, F.slice(spans, 1, 0), step)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, all columns unchanged."""
    return without(docs, find_benchmark_passages(docs, benchmark).where(F.size("spans") > 0))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of the corpus with how much of it stands in the benchmark, and in which items."""
    found = find_benchmark_passages(read_documents(spark, base_dir),
                                    spark.read.parquet(table_path(base_dir, "benchmark")))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
