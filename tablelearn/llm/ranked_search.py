"""Ranked word search: the best documents for each query text.

Documents are reduced to the terms that some query uses, ordered from the
commonest term to the rarest, and share the paths of a trie. Every node knows the
greatest count of each term and the least length norm below it, which bounds the
score of all its documents. Each query walks the trie depth first, best branch
first, and skips what can't enter its list any more.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.decontamination import words_of
from tablelearn.llm.documents import read_documents
from tablelearn.session import stage
from tablelearn.sources.readers import table_path

TOP = 50
#: Query text that is searched in one pass; more queries take several passes.
BLOCK_BYTES = 500_000
#: Cells (documents x terms) of one trie, and documents below which a branch isn't split.
TRIE_CELLS = 8_000_000
LEAF_DOCS = 64


def term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms and how often it has each of the numbered ones."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                held = Counter(map(number, words))
                held.pop(None, None)
                sizes.append(len(words))
                terms.append(list(held))
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        count, "doc_id bigint, n_terms bigint, terms array<int>, counts array<bigint>")


def scores(counts: np.ndarray, norms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each row of term counts; grows with a count and falls with the norm."""
    return (1_000_000_000 * counts // (1000 * counts + 20 * norms[:, None])) @ weights


class TermTrie:
    """Documents (``terms`` ascending by rarity, ``counts``, ``norms``) under their shared prefixes.

    ``children`` of a node are nodes; a leaf has none and holds the documents
    ``first`` to ``last`` of the trie's order.
    """

    def __init__(self, terms: list[np.ndarray], counts: list[np.ndarray], norms: np.ndarray, ids: list, width: int):
        keys = [t.astype(">u4").tobytes() for t in terms]
        order = sorted(range(len(keys)), key=keys.__getitem__)
        self.norms, self.ids = norms[order], [ids[i] for i in order]
        self.counts = np.zeros((len(order), width), np.int64)
        self.shared = np.zeros(len(order) + 1, np.int64)
        for row, i in enumerate(order):
            self.counts[row, terms[i]] = counts[i]
            if row:
                before, own = terms[order[row - 1]], terms[i]
                size = min(len(before), len(own))
                differ = np.flatnonzero(before[:size] != own[:size])
                self.shared[row] = differ[0] if len(differ) else size
        self.children: list[list[int]] = []
        self.span: list[tuple[int, int]] = []
        self.grow(len(order))
        self.most = np.zeros((len(self.span), width), np.int64)
        self.least = np.zeros(len(self.span), np.int64)
        for node in reversed(range(len(self.span))):
            below, (first, last) = self.children[node], self.span[node]
            self.most[node] = (self.most[below] if below else self.counts[first:last]).max(axis=0)
            self.least[node] = (self.least[below] if below else self.norms[first:last]).min()

    def grow(self, n: int) -> None:
        """Split every range of documents where its common prefix ends; small neighbours share a leaf."""
        waiting = [(0, n, -1)]
        while waiting:
            first, last, parent = waiting.pop()
            node = len(self.span)
            self.span.append((first, last))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if last - first <= LEAF_DOCS:
                continue
            inner = self.shared[first + 1:last]
            cuts = [first, *(first + 1 + np.flatnonzero(inner == inner.min())).tolist(), last]
            begin = first
            for a, b in zip(cuts, cuts[1:]):
                if b - a > LEAF_DOCS:
                    if a > begin:
                        waiting.append((begin, a, node))
                    waiting.append((a, b, node))
                    begin = b
                elif b - begin > LEAF_DOCS:
                    waiting.append((begin, a, node))
                    begin = a
            if begin < last:
                waiting.append((begin, last, node))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple], top: int) -> None:
        """Add documents to the heap ``best`` of (score, -doc_id), the worst of ``top`` entries first."""
        path = [(None, 0)]
        while path:
            bound, node = path.pop()
            least = best[0][0] if len(best) == top else 1
            if bound is not None and bound < least:
                continue
            below = self.children[node]
            if below:
                bounds = scores(self.most[np.ix_(below, terms)], self.least[below], weights)
                path += sorted((b, child) for b, child in zip(bounds.tolist(), below) if b >= least)
                continue
            first, last = self.span[node]
            found = scores(self.counts[first:last, terms], self.norms[first:last], weights)
            for i in np.flatnonzero(found >= least).tolist():
                entry = (int(found[i]), self.ids[first + i])
                if len(best) < top:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def _search_block(docs: DataFrame, queries: list[tuple[object, list[bytes]]], query_type: str, top: int) -> DataFrame:
    """``queries`` are ids with their distinct terms."""
    numbers = {t: i for i, t in enumerate(sorted({t for _, terms in queries for t in terms}))}
    vectors = stage(term_vectors(docs, numbers), "term-vectors")
    total = vectors.agg(F.count(F.when(F.col("n_terms") > 0, 1)).alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = total["docs"], total["terms"] or 0
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    frequency = np.array([held.get(i, 0) for i in range(len(numbers))], np.int64)
    rarity = np.empty(len(numbers), np.int64)
    rarity[np.argsort(-frequency, kind="stable")] = np.arange(len(numbers))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(f) + 1))) for f in frequency]
    wanted = [(query, np.array([rarity[numbers[t]] for t in terms]), np.array([weight[numbers[t]] for t in terms], np.int64))
              for query, terms in queries if terms]
    shared = docs.sparkSession.sparkContext.broadcast((rarity, wanted))
    arrow_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[query_type]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, wanted = shared.value
        best: list[list[tuple]] = [[] for _ in wanted]
        size = max(LEAF_DOCS, TRIE_CELLS // max(1, len(rarity)))
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                rows = []
                for doc, n, terms, counts in zip(*(part.column(c).to_pylist() for c in ("doc_id", "n_terms", "terms", "counts"))):
                    if terms:
                        own = rarity[terms]
                        order = np.argsort(own)
                        rows.append((-math.inf if doc is None else -doc, 50 + 50 * n * n_docs // n_terms, own[order], np.array(counts)[order]))
                if rows:
                    ids, norms, terms, counts = zip(*rows)
                    trie = TermTrie(terms, counts, np.array(norms, np.int64), ids, len(rarity))
                    for (_, columns, weights), found in zip(wanted, best):
                        trie.search(columns, weights, found, top)
        out = [(query, None if doc == -math.inf else -doc, score) for (query, *_), found in zip(wanted, best) for score, doc in found]
        columns = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (arrow_type, pa.int64(), pa.int64()))],
                                         ["item_id", "doc_id", "score"])

    found = vectors.where(F.size("terms") > 0).mapInArrow(search, f"item_id {query_type}, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` highest-scoring rows of ``docs`` for every ``item_id`` of ``queries`` (``item_id``, ``text``).

    A document scores by the query terms it has, rare terms more, repeats and long
    documents less. Equal scores go to the smaller ``doc_id``, null ids last; a
    repeated row is listed as often as it comes. Rows of ``queries`` that share an
    ``item_id`` (nulls too) are one query. Null and empty texts have no terms, and a
    query without a match gives no row. Queries are searched in blocks of at most
    about ``block_bytes`` of text against all documents. Other columns are not read.
    """
    kind = queries.schema["item_id"].dataType.simpleString()
    if kind not in ("bigint", "int"):
        kind = "string"
    texts = queries.where(F.col("text").isNotNull()).select(F.col("item_id").cast(kind).alias("item_id"), "text")
    blocks = max(1, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    parts = []
    for b in range(blocks):
        terms: dict[object, set[bytes]] = {}
        for item, text in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect():
            terms.setdefault(item, set()).update(words_of(text))
        parts.append(_search_block(docs, [(item, sorted(own)) for item, own in terms.items()], kind, top))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents of the corpus that match each benchmark item best."""
    return best_documents(read_documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark")))
