"""Packing documents into fixed-length training sequences at a steady source mixture.

Every source is a queue of token streams. Deficit round-robin fills each
sequence: a source earns its share of the window per sequence, spends whole
tokens and carries the rest to the next one. The corpus is cut into partitions
that each get the same share of every queue, so partitions pack in parallel and
the fraction a queue is owed at a cut is carried into the next partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablelearn.functions.broadcast import bounded_broadcast
from tablelearn.llm.documents import read_documents
from tablelearn.llm.tokens import default_tokenizer, load_tokenizer
from tablelearn.session import stage

WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Tokens that one packing task gets; also bounds its memory.
PARTITION_TOKENS = 1 << 19

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, source string")


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Ids of each document and where it starts in its source's stream within its task.

    The position within a task needs no shuffle; ``part`` names the task.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_tokenizer(tokenizer_path)
        end = np.array([END_OF_DOCUMENT], bpe.dtype).tobytes()
        part, filled = TaskContext.get().partitionId(), {}
        for batch in batches:
            ids, starts = [], []
            encoded = bpe.encode_all(text.as_py() for text in batch.column("text"))
            for text_ids, source in zip(encoded, batch.column("source").to_pylist()):
                ids.append(text_ids + end)
                starts.append(filled.get(source, 0))
                filled[source] = starts[-1] + len(ids[-1]) // bpe.dtype.itemsize
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array([part] * len(ids), pa.int64()),
                 pa.array(starts, pa.int64()), pa.array([len(x) // bpe.dtype.itemsize for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], ["doc_id", "source", "part", "local_start", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.col("source").cast("string").alias("source")).mapInArrow(
        encode, "doc_id bigint, source string, part bigint, local_start bigint, n_tokens bigint, ids binary")


def fill_windows(totals: list[int], owed: list[float], window: int) -> list[list[tuple[int, int]]]:
    """Deficit round-robin over queues of ``totals`` tokens: per sequence, (queue, tokens) in order.

    ``owed`` is what each queue carries in. The last tokens, fewer than a window,
    go to sequences whose lengths are powers of two, which need no padding.
    """
    left, deficit, total = list(totals), list(owed), sum(totals)
    quantum = [window * t / total for t in totals] if total else []
    sizes = [window] * (total // window) + [1 << b for b in range(window.bit_length(), -1, -1) if total % window >> b & 1]
    sequences = []
    for size in sizes:
        taken, space = [0] * len(totals), size
        for q in range(len(totals)):
            deficit[q] += quantum[q] * size / window
            taken[q] = max(0, min(int(deficit[q]), left[q], space))
            space -= taken[q]
        if space:
            for q in sorted(range(len(totals)), key=lambda q: taken[q] - deficit[q]):
                more = min(space, left[q] - taken[q], max(1, int(deficit[q]) - taken[q] + 1))
                taken[q] += more
                space -= more
        for q in sorted(range(len(totals)), key=lambda q: taken[q] - left[q]) if space else ():
            more = min(space, left[q] - taken[q])
            taken[q] += more
            space -= more
        for q, n in enumerate(taken):
            deficit[q] -= n
            left[q] -= n
        sequences.append([(q, n) for q, n in enumerate(taken) if n])
    return sequences


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW_TOKENS,
                   partition_tokens: int = PARTITION_TOKENS) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` tokens.

    A document is its ids followed by an end mark; a null text is the end mark
    alone, and documents with a null ``source`` form a queue of their own. Every
    token lies in exactly one piece. Returns ``doc_id``, ``start`` and ``length``
    (within the document), ``ids_crc32`` of the piece's 32-bit ids, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``source``. The driver sees
    one row per source. Repeated rows are packed as often as they come.
    """
    path = tokenizer_path or default_tokenizer()
    dtype = load_tokenizer(path).dtype
    tokens = stage(tokenize(docs, path), "token-ids")
    shares = tokens.groupBy("source", "part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = shares.select(F.col("source").alias("_source"), F.col("part").alias("_part"),
                          F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    totals = {r["source"]: r["n"] for r in shares.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    parts = max(1, -(-sum(totals.values()) // partition_tokens))
    placed = tokens.join(bounded_broadcast(bases), tokens["source"].eqNullSafe(F.col("_source")) & (tokens["part"] == F.col("_part")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut each document where its source's stream passes from one partition to the next."""
        for batch in batches:
            rows = []
            for doc, source, base, at, n, ids in zip(*(batch.column(c).to_pylist() for c in (
                    "doc_id", "source", "base", "local_start", "n_tokens", "ids"))):
                first, total, start = base + at, totals[source], 0
                while start < n:
                    slot = ((first + start + 1) * parts - 1) // total
                    end = min(n, (slot + 1) * total // parts - first)
                    rows.append((slot, source, first + start, doc, start, n,
                                 ids[start * dtype.itemsize:end * dtype.itemsize]))
                    start = end
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                if rows else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())],
                ["slot", "source", "position", "doc_id", "start", "doc_tokens", "ids"])

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        slot, queues = int(key[0]), []
        rows = rows.sort_values("position", kind="stable")
        for source, own in rows.groupby("source", dropna=False, sort=True):
            sizes = own["ids"].map(len).to_numpy() // dtype.itemsize
            ids = memoryview(np.frombuffer(b"".join(own["ids"]), dtype).astype("<u4").tobytes())
            queues.append((None if pd.isna(source) else source, own["doc_id"].tolist(), own["start"].tolist(),
                           own["doc_tokens"].tolist(), np.concatenate([[0], np.cumsum(sizes)]).tolist(), ids))
        owed = [slot * totals[q[0]] % parts / parts for q in queues]
        at, doc, out = [0] * len(queues), [0] * len(queues), []
        for k, sequence in enumerate(fill_windows([q[4][-1] for q in queues], owed, window)):
            offset = 0
            for q, n in sequence:
                source, ids_of, starts, lengths, bounds, ids = queues[q]
                while n:
                    a, d = at[q], doc[q]
                    size = min(n, bounds[d + 1] - a)
                    out.append((ids_of[d], starts[d] + a - bounds[d], size, zlib.crc32(ids[4 * a:4 * (a + size)]),
                                lengths[d], slot << 20 | k, offset, source))
                    offset, n, at[q] = offset + size, n - size, a + size
                    doc[q] = d + (at[q] == bounds[d + 1])
        made = pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"])
        return made.astype({"doc_id": "Int64"})

    dealt = placed.select("doc_id", "source", "base", "local_start", "n_tokens", "ids").mapInArrow(
        deal, "slot bigint, source string, position bigint, doc_id bigint, start bigint, doc_tokens bigint, ids binary")
    return dealt.groupBy("slot").applyInPandas(pack, PIECES)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole corpus packed into training sequences of 2,048 tokens."""
    return pack_documents(read_documents(spark, base_dir))
