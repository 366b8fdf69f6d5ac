"""Long word passages that already stand in an earlier document.

Every 50 consecutive words are an edge of a De Bruijn graph. Edges are grouped
by name (the least hash of the shorter word strings inside them), which turns a
text into paths without inner branches: runs of edges with one name. Equal paths
compact into one by aggregation. Where a name has only one path the graph does
not branch, and joining the path back to its places decides all its edges at
once. Where it branches, the edges of the paths' first places are compared one
by one at their source coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.documents import read_documents, with_text_tag
from tablelearn.llm.repeats import merged, text_runs, with_lists
from tablelearn.llm.rolling import RollingHash, mixed
from tablelearn.session import stage

PASSAGE_WORDS, CORE_WORDS = 50, 12


def word_hashes(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def repeated_passages(texts: DataFrame, length: int = PASSAGE_WORDS, core: int = CORE_WORDS) -> DataFrame:
    """Word spans (``start``, ``size``) of passages that start in a document with a smaller ``doc_id``.

    A null ``doc_id`` counts as larger than any other.
    """
    runs = stage(text_runs(texts, word_hashes, core, length).drop("loops"), "passage-paths")
    path = ["name", "content", "n"]
    paths = stage(runs.groupBy(*path).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("places")), "passage-nodes")
    names = paths.groupBy("name").agg(F.count("*").alias("branches"), F.sum("places").alias("all")).where(F.col("all") > 1)
    known = paths.join(names.select("name", "branches"), "name")
    later = (F.col("doc_id") > F.col("first_id")) | (F.col("doc_id").isNull() & F.col("first_id").isNotNull())
    placed = stage(runs.join(known, path).withColumn("later", later).where(F.col("later") | (F.col("branches") > 1))
                   .select("doc_id", "tag", "start", "n", "later"), "passage-places")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, found) in enumerate(zip(batch.column("text"), batch.column("found"))):
                rolled = RollingHash(word_hashes(text.as_py()))
                at = np.concatenate([np.arange(f["start"], f["start"] + f["n"]) for f in found.as_py()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mixed(rolled(at, length)).view(np.int64)), pa.array(at.astype(np.int32)),
                     batch.column("doc_id").take(pa.array(np.full(len(at), i))),
                     batch.column("tag").take(pa.array(np.full(len(at), i)))], ["edge", "start", "doc_id", "tag"])

    branching = with_lists(texts, placed.where(~F.col("later")), "start", "n").mapInArrow(
        edges, "edge bigint, start int, doc_id bigint, tag int")
    branching = stage(branching, "passage-edges")
    first = branching.groupBy("edge").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("places")).where("places > 1")
    again = branching.join(first.select("edge", "first_id"), "edge").where(later)
    return placed.where("later").select("doc_id", "tag", "start", (F.col("n") + (length - 1)).alias("size")).unionByName(
        again.select("doc_id", "tag", "start", F.lit(length).alias("size")))


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """What is left of each document without passages that an earlier one has.

    Words are separated by ASCII white space. Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (words joined by one space).
    Null texts have no words; rows that share a ``doc_id`` don't remove from each other.
    """
    texts = with_text_tag(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("found").to_pylist()):
                words = text.as_py().encode().split()
                spans = merged(found)
                sizes.append(len(words))
                removed.append(sum(b - a for a, b in spans))
                for a, b in reversed(spans):
                    del words[a:b]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return with_lists(texts, repeated_passages(texts, length), "start", "size", how="left").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def repeated_passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that every document of the corpus loses to earlier ones, and a digest of the rest."""
    return remove_repeated_passages(read_documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
