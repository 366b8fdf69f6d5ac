"""Exact duplicates through a stored digest index.

The index is a Parquet table of text digests, bucketed and sorted by digest.
A batch of documents is reduced to one row per digest, matched against the
index by a sort-merge anti-join (the index side needs neither shuffle nor
re-bucketing) and only unseen digests are appended. Texts are equal when they
are identical after lower-casing A-Z.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.documents import ascii_lower, read_documents
from tablelearn.session import scratch_folder, stage

EXACT_COPIES_SQL = """
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
), kept AS (
    SELECT text_sha256, max(doc_id) AS keep_id, count(*) AS group_size FROM digests GROUP BY text_sha256
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256
FROM digests JOIN kept USING (text_sha256)
"""


#: Texts per bucket of an index, about 100 MB of digests; small corpora still get LEAST_BUCKETS.
BUCKET_TEXTS = 2_000_000
LEAST_BUCKETS = 16


def buckets_for(texts: int) -> int:
    return max(LEAST_BUCKETS, -(-texts // BUCKET_TEXTS))


def open_index(spark: SparkSession, path: str, buckets: int) -> str:
    """Register the digest index stored at ``path`` (created when absent); returns its table name.

    ``buckets`` is fixed for the life of an index; :func:`buckets_for` gives it
    for the number of texts expected.
    """
    table = f"digest_index_{zlib.crc32(path.encode()):08x}"
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT, group_size BIGINT)
        USING parquet LOCATION '{path}'
        CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS""")
    return table


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of every normalised text; a null text counts as empty."""
    return docs.select("doc_id", F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256).alias("digest"))


def add_batch(digests: DataFrame, index: str, buckets: int) -> None:
    """Append the digests that the index does not hold yet, each with its keeper in this batch.

    The keeper of equal texts is the largest ``doc_id`` (a null one loses to any
    other). Digests already in the index keep their first keeper, so running a
    batch again changes nothing.
    """
    spark = digests.sparkSession
    batch = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    unseen = batch.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    unseen.repartition(buckets, "digest").select("digest", "keep_id", "group_size").write.insertInto(index)


def mark_copies(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """One row per document with the keeper of its text.

    ``docs`` enters a fresh index as one batch, with ``buckets`` by the number of
    rows unless given. Returns ``doc_id``, ``keep_id``,
    ``group_size`` (rows with that text), ``kept`` and ``text_sha256``. Rows that
    repeat the keeper's ``doc_id`` with its text are one document and are all
    kept; other columns of ``docs`` are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    digests = stage(text_digests(docs), "text-digests")
    buckets = buckets or buckets_for(digests.count())
    index = open_index(spark, scratch_folder(spark, "digest-index"), buckets)
    add_batch(digests, index, buckets)
    known = spark.table(index)
    return digests.join(known.hint("merge"), "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """The rows of ``docs`` whose text has no keeper with a larger ``doc_id``, all columns unchanged."""
    dropped = mark_copies(docs, buckets).where(~F.col("kept")).select(
        F.col("doc_id").alias("_copy_id"), F.col("text_sha256").alias("_copy_digest"))
    digest = F.sha2(ascii_lower(F.coalesce(docs["text"], F.lit(""))), 256)
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["_copy_id"]) & (digest == dropped["_copy_digest"]),
                     "left_anti")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of the corpus with the one that stays among its exact copies."""
    return mark_copies(read_documents(spark, base_dir))
