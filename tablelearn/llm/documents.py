"""Reading documents and the text rules that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.sources.readers import table_path


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; letters outside ASCII stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_text_tag(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and ``tag``, a checksum of the text.

    Operators that send findings back to their documents join on ``doc_id`` and
    ``tag``, so rows that share a ``doc_id`` are still judged one by one.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), F.hash(text).alias("tag"))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``doc_id`` and ``tag``; a null ``doc_id`` equals a null ``doc_id``."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["tag"] == right["tag"])


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not in ``rejected`` (``doc_id`` and ``tag``, the hash of ``text``)."""
    gone = rejected.select(F.col("doc_id").alias("_gone_id"), F.col("tag").alias("_gone_tag")).distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(F.col("_gone_id")) & (F.hash(docs["text"]) == F.col("_gone_tag")),
                     "left_anti")
