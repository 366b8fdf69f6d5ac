"""From raw documents to packed training sequences, one stored table per stage.

Each stage reads what the one before it kept. A run that is stopped can be
repeated from the start; every stage writes a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.llm.decontamination import drop_contaminated
from tablelearn.llm.documents import read_documents
from tablelearn.llm.exact_dedup import drop_copies
from tablelearn.llm.language_id import keep_identified
from tablelearn.llm.packing import pack_documents
from tablelearn.llm.simhash import keep_one_per_group
from tablelearn.session import stage
from tablelearn.sources.readers import table_path


def identify(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised."""
    return keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language id", identify),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``; returns the packed pieces."""
    docs = read_documents(spark, base_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
