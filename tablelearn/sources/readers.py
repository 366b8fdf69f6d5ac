"""Readers of the delivered tables, always with their declared schema."""

import os

from pyspark.sql import DataFrame, SparkSession

from tablelearn.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one delivered table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
