"""Where jobs keep their own intermediate tables.

Jobs that cut lineage or stage a merge write under the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without one
gets a private folder; on a cluster that would be an error.
"""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering a private one only when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="tablelearn-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once under the checkpoint folder and read it back.

    Used where a plan reads the same derived table in several branches: the
    branches then scan a Parquet table (with column pruning and pushed
    filters) instead of each recomputing it, and the lineage is cut, so a
    lost executor costs a re-read rather than a recomputation.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
