"""A stored sales table kept current by merging later deliveries into it in place.

The table keeps one state row per sale: its latest delivery (a struct led by
``recorded_at``), every distinct delivery time seen, and is stored as
Parquet partitioned by a hash bucket of ``sale_id``. Merging a batch:

1. reduces the batch to one state row per sale (a partial aggregate);
2. reads only the buckets the batch touches (partition pruning), unions them
   with the batch and reduces again: latest delivery by ``max``, delivery
   times by set union;
3. writes those buckets to a staging folder and logs it as prepared;
4. overwrites just those partitions of the table from the staging folder
   (dynamic partition overwrite) and logs the batch as merged.

A merge that stopped before it was prepared has not touched the table. One
that stopped later is finished from its staging folder before the table is
used again, whatever state its buckets were left in. Both reductions are
idempotent, so applying a batch twice ends in the same table; a batch already
merged is skipped. The clean view applies the same rules as a
full ingest: neighborhood trimmed and lower-cased, a sale whose latest
delivery is rejected left out.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablelearn.sources.homes import SALE_COLUMNS, normalize_neighborhood, rejection_reason

BUCKETS = 64
# Columns of the merged clean table.
UPSERT_COLUMNS = ["sale_id", "parcel_pid", "recorded_at", "sold_at", "neighborhood", "overall_qual", "gr_liv_area",
                  "sale_price", "n_deliveries"]


def _bucket():
    return F.pmod(F.xxhash64("sale_id"), F.lit(BUCKETS)).cast("int")


def state_rows(raw: DataFrame) -> DataFrame:
    """One state row per sale of ``raw``: latest delivery struct, delivery times, bucket."""
    others = [c for c in SALE_COLUMNS if c not in ("sale_id", "recorded_at")]
    latest = F.max(F.struct(F.col("recorded_at"), *[F.col(c) for c in others])).alias("d")
    out = raw.groupBy("sale_id").agg(latest, F.collect_set("recorded_at").alias("delivered_at"))
    return out.withColumn("bucket", _bucket())


def _reduce(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sale_id", "bucket").agg(
        F.max("d").alias("d"), F.array_distinct(F.flatten(F.collect_list("delivered_at"))).alias("delivered_at"))


class SalesTable:
    """A sales state table under ``path`` with its batch log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.data_path = os.path.join(path, "state")
        self.log_path = os.path.join(path, "batches")

    def create(self, raw: DataFrame, batch_id: str) -> None:
        """Build the table from a first set of deliveries (replacing any table there)."""
        state_rows(raw).write.mode("overwrite").partitionBy("bucket").parquet(self.data_path)
        self._log(batch_id, "create")

    def merged_batches(self) -> set[str]:
        """Ids in the batch log (a short table: one row per merged batch)."""
        try:
            log = self.spark.read.parquet(self.log_path)
        except AnalysisException:
            return set()
        return {r.batch_id for r in log.filter("kind <> 'prepared'").select("batch_id").collect()}

    def _log(self, batch_id: str, kind: str, staging: str | None = None) -> None:
        row = self.spark.createDataFrame([(batch_id, kind, staging)], "batch_id string, kind string, staging string") \
            .withColumn("logged_at", F.current_timestamp())
        row.write.mode("append").parquet(self.log_path)

    def finish(self) -> None:
        """Complete a merge that stopped between its preparation and its end."""
        done = self.merged_batches()
        log = self.spark.read.parquet(self.log_path)
        for r in log.filter("kind = 'prepared'").orderBy("logged_at").collect():
            if r.batch_id not in done:
                self._publish(r.staging)
                self._log(r.batch_id, "merge")

    def _publish(self, staging: str) -> None:
        """Replace the table's buckets by those in ``staging``."""
        self.spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("bucket").parquet(self.data_path)

    def merge(self, raw: DataFrame, batch_id: str) -> bool:
        """Merge a batch of deliveries; returns False when the batch was merged before."""
        self.finish()
        if batch_id in self.merged_batches():
            return False
        incoming = state_rows(raw)
        touched = sorted(r.bucket for r in incoming.select("bucket").distinct().collect())
        if touched:
            current = self.spark.read.parquet(self.data_path).filter(F.col("bucket").isin(touched))
            merged = _reduce(current.unionByName(incoming))
            staging = os.path.join(self.path, "staging", f"{batch_id}-{uuid.uuid4().hex[:8]}")
            merged.write.mode("overwrite").partitionBy("bucket").parquet(staging)
            self._log(batch_id, "prepared", staging)
            self._publish(staging)
        self._log(batch_id, "merge")
        return True

    def clean(self) -> DataFrame:
        """Current accepted sales, one row per sale."""
        self.finish()
        state = self.spark.read.parquet(self.data_path)
        cols = [F.col("sale_id")] + [F.col(f"d.{c}").alias(c) for c in SALE_COLUMNS if c != "sale_id"]
        out = state.select(*cols, F.size("delivered_at").cast("int").alias("n_deliveries"))
        out = out.withColumn("neighborhood", normalize_neighborhood(F.col("neighborhood")))
        return out.filter(rejection_reason(out).isNull()).select(*UPSERT_COLUMNS)
