"""Basket lines as a stream: redeliveries dropped, accepted lines written, daily product totals kept.

The source is a folder of Parquet files of delivered lines, read in arrival
order. Each micro-batch:

* joins the fixed product list (a broadcast stream-static join) and applies
  the same acceptance rules as the batch ingest;
* drops redeliveries by an anti-join with the lines stored by earlier batches,
  so a line counts however late its file comes. Copies of a line are exact and
  share ``received_at``, which limits the join to the arrival times of the batch;
* in ``foreachBatch``, overwrites this batch's partition of the accepted-line
  table and of the partial daily totals. A batch replayed after a stop
  rewrites the same partitions, so a restart never double counts, and the
  checkpoint makes it resume after the last committed batch.

Lines arrive up to weeks after their sale day and all of them count, so
totals are partial sums per batch, added up when read: no day is ever
closed.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.dates import utc_date
from tablelearn.sources.baskets import LINE_COLUMNS, line_rejection_reason
from tablelearn.sources.schemas import SCHEMAS


def accepted_line_stream(spark: SparkSession, landing_dir: str, products: DataFrame,
                         files_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame of accepted lines from the Parquet files under ``landing_dir``."""
    lines = (spark.readStream.schema(SCHEMAS["basket_lines"]).option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing_dir))
    # The product list is a fixed dimension of a few dozen rows.
    catalogue = F.broadcast(products.select("product_id", F.col("name").alias("product_name")))
    out = lines.join(catalogue, on="product_id", how="left").withColumn("sale_day", utc_date(F.col("scanned_at")))
    return out.filter(line_rejection_reason().isNull()).select(*LINE_COLUMNS)


def unseen_lines(batch: DataFrame, lines_path: str, batch_id: int) -> DataFrame:
    """One copy of each line of ``batch`` that no earlier batch has stored."""
    distinct = batch.dropDuplicates(["line_id"])
    if batch_id == 0:
        return distinct
    first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
    stored = (batch.sparkSession.read.parquet(lines_path)
              .filter((F.col("batch_id") < batch_id) & F.col("received_at").between(F.lit(first), F.lit(last)))
              .select("line_id"))
    return distinct.join(stored, "line_id", "left_anti")


def daily_totals(lines: DataFrame) -> DataFrame:
    """(sale_day, product_id, n_lines, units, revenue) of accepted distinct lines."""
    return lines.groupBy("sale_day", "product_id").agg(
        F.count("*").alias("n_lines"), F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))


def run_line_stream(spark: SparkSession, landing_dir: str, products: DataFrame, out_dir: str,
                    checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Process every file now in ``landing_dir`` (resuming from the checkpoint), then stop."""
    lines_path = os.path.join(out_dir, "lines")
    partial_path = os.path.join(out_dir, "partial_totals")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = unseen_lines(batch, lines_path, batch_id).persist()
        try:
            batch.write.mode("overwrite").parquet(os.path.join(lines_path, f"batch_id={batch_id}"))
            daily_totals(batch).write.mode("overwrite").parquet(os.path.join(partial_path, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    query = (accepted_line_stream(spark, landing_dir, products, files_per_batch).writeStream
             .foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily product totals so far: the per-batch partial sums added up."""
    partial = spark.read.parquet(os.path.join(out_dir, "partial_totals"))
    out = partial.groupBy("sale_day", "product_id").agg(
        F.sum("n_lines").cast("long").alias("n_lines"), F.sum("units").cast("long").alias("units"),
        F.sum("revenue").alias("revenue"))
    return out.select("sale_day", F.col("product_id").cast("int"), "n_lines", "units", "revenue")
