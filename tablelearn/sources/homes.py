"""Property-sale deliveries: from raw deliveries to one clean row per sale.

A sale can be delivered several times: exact copies, and later corrections
with a new ``recorded_at``. The current state of a sale is its latest
delivery. A sale whose current delivery has no usable price or living area
is set aside in a quarantine table with the reason instead of being dropped
silently.

The reduction is a single hash aggregate keyed on ``sale_id``: partial
aggregation runs map-side, so copies collapse before the shuffle, and no
window sort is needed. ``max`` over a struct that leads with ``recorded_at``
picks the latest delivery deterministically (deliveries equal in
``recorded_at`` are exact copies).
"""

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.session import stage
from tablelearn.sources.readers import read_table

# Columns of the clean sales table, in table order, before n_deliveries.
SALE_COLUMNS = [
    "sale_id", "parcel_pid", "recorded_at", "sold_at", "neighborhood", "ms_subclass", "overall_qual",
    "year_built", "year_remod", "gr_liv_area", "first_flr_sf", "total_bsmt_sf", "lot_area", "lot_frontage",
    "bedrooms", "full_baths", "garage_type", "garage_cars", "garage_area", "screen_porch", "latitude",
    "longitude", "sale_condition", "sale_price",
]

# Numeric columns of the clean table that describe a sale (its id excluded).
NUMERIC_COLUMNS = [
    "year_built", "year_remod", "gr_liv_area", "first_flr_sf", "total_bsmt_sf", "lot_area", "lot_frontage",
    "bedrooms", "full_baths", "garage_cars", "garage_area", "screen_porch", "latitude", "longitude",
    "sale_price", "n_deliveries",
]

MIN_PRICE = 1000.0


def normalize_neighborhood(col):
    """Trim surrounding white space and lower-case, so case and padding never split an area."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def rejection_reason(df: DataFrame):
    """Why a current delivery cannot be used, or null when it can."""
    return (F.when(F.col("sale_price").isNull() | F.isnan("sale_price"), F.lit("null_price"))
            .when(F.col("sale_price") < MIN_PRICE, F.lit("low_price"))
            .when(F.col("gr_liv_area").isNull() | (F.col("gr_liv_area") <= 0), F.lit("bad_living_area")))


def current_deliveries(raw: DataFrame) -> DataFrame:
    """One row per sale: its latest delivery, the distinct delivery times seen, and a rejection reason."""
    others = [c for c in SALE_COLUMNS if c not in ("sale_id", "recorded_at")]
    latest = F.max(F.struct(F.col("recorded_at"), *[F.col(c) for c in others])).alias("d")
    agg = raw.groupBy("sale_id").agg(latest, F.collect_set("recorded_at").alias("delivered_at"))
    cols = [F.col("sale_id")] + [F.col(f"d.{c}").alias(c) for c in SALE_COLUMNS if c != "sale_id"]
    out = agg.select(*cols, "delivered_at")
    out = out.withColumn("neighborhood", normalize_neighborhood(F.col("neighborhood")))
    out = out.withColumn("n_deliveries", F.size("delivered_at").cast("int"))
    return out.withColumn("reason", rejection_reason(out))


def clean_from_current(current: DataFrame) -> DataFrame:
    return current.filter(F.col("reason").isNull()).select(*SALE_COLUMNS, "n_deliveries")


def clean_sales_from_raw(raw: DataFrame) -> DataFrame:
    """Clean table: one current, accepted row per sale."""
    return clean_from_current(current_deliveries(raw))


def rejected_sales_from_raw(raw: DataFrame) -> DataFrame:
    """Quarantine: sales whose current delivery is rejected, with the reason."""
    return current_deliveries(raw).filter(F.col("reason").isNotNull()).select(
        *SALE_COLUMNS, "n_deliveries", "reason")


def clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales read from the delivered ``homes`` table under ``base_dir``."""
    return clean_sales_from_raw(read_table(spark, base_dir, "homes"))


def staged_clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales written once to the checkpoint folder, for jobs that read them in several branches."""
    return stage(clean_sales(spark, base_dir), "clean_sales")


def write_sales_tables(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Ingest job: write the clean table and the quarantine table under ``out_dir``.

    Both outputs are overwritten, so a rerun replaces them and never appends.
    The current deliveries are persisted once and both tables are cut from them.
    """
    current = current_deliveries(read_table(spark, base_dir, "homes")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean_path = os.path.join(out_dir, "clean_sales")
        quarantine_path = os.path.join(out_dir, "rejected_sales")
        clean_from_current(current).write.mode("overwrite").parquet(clean_path)
        (current.filter(F.col("reason").isNotNull()).select(*SALE_COLUMNS, "n_deliveries", "reason")
         .write.mode("overwrite").parquet(quarantine_path))
    finally:
        current.unpersist()
    return {"clean": clean_path, "rejected": quarantine_path}
