"""Exact ranks without a single-partition window.

A window ordered over a whole table (or over a handful of classes) runs in
one task per group. Both kernels here cut the order into buckets, count the
rows per bucket in a small aggregate, turn the counts into offsets, and
number rows inside each bucket only. Bucket sizes are chosen from the data so
that no bucket outgrows a task, and the join of offsets back to rows shares
its hash partitioning with the per-bucket window, so the rows shuffle once.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 64


def _bucket_count(largest_group: int) -> int:
    return max(MIN_BUCKETS, int(math.ceil(largest_group / ROWS_PER_BUCKET)))


def rank_by_draw(df: DataFrame, group_cols: list[str], draw_col: str, id_col: str,
                 rank_col: str = "rank", count_col: str | None = None) -> DataFrame:
    """1-based rank within each group, ordered by a uniform [0, 1) draw, then by id.

    Adds ``rank_col`` and, when ``count_col`` is given, the group size. Each
    group gets its own bucket count from its size, inside the plan, so no
    action runs before the ranking itself.
    """
    g = list(group_cols) if group_cols else ["_one"]
    data = df if group_cols else df.withColumn("_one", F.lit(1))
    sizes = data.groupBy(*g).agg(F.count("*").alias("_group_n"))
    sizes = sizes.withColumn("_nb", F.greatest(F.lit(MIN_BUCKETS),
                                               F.ceil(F.col("_group_n") / F.lit(ROWS_PER_BUCKET))).cast("int"))
    # One row per group: the caller ranks within classes or strata, a bounded set.
    data = data.join(F.broadcast(sizes), on=g, how="inner")
    with_bucket = data.withColumn("_bucket", F.least(F.floor(F.col(draw_col) * F.col("_nb")),
                                                     F.col("_nb") - 1).cast("int"))
    keys = g + ["_bucket"]
    counts = with_bucket.groupBy(*keys).agg(F.count("*").alias("_c"))
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")

    joined = with_bucket.join(offsets, on=keys, how="inner")
    inner = Window.partitionBy(*keys).orderBy(F.col(draw_col), F.col(id_col))
    ranked = joined.withColumn(rank_col, (F.row_number().over(inner) + F.col("_offset")).cast("long"))
    if count_col:
        ranked = ranked.withColumn(count_col, F.col("_group_n"))
    drop = ["_bucket", "_offset", "_group_n", "_nb"] + ([] if group_cols else ["_one"])
    return ranked.drop(*drop)


def position_by_key(df: DataFrame, key_col: str, position_col: str = "row_number") -> DataFrame:
    """0-based position of each row in ascending order of a unique numeric key.

    Range buckets come from approximate quantiles of the key (a bounded list
    of cut points on the driver); positions inside each bucket are exact.
    """
    n = df.count()
    if n == 0:
        return df.withColumn(position_col, F.lit(None).cast("long"))
    buckets = _bucket_count(n)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(key_col, probs, 1.0 / (4 * buckets)) if probs else []
    splits = [-math.inf] + sorted(set(float(c) for c in cuts)) + [math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_key", outputCol="_bucket_d")
    with_bucket = bucketizer.transform(df.withColumn("_key", F.col(key_col).cast("double")))
    with_bucket = with_bucket.withColumn("_bucket", F.col("_bucket_d").cast("int")).drop("_bucket_d", "_key")

    counts = with_bucket.groupBy("_bucket").agg(F.count("*").alias("_c"))
    # At most one row per bucket: the bucket count is chosen above, so this broadcast is bounded.
    offsets = counts.withColumn("_offset", F.coalesce(
        F.sum("_c").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = with_bucket.join(F.broadcast(offsets.drop("_c")), on="_bucket", how="inner")
    inner = Window.partitionBy("_bucket").orderBy(F.col(key_col))
    ranked = joined.withColumn(position_col, (F.row_number().over(inner) - 1 + F.col("_offset")).cast("long"))
    return ranked.drop("_bucket", "_offset")


def rank_by_value(df: DataFrame, value_col: str, id_col: str, descending: bool = True,
                  rank_col: str = "rank") -> DataFrame:
    """1-based rank over the whole table by a numeric value (descending by default), ties by ascending id.

    Range buckets on the value come from approximate quantiles, so equal
    values share a bucket; the bucket offsets are a table of at most a few
    thousand rows, and rows are numbered inside their bucket only.
    """
    n = df.count()
    if n == 0:
        return df.withColumn(rank_col, F.lit(None).cast("long"))
    sign = -1.0 if descending else 1.0
    keyed = df.withColumn("_key", F.col(value_col).cast("double") * F.lit(sign))
    buckets = _bucket_count(n)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = keyed.approxQuantile("_key", probs, 1.0 / (4 * buckets)) if probs else []
    splits = [-math.inf] + sorted(set(float(c) for c in cuts if c is not None)) + [math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_key", outputCol="_bucket_d", handleInvalid="keep")
    with_bucket = bucketizer.transform(keyed).withColumn("_bucket", F.col("_bucket_d").cast("int")).drop("_bucket_d")
    counts = with_bucket.groupBy("_bucket").agg(F.count("*").alias("_c"))
    # At most one row per bucket: the bucket count is chosen above, so this broadcast is bounded.
    offsets = counts.withColumn("_offset", F.coalesce(
        F.sum("_c").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = with_bucket.join(F.broadcast(offsets.drop("_c")), on="_bucket", how="inner")
    inner = Window.partitionBy("_bucket").orderBy(F.col("_key"), F.col(id_col))
    ranked = joined.withColumn(rank_col, (F.row_number().over(inner) + F.col("_offset")).cast("long"))
    return ranked.drop("_bucket", "_offset", "_key")
