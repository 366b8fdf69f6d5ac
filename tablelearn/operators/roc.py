"""Rank statistics of a score against a binary label, from value counts.

Rows are first collapsed to (group, value, positives, negatives): a partial
aggregate whose size is the number of distinct values, not the row count.
Cumulative sums then run over those distinct values only.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def class_counts(df: DataFrame, group_cols: list[str], value: Column, positive: Column) -> DataFrame:
    """(group..., value, pos, neg) over rows whose value is present."""
    data = df.select(*group_cols, value.cast("double").alias("value"), positive.cast("int").alias("_pos"))
    data = data.filter(F.col("value").isNotNull() & ~F.isnan("value") & F.col("_pos").isNotNull())
    return data.groupBy(*group_cols, "value").agg(F.sum("_pos").alias("pos"), F.sum(1 - F.col("_pos")).alias("neg"))


def auc_from_counts(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """P(value of a positive > value of a negative) + half the ties, per group."""
    w = Window.partitionBy(*group_cols).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = counts.withColumn("_neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = below.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (F.col("_neg_below") + 0.5 * F.col("neg"))).alias("_wins"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p") * F.col("_n")))
    return agg.select(*group_cols, auc.cast("double").alias("auc"))
