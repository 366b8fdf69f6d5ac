"""Exact quantiles without holding a whole group in one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, so a large group ends up in one task's memory. Here each group's
value range is cut into equal-width bins; a small table of bin counts locates
the bin holding each wanted order statistic, and only the distinct values of
those few bins are ranked. Repeated values collapse map-side before any
shuffle, so a column that is mostly one value stays cheap.

Quantiles interpolate linearly between order statistics at position
(n - 1) p, the usual definition of an exact sample quantile.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BINS = 4096


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                    bins: int = DEFAULT_BINS) -> DataFrame:
    """Rows ``group_cols + [p, value, n]``: the exact p-quantile of ``value_col`` per group.

    Nulls and NaN are ignored; a group without values yields no rows.
    """
    if not group_cols:
        whole = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value_col, probs, bins)
        return whole.drop("_all")
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    data = df.select(*g, v.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))

    stats = data.groupBy(*g).agg(F.count("*").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    bin_expr = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(bins - 1))).cast("int")

    # One row per group; the number of groups is what the caller asked to summarize.
    binned = data.join(F.broadcast(stats), on=g, how="inner")
    binned = binned.withColumn("_bin", bin_expr)

    # Bin counts: at most groups x bins rows.
    counts = binned.groupBy(*g, "_bin").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))

    # Wanted order statistics: the two positions around (n - 1) p.
    probs_df = df.sparkSession.createDataFrame([(float(p),) for p in probs], "p double")
    wanted = stats.crossJoin(F.broadcast(probs_df))
    pos = (F.col("_n") - 1) * F.col("p")
    wanted = wanted.select(*g, "p", "_n", pos.alias("_pos"),
                           F.explode(F.array_distinct(F.array(F.floor(pos), F.ceil(pos)))).alias("_k"))
    wanted = wanted.join(counts, on=g, how="inner").filter(
        (F.col("_k") >= F.col("_before")) & (F.col("_k") < F.col("_before") + F.col("_c")))

    target_bins = wanted.select(*g, "_bin").distinct()
    # Distinct values of the target bins with their multiplicity, then cumulative positions.
    values = (binned.join(F.broadcast(target_bins), on=g + ["_bin"], how="left_semi")
              .groupBy(*g, "_bin", "_v").agg(F.count("*").alias("_m")))
    wv = Window.partitionBy(*g, "_bin").orderBy("_v")
    values = values.withColumn("_end", F.sum("_m").over(wv)).withColumn("_start", F.col("_end") - F.col("_m"))

    located = wanted.join(values, on=g + ["_bin"], how="inner").filter(
        (F.col("_k") - F.col("_before") >= F.col("_start")) & (F.col("_k") - F.col("_before") < F.col("_end")))
    per_k = located.select(*g, "p", "_n", "_pos", "_k", F.col("_v"))
    out = per_k.groupBy(*g, "p", "_n", "_pos").agg(
        F.min_by("_v", "_k").alias("_below"), F.max_by("_v", "_k").alias("_above"),
        F.min("_k").alias("_k0"))
    frac = F.col("_pos") - F.col("_k0")
    value = F.col("_below") + (F.col("_above") - F.col("_below")) * frac
    return out.select(*g, "p", value.alias("value"), F.col("_n").alias("n"))


def exact_quantiles_wide(df: DataFrame, group_cols: list[str], value_col: str,
                         probs: dict[str, float], bins: int = DEFAULT_BINS) -> DataFrame:
    """The same quantiles with one named column per probability."""
    q = exact_quantiles(df, group_cols, value_col, list(probs.values()), bins)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name) for name, p in probs.items()]
    return q.groupBy(*group_cols).agg(*aggs)
