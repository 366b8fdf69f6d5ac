"""Reproducible splits, folds, bootstraps and samples.

Every draw is a keyed hash of (seed, salt, key), so assignments depend only
on the seed and the key set: never on row order, partitioning, or which
executor happened to recompute a lost partition. Exact sizes come from the
bucketed ranks in :mod:`tablelearn.operators.ranking`.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.keyed import keyed_uniform
from tablelearn.operators.ranking import position_by_key, rank_by_draw


def exact_share_count(n, share: float):
    """floor(share * n) in exact decimal arithmetic (0.7 * 30 is 21, not 20.999...)."""
    return F.floor(n.cast("decimal(38,0)") * F.lit(Decimal(str(share)))).cast("long")


def stratified_split(df: DataFrame, id_col: str, strata_col: str | None, share: float = 0.7,
                     seed: int = 123, salt: str = "split", split_col: str = "split") -> DataFrame:
    """Mark exactly floor(share * n) rows of each stratum as train, the rest as test."""
    groups = [strata_col] if strata_col else []
    drawn = df.withColumn("_u", keyed_uniform(seed, salt, id_col))
    ranked = rank_by_draw(drawn, groups, "_u", id_col, rank_col="_rank", count_col="_n")
    is_train = F.col("_rank") <= exact_share_count(F.col("_n"), share)
    return ranked.withColumn(split_col, F.when(is_train, "train").otherwise("test")).drop("_u", "_rank", "_n")


def stratified_folds(df: DataFrame, id_col: str, strata_col: str | None, folds: int = 10,
                     repeats: int = 1, seed: int = 123, salt: str = "fold") -> DataFrame:
    """One row per (row, repeat) with a fold 1..folds; sizes within a stratum differ by at most one.

    Each repeat salts the draw with its number, so repeats are independent.
    """
    reps = df.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    drawn = reps.withColumn("_u", keyed_uniform(seed, salt, F.col("repeat"), id_col))
    groups = ["repeat"] + ([strata_col] if strata_col else [])
    ranked = rank_by_draw(drawn, groups, "_u", id_col, rank_col="_rank")
    fold = (F.pmod(F.col("_rank") - 1, F.lit(folds)) + 1).cast("int")
    return ranked.withColumn("fold", fold).drop("_u", "_rank")


def modulo_folds(df: DataFrame, id_col: str, folds: int = 5) -> DataFrame:
    """Deterministic folds: position in ascending id order modulo the fold count, plus one."""
    numbered = position_by_key(df, id_col, "row_number")
    return numbered.withColumn("fold", (F.pmod(F.col("row_number"), F.lit(folds)) + 1).cast("int"))


def sample_exact(df: DataFrame, id_col: str, n: int, seed: int = 123, salt: str = "sample") -> DataFrame:
    """Exactly min(n, rows) rows without replacement; a larger n returns a superset."""
    drawn = df.withColumn("_u", keyed_uniform(seed, salt, id_col))
    ranked = rank_by_draw(drawn, [], "_u", id_col, rank_col="_rank")
    return ranked.filter(F.col("_rank") <= n).drop("_u", "_rank")


def bootstrap_counts(df: DataFrame, id_col: str, replicates: int = 25, seed: int = 123,
                     salt: str = "bootstrap") -> DataFrame:
    """Rows (replicate, id, times, oob): each replicate draws n rows uniformly with replacement.

    Draw j of replicate b lands on position floor(u(b, j) * n). The n * B
    draws are generated by ``spark.range`` and counted with a partial
    aggregate, then joined to the numbered rows; every row of every replicate
    is reported, including those drawn zero times.
    """
    spark = df.sparkSession
    numbered = position_by_key(df.select(id_col), id_col, "_pos")
    n = numbered.count()
    draws = spark.range(0, n * replicates).select(
        (F.floor(F.col("id") / n) + 1).cast("int").alias("replicate"),
        F.pmod(F.col("id"), F.lit(n)).alias("_draw"))
    draws = draws.withColumn("_pos", F.floor(keyed_uniform(seed, salt, F.col("replicate"), F.col("_draw")) * n)
                             .cast("long"))
    counts = draws.groupBy("replicate", "_pos").agg(F.count("*").cast("int").alias("times"))
    grid = numbered.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    out = grid.join(counts, on=["replicate", "_pos"], how="left")
    out = out.withColumn("times", F.coalesce(F.col("times"), F.lit(0)))
    return out.select("replicate", id_col, "times", (F.col("times") == 0).alias("oob"))
