"""How strongly each column of a model acts together with the others (Friedman's H statistic)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.local_explain import background_draws
from tablelearn.session import stage


def interaction_strength(rows: DataFrame, id_col: str, features: list[str], predict: Callable[[DataFrame], DataFrame],
                         points: int = 100, seed: int = 123) -> DataFrame:
    """Rows (feature, h): 0 where a column only adds its own effect, near 1 where its effect hangs on the others.

    Dependence is measured on ``points`` random rows, as it takes their number
    squared predictions per column. A prediction with one column of row i and
    the others of row k counts for the mean over i's column and for the mean
    over k's others, so both dependence functions come from the same scores.
    ``predict`` adds ``prediction``. A model that is constant there has no
    interactions; no rows give no result.
    """
    size = min(points, rows.count())
    if size == 0:
        return rows.sparkSession.createDataFrame([], "feature string, h double")
    drawn = stage(background_draws(rows, id_col, features, size, seed), "interaction_points")
    one = drawn.select(F.col("_draw").alias("_one"), F.col("_other").alias("_own"),
                       F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("_draw"))
    mixed = one.join(drawn, "_draw").withColumn("_changed", F.explode(F.array(*[F.lit(c) for c in features]))).select(
        "_one", "_draw", "_changed", *[F.when(F.col("_changed") == c, F.col(f"_own.`{c}`")).otherwise(F.col(f"_other.`{c}`"))
                                       .alias(c) for c in features])
    scored = stage(predict(mixed).select(F.col("_changed").alias("feature"), "_one", F.col("_draw").alias("_rest"),
                                         F.col("prediction").cast("double").alias("prediction")), "interaction_scores")
    alone = scored.groupBy("feature", F.col("_one").alias("_point")).agg(F.avg("prediction").alias("alone"))
    others = scored.groupBy("feature", F.col("_rest").alias("_point")).agg(
        F.avg("prediction").alias("others"), F.max(F.when(F.col("_one") == F.col("_rest"), F.col("prediction"))).alias("joint"))
    left = F.var_pop(F.col("joint") - F.col("alone") - F.col("others"))
    return alone.join(others, ["feature", "_point"]).groupBy("feature").agg(
        F.when(F.var_pop("joint") > 0, F.sqrt(left / F.var_pop("joint"))).otherwise(0.0).alias("h"))
