"""What fitted price models rely on: shuffled predictors, price as living area changes, and interactions."""

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.keyed import keyed_uniform
from tablelearn.operators.interactions import interaction_strength
from tablelearn.operators.ranking import rank_by_draw
from tablelearn.plans.home_learners import fit_price_model, price_split
from tablelearn.plans.home_linear import PRICE_NOMINAL, PRICE_NUMERIC
from tablelearn.plans.home_local import fit_price_forest
from tablelearn.plans.homes import SEED
from tablelearn.session import scratch_folder, stage


def shuffled_partners(rows: DataFrame, id_col: str, shuffles: int, seed: int) -> DataFrame:
    """Rows (shuffle, id, partner): in each shuffle, every row is the partner of exactly one row."""
    drawn = rows.select(id_col, F.explode(F.sequence(F.lit(0), F.lit(shuffles))).alias("shuffle")) \
        .withColumn("_u", keyed_uniform(seed, "shuffle", F.col("shuffle"), id_col))
    ranked = stage(rank_by_draw(drawn, ["shuffle"], "_u", id_col, rank_col="_rank"), "shuffles")
    partners = ranked.filter(F.col("shuffle") == 0).select("_rank", F.col(id_col).alias("partner"))
    return ranked.filter(F.col("shuffle") > 0).join(partners, "_rank").select("shuffle", id_col, "partner")


def permutation_importance(model: PipelineModel, sales: DataFrame, features: list[str], shuffles: int = 5,
                           seed: int = SEED) -> DataFrame:
    """Rise of the price error in dollars when one predictor's values are shuffled across ``sales``.

    All predictors of a row come from the same partner in one shuffle, so the
    rows are joined once per shuffle and not once per predictor. Errors are
    compared row by row: a predictor that the model ignores scores exactly 0.
    """
    def squared_error(df, name):
        return model.transform(df).withColumn(name, (F.col("sale_price") - F.exp("log_pred")) ** 2).drop("log_pred")

    own = squared_error(sales.select("sale_id", "sale_price", *features), "_before")
    other = sales.select(F.col("sale_id").alias("partner"), F.struct(*features).alias("_other"))
    pairs = shuffled_partners(sales, "sale_id", shuffles, seed).join(own, "sale_id").join(other, "partner")
    swapped = pairs.withColumn("feature", F.explode(F.array(*[F.lit(c) for c in features]))).select(
        "shuffle", "feature", "sale_price", "_before",
        *[F.when(F.col("feature") == c, F.col(f"_other.{c}")).otherwise(F.col(c)).alias(c) for c in features])
    rise = squared_error(swapped, "_after").groupBy("feature", "shuffle").agg(
        F.avg("_before").alias("before"), F.avg(F.col("_after") - F.col("_before")).alias("more"))
    per_shuffle = rise.withColumn("rise", F.sqrt(F.greatest(F.col("before") + F.col("more"), F.lit(0.0)))
                                  - F.sqrt("before"))
    out = per_shuffle.groupBy("feature").agg(F.avg("rise").alias("rmse_increase"), F.stddev_samp("rise").alias("sd"))
    # One row per predictor.
    return out.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("rmse_increase").desc(), "feature")).cast("int"))


def home_permutation_importance(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Predictors of the price model ranked by how much the held-out error rises when each is shuffled."""
    data = price_split(spark, base_dir, seed)
    model, _, _ = fit_price_model(data.filter(F.col("split") == "train"), seed=seed)
    return permutation_importance(model, data.filter(F.col("split") == "test"), PRICE_NUMERIC + PRICE_NOMINAL,
                                  seed=seed)


def individual_curves(model: PipelineModel, sales: DataFrame, feature: str, grid: list[float]) -> DataFrame:
    """Each sale's predicted price at every grid value of ``feature``, also relative to the first value."""
    at_first = model.transform(sales.withColumn(feature, F.lit(grid[0]))).withColumn("_first", F.exp("log_pred")) \
        .drop("log_pred", feature)
    curves = model.transform(at_first.withColumn(feature, F.explode(F.array(*[F.lit(v) for v in grid]))))
    return curves.select("sale_id", feature, F.exp("log_pred").alias("predicted_price"),
                         (F.exp("log_pred") - F.col("_first")).alias("centred"))


def home_partial_dependence(spark: SparkSession, base_dir: str, points: int = 20, seed: int = SEED) -> DataFrame:
    """Mean predicted price of the training sales as living area runs over its range.

    The curves of the single sales are stored under the checkpoint folder.
    """
    train = price_split(spark, base_dir, seed).filter(F.col("split") == "train")
    model, _, _ = fit_price_model(train, seed=seed)
    low, high = train.agg(F.min("gr_liv_area").cast("double"), F.max("gr_liv_area").cast("double")).first()
    grid = [low + (high - low) * i / (points - 1) for i in range(points - 1)] + [high]
    path = os.path.join(scratch_folder(spark, "price_dependence"), "curves")
    individual_curves(model, train, "gr_liv_area", grid).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).groupBy("gr_liv_area").agg(F.avg("predicted_price").alias("pdp"),
                                                               F.avg("centred").alias("centred_pdp"))


def home_interaction_strength(spark: SparkSession, base_dir: str, points: int = 100, seed: int = SEED) -> DataFrame:
    """How much each predictor's effect on the price depends on the others, in a random forest of the training sales."""
    train = price_split(spark, base_dir, seed).filter(F.col("split") == "train")
    return interaction_strength(train, "sale_id", PRICE_NUMERIC + PRICE_NOMINAL, fit_price_forest(train, seed=seed),
                                points, seed)
