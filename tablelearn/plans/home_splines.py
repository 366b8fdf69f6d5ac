"""Sale prices by regression splines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.splines import fit_splines
from tablelearn.plans.home_learners import price_split
from tablelearn.plans.home_linear import PRICE_NUMERIC
from tablelearn.plans.homes import SEED


def home_mars(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Where the price of a home bends: one row per hinge term of a spline model of the training sales.

    ``gcv_increase`` says how much worse the model gets without the term.
    """
    train = price_split(spark, base_dir, seed).filter(F.col("split") == "train")
    model = fit_splines(train, PRICE_NUMERIC, F.col("sale_price"))
    rows = [(model.name(t), float(c), float(g)) for t, c, g in zip(model.terms, model.coefficients, model.gcv_increase)]
    return spark.createDataFrame(rows, "term string, coefficient double, gcv_increase double")
