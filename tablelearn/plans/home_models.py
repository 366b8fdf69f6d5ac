"""Statistical models of sale prices: least squares, power transforms.

Models read the staged clean sales; only fitted parameters (a few numbers
per coefficient or column) travel to the driver.
"""

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.distributions import t_quantile
from tablelearn.operators.clustering import assign_nearest, best_kmeans
from tablelearn.operators.linear import coefficient_rows, fitted_expr, leverage_expr, ols_fit
from tablelearn.operators.power import power_lambdas
from tablelearn.operators.scaling import standardized_vectors
from tablelearn.session import scratch_folder
from tablelearn.sources.homes import NUMERIC_COLUMNS, staged_clean_sales


def log_price_terms() -> dict:
    """Regressors of the log-price model: living area, year built and their interaction."""
    area, year = F.col("gr_liv_area").cast("double"), F.col("year_built").cast("double")
    return {"gr_liv_area": area, "year_built": year, "gr_liv_area:year_built": area * year}


def fit_log_price(clean: DataFrame):
    return ols_fit(clean, F.log(F.col("sale_price")), log_price_terms())


def home_ols_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficient table of ln(price) ~ area * year built, with residual SD, R², adjusted R² and F.

    The table with 95% t intervals is written under the checkpoint folder.
    """
    fit = fit_log_price(staged_clean_sales(spark, base_dir))
    stats = (fit.sigma, fit.r_squared, fit.adj_r_squared, fit.f_statistic)
    rows = [r + stats for r in coefficient_rows(fit)]
    rows = [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows]
    table = spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, "
                                        "p_value double, sigma double, r_squared double, adj_r_squared double, "
                                        "f_statistic double")
    ols_intervals(table, fit.df_resid).write.mode("overwrite").parquet(
        os.path.join(scratch_folder(spark, "ols_summary"), "intervals"))
    return table


def ols_intervals(summary: DataFrame, df_resid: int, level: float = 0.95) -> DataFrame:
    """Adds the two-sided t interval per term to a coefficient table."""
    q = t_quantile(0.5 + level / 2.0, df_resid)
    return summary.withColumn("lower", F.col("estimate") - q * F.col("std_error")).withColumn(
        "upper", F.col("estimate") + q * F.col("std_error"))


def home_ols_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sale: fitted ln price, residual, leverage, standardized residual and Cook's distance."""
    clean = staged_clean_sales(spark, base_dir)
    fit = fit_log_price(clean)
    xs = log_price_terms()
    p = fit.rank
    fitted = fitted_expr(fit, xs)
    out = clean.select("sale_id", F.log("sale_price").alias("_y"), fitted.alias("fitted"),
                       leverage_expr(fit, xs).alias("leverage"))
    out = out.withColumn("residual", F.col("_y") - F.col("fitted"))
    std = F.col("residual") / (F.lit(fit.sigma) * F.sqrt(1.0 - F.col("leverage")))
    out = out.withColumn("std_residual", std)
    cooks = F.col("std_residual") ** 2 * F.col("leverage") / (F.lit(float(p)) * (1.0 - F.col("leverage")))
    return out.select("sale_id", "fitted", "residual", "leverage", "std_residual", cooks.alias("cooks_distance"))


def home_power_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson and Box-Cox powers of every numeric clean-sales column."""
    return power_lambdas(staged_clean_sales(spark, base_dir), NUMERIC_COLUMNS)



# Numeric sale columns used for clustering: all but price and location.
CLUSTER_COLUMNS = [c for c in NUMERIC_COLUMNS if c not in ("sale_price", "latitude", "longitude")]


def home_cluster_profile(spark: SparkSession, base_dir: str, k: int = 8, starts: int = 10,
                         seed: int = 123) -> DataFrame:
    """Eight clusters of clean sales on standardized numerics, profiled by member means per feature."""
    clean = staged_clean_sales(spark, base_dir)
    vectors = standardized_vectors(clean, CLUSTER_COLUMNS, ["sale_id"])
    centres, _ = best_kmeans(vectors, "features", k, starts=starts, seed=seed)
    assigned = assign_nearest(vectors, "z", centres)
    means = assigned.groupBy("cluster").agg(
        F.count("*").alias("size"), *[F.avg(F.col("z")[i]).alias(f"f{i}") for i in range(len(CLUSTER_COLUMNS))])
    long = means.select("cluster", "size", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"f{i}").alias("mean_z")) for i, c in enumerate(CLUSTER_COLUMNS)
    ])).alias("e"))
    return long.select("cluster", "e.feature", F.col("size").cast("long"), "e.mean_z")
