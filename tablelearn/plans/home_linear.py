"""Penalized and component regressions of log sale price.

All fits share one design (numeric predictors median-filled, strings as
first-level-dropped indicators, predictors standardized by sample SD) and
one Spark pass that sums cross-products per cross-validation fold. Ridge
and lasso paths, the elastic-net cross-validation over mixing and penalty,
and principal-component and partial-least-squares regressions are then
solved on p x p matrices.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.design import design_columns, learn_design
from tablelearn.operators.penalized import (elastic_net_path, fold_moments, lambda_grid, objective, pcr_coefficients,
                                            pls_coefficients, sse, standardize, total)
from tablelearn.operators.sampling import stratified_folds
from tablelearn.plans.homes import SEED, split_sales
from tablelearn.session import stage
from tablelearn.sources.homes import staged_clean_sales

# Numeric predictors of price (sale_id, the price itself and delivery counts aside).
PRICE_NUMERIC = ["year_built", "year_remod", "gr_liv_area", "first_flr_sf", "total_bsmt_sf", "lot_area",
                 "lot_frontage", "bedrooms", "full_baths", "garage_cars", "garage_area", "screen_porch",
                 "latitude", "longitude"]
PRICE_NOMINAL = ["neighborhood", "ms_subclass", "overall_qual", "garage_type", "sale_condition"]
ALPHAS_PATH = [0.0, 1.0]
ALPHAS_CV = [0.0, 0.25, 0.5, 0.75, 1.0]
FOLDS = 10


def log_price():
    return F.log(F.col("sale_price"))


def train_sales(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Training part of the 70/30 price-stratified split of the clean sales."""
    return split_sales(staged_clean_sales(spark, base_dir), seed).filter(F.col("split") == "train")


def with_folds(train: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Training sales with a cross-validation fold, written once: every later pass reads the table."""
    return stage(stratified_folds(train, "sale_id", None, folds=folds, seed=seed, salt="cv"), "price_folds")


def home_penalized_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge and lasso coefficients (standardized scale) along 100 penalties from the lasso's lambda_max down."""
    clean = staged_clean_sales(spark, base_dir)
    design = learn_design(clean, PRICE_NUMERIC, PRICE_NOMINAL)
    moments, _, _ = fold_moments(clean, design_columns(design), log_price())
    st = standardize(total(moments))
    lambdas = lambda_grid(st)
    rows = []
    for alpha in ALPHAS_PATH:
        path = elastic_net_path(st, alpha, lambdas)
        for lam, beta in zip(lambdas, path):
            rows += [(alpha, float(lam), name, float(b)) for name, b in zip(design.names, beta)]
    return spark.createDataFrame(rows, "alpha double, lambda double, feature string, coefficient double")


def path_objectives(spark: SparkSession, base_dir: str) -> list[tuple[float, float, float]]:
    """(alpha, lambda, objective) of every point of the paths, for optimality checks."""
    clean = staged_clean_sales(spark, base_dir)
    design = learn_design(clean, PRICE_NUMERIC, PRICE_NOMINAL)
    moments, _, _ = fold_moments(clean, design_columns(design), log_price())
    st = standardize(total(moments))
    out = []
    for alpha in ALPHAS_PATH:
        lambdas = lambda_grid(st)
        for lam, beta in zip(lambdas, elastic_net_path(st, alpha, lambdas)):
            out.append((alpha, float(lam), objective(st, beta, float(lam), alpha)))
    return out


def cv_path_errors(moments: dict, alphas: list[float], lambdas: np.ndarray) -> dict:
    """Validation MSE per (alpha, fold) along the penalty grid: array (folds x lambdas) per alpha."""
    whole = total(moments)
    folds = sorted(moments)
    out = {}
    for alpha in alphas:
        errs = np.zeros((len(folds), len(lambdas)))
        for i, k in enumerate(folds):
            held = moments[k]
            st = standardize(whole - held)
            path = elastic_net_path(st, alpha, lambdas)
            for j, beta in enumerate(path):
                b0, b = st.to_raw(beta)
                errs[i, j] = sse(held, b0, b) / held.n
        out[alpha] = errs
    return out


def home_elastic_net_cv(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """10-fold CV MSE of log price per (alpha, lambda), with the minimum and per-alpha one-SE choices."""
    train = with_folds(train_sales(spark, base_dir, seed), FOLDS, seed)
    design = learn_design(train, PRICE_NUMERIC, PRICE_NOMINAL)
    moments, _, _ = fold_moments(train, design_columns(design), log_price(), F.col("fold"))
    lambdas = lambda_grid(standardize(total(moments)))
    errors = cv_path_errors(moments, ALPHAS_CV, lambdas)
    k = len(moments)
    rows = []
    for alpha, errs in errors.items():
        mse = errs.mean(axis=0)
        se = errs.std(axis=0, ddof=1) / np.sqrt(k)
        best = int(np.argmin(mse))
        # The grid decreases, so the largest lambda within one SE is the first such index.
        one_se = int(np.flatnonzero(mse <= mse[best] + se[best])[0])
        rows += [(alpha, float(lam), float(m), float(s), j == one_se) for j, (lam, m, s) in
                 enumerate(zip(lambdas, mse, se))]
    overall = min(range(len(rows)), key=lambda i: (rows[i][2], -rows[i][1], -rows[i][0]))
    rows = [(a, lam, m, s, i == overall, one) for i, (a, lam, m, s, one) in enumerate(rows)]
    return spark.createDataFrame(rows, "alpha double, lambda double, cv_mse double, cv_se double, "
                                       "is_min boolean, is_1se boolean")


def home_component_regression(spark: SparkSession, base_dir: str, seed: int = SEED,
                              max_components: int = 20) -> DataFrame:
    """10-fold CV RMSE of log price by principal-component and partial-least-squares regression."""
    train = with_folds(train_sales(spark, base_dir, seed), FOLDS, seed)
    design = learn_design(train, PRICE_NUMERIC, [])
    moments, _, _ = fold_moments(train, design_columns(design), log_price(), F.col("fold"))
    whole = total(moments)
    top = min(max_components, len(design.names))
    rows = []
    for method, coef in (("pcr", pcr_coefficients), ("pls", pls_coefficients)):
        for m in range(1, top + 1):
            rmse = []
            for k, held in sorted(moments.items()):
                st = standardize(whole - held)
                b0, b = st.to_raw(coef(st, m))
                rmse.append(np.sqrt(sse(held, b0, b) / held.n))
            rmse = np.array(rmse)
            rows.append((method, m, float(rmse.mean()), float(rmse.std(ddof=1) / np.sqrt(len(rmse)))))
    return spark.createDataFrame(rows, "method string, components int, cv_rmse double, cv_se double")
