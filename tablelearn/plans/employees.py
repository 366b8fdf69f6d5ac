"""Attrition jobs: class shares, splits and folds, scores and classifiers.

Each ``*_SQL`` constant restates a job's result in DuckDB SQL over the
delivered tables; the tests compare the two.
"""

import math
import os

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.keyed import keyed_uniform_sql
from tablelearn.functions.levels import EMPLOYEE_ORDINALS, ordinal_code
from tablelearn.operators.clustering import assign_nearest, best_kmeans
from tablelearn.operators.design import Design, design_columns, learn_design, linear_predictor_sql
from tablelearn.operators.glm import column_scales, logit_fit, prepare, profile_interval, wald_rows
from tablelearn.operators.penalized_logistic import Penalty, fit_logistic_folds, held_out_auc
from tablelearn.operators.profile import to_long
from tablelearn.operators.quantiles import exact_quantiles
from tablelearn.operators.roc import auc_from_counts, class_counts
from tablelearn.operators.sampling import stratified_folds, stratified_split
from tablelearn.session import scratch_folder, stage
from tablelearn.sources.employees import NOMINAL, NUMERIC, employees, with_label

SEED = 123


def staff_groups(emp: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every employee once per group: all staff, their department, job role and overtime."""
    dims = F.explode(F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("level")),
        F.struct(F.lit("department").alias("dimension"), F.col("department").alias("level")),
        F.struct(F.lit("job_role").alias("dimension"), F.col("job_role").alias("level")),
        F.struct(F.lit("over_time").alias("dimension"), F.col("over_time").alias("level"))))
    return emp.select(dims.alias("d"), *columns).select("d.dimension", "d.level", *columns)


def attrition_class_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leavers and stayers overall and per department, job role and overtime, with shares per level."""
    long = staff_groups(employees(spark, base_dir), "attrition")
    counts = long.groupBy("dimension", "level", "attrition").agg(F.count("*").alias("employees"))
    # One row per (dimension, level, class): a small table.
    per_level = F.sum("employees").over(Window.partitionBy("dimension", "level"))
    return counts.select("dimension", "level", "attrition", F.col("employees").cast("long"),
                         (F.col("employees") / per_level).alias("share"))


ATTRITION_CLASS_SHARES_SQL = """
WITH long AS (
  SELECT 'all' AS dimension, 'all' AS level, attrition FROM employees
  UNION ALL SELECT 'department', department, attrition FROM employees
  UNION ALL SELECT 'job_role', job_role, attrition FROM employees
  UNION ALL SELECT 'over_time', over_time, attrition FROM employees)
SELECT dimension, level, attrition, count(*) AS employees,
       count(*) / sum(count(*)) OVER (PARTITION BY dimension, level) AS share
FROM long GROUP BY dimension, level, attrition
"""


def attrition_tenure_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of staff still employed after each year of tenure (Kaplan-Meier), overall and per group.

    Staff who have not left count as observed up to their present tenure.
    """
    counts = staff_groups(employees(spark, base_dir), "years_at_company", "attrition") \
        .groupBy("dimension", "level", "years_at_company").agg(
            F.count("*").alias("staff"), F.count_if(F.col("attrition") == "Yes").alias("leavers"))
    # One row per group and year of tenure: a small table.
    years = Window.partitionBy("dimension", "level").orderBy("years_at_company")
    later = years.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = counts.withColumn("at_risk", F.sum("staff").over(later))
    so_far = years.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select("dimension", "level", "years_at_company", "at_risk", "leavers",
                          F.product(1 - F.col("leavers") / F.col("at_risk")).over(so_far).alias("staying"))


ATTRITION_TENURE_SURVIVAL_SQL = """
WITH long AS (
  SELECT 'all' AS dimension, 'all' AS level, years_at_company, attrition FROM employees
  UNION ALL SELECT 'department', department, years_at_company, attrition FROM employees
  UNION ALL SELECT 'job_role', job_role, years_at_company, attrition FROM employees
  UNION ALL SELECT 'over_time', over_time, years_at_company, attrition FROM employees),
c AS (SELECT dimension, level, years_at_company, count(*) AS staff,
             count(*) FILTER (WHERE attrition = 'Yes') AS leavers FROM long GROUP BY ALL),
r AS (SELECT *, CAST(sum(staff) OVER (PARTITION BY dimension, level ORDER BY years_at_company DESC) AS BIGINT)
             AS at_risk FROM c)
SELECT dimension, level, years_at_company, at_risk, leavers,
       product(1 - leavers / at_risk) OVER (PARTITION BY dimension, level ORDER BY years_at_company) AS staying
FROM r
"""


def attrition_split(spark: SparkSession, base_dir: str, seed: int = SEED, share: float = 0.7) -> DataFrame:
    """Exactly floor(0.7 n) train employees in each attrition class, reproducible from the seed."""
    split = stratified_split(employees(spark, base_dir).select("employee_id", "attrition"), "employee_id",
                             "attrition", share=share, seed=seed, salt="split")
    return split.select("employee_id", "attrition", "split")


ATTRITION_SPLIT_SQL = f"""
WITH s AS (SELECT employee_id, attrition, {keyed_uniform_sql(SEED, 'split', 'employee_id')} AS u FROM employees)
SELECT employee_id, attrition,
       CASE WHEN row_number() OVER (PARTITION BY attrition ORDER BY u, employee_id)
                 <= floor(0.7 * count(*) OVER (PARTITION BY attrition)) THEN 'train' ELSE 'test' END AS split
FROM s
"""


def attrition_repeated_folds(spark: SparkSession, base_dir: str, folds: int = 10, repeats: int = 5,
                             seed: int = SEED) -> DataFrame:
    """Ten stratified folds, drawn five independent times; fold sizes in a class differ by at most one."""
    out = stratified_folds(employees(spark, base_dir).select("employee_id", "attrition"), "employee_id",
                           "attrition", folds=folds, repeats=repeats, seed=seed, salt="fold")
    return out.select("employee_id", F.col("repeat").cast("int"), "fold")


ATTRITION_REPEATED_FOLDS_SQL = f"""
WITH r AS (SELECT e.employee_id, e.attrition, CAST(rep.range AS INTEGER) AS repeat,
                  {keyed_uniform_sql(SEED, 'fold', "CAST(rep.range AS VARCHAR) || '|' || e.employee_id")} AS u
           FROM employees e, range(1, 6) rep)
SELECT employee_id, repeat,
       CAST((row_number() OVER (PARTITION BY repeat, attrition ORDER BY u, employee_id) - 1) % 10 + 1 AS INTEGER)
         AS fold
FROM r
"""


def attrition_roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC of s = -monthly_income as a score for leaving, at every distinct threshold, with the AUC.

    Rows collapse to one per distinct income first; the cumulative window
    then runs over distinct incomes only, a table bounded by the pay scale.
    """
    emp = employees(spark, base_dir).filter(F.col("monthly_income").isNotNull())
    counts = class_counts(emp, [], -F.col("monthly_income"), F.col("attrition") == "Yes")
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # One row per distinct score; predicting positive when s >= t counts every score at or above t.
    w = Window.orderBy(F.col("value").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select("value", F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp"))
    auc = auc_from_counts(counts.withColumn("_all", F.lit(1)), ["_all"]).drop("_all")
    # The totals and the AUC are single rows.
    curve = cum.crossJoin(F.broadcast(totals)).select(
        F.col("value").alias("threshold"), (F.col("tp") / F.col("P")).alias("tpr"),
        (F.col("fp") / F.col("N")).alias("fpr"))
    start = spark.createDataFrame([(None, 0.0, 0.0)], "threshold double, tpr double, fpr double")
    return curve.unionByName(start).crossJoin(F.broadcast(auc)).select("threshold", "tpr", "fpr", "auc")


ATTRITION_ROC_CURVE_SQL = """
WITH c AS (SELECT -CAST(monthly_income AS DOUBLE) AS s, sum(CASE WHEN attrition = 'Yes' THEN 1 ELSE 0 END) AS pos,
                  sum(CASE WHEN attrition = 'Yes' THEN 0 ELSE 1 END) AS neg
           FROM employees WHERE monthly_income IS NOT NULL GROUP BY 1),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM c),
a AS (SELECT sum(pos * (coalesce(nb, 0) + 0.5 * neg)) / (max(t.p) * max(t.n)) AS auc
      FROM (SELECT *, sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nb FROM c), t),
r AS (SELECT s AS threshold, sum(pos) OVER (ORDER BY s DESC) / t.p AS tpr,
             sum(neg) OVER (ORDER BY s DESC) / t.n AS fpr FROM c, t
      UNION ALL SELECT NULL, 0.0, 0.0)
SELECT r.threshold, r.tpr, r.fpr, a.auc FROM r, a
"""

# Numeric employee columns whose single-feature AUC is reported.
AUC_NUMERIC = ["age", "distance_from_home", "job_level", "monthly_income", "num_companies_worked",
               "percent_salary_hike", "stock_option_level", "total_working_years", "years_at_company",
               "years_since_last_promotion"]


def attrition_feature_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-feature AUC for leavers vs stayers over numeric and ordinal-coded columns, ranked."""
    emp = employees(spark, base_dir)
    feats = {c: F.col(c).cast("double") for c in AUC_NUMERIC}
    feats.update({c: F.nullif(ordinal_code(F.col(c), levels), F.lit(0)).cast("double")
                  for c, levels in EMPLOYEE_ORDINALS.items()})
    long = emp.select(F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), e.alias("v"))
                                          for n, e in feats.items()])).alias("f"), "attrition")
    long = long.select("f.feature", F.col("f.v").alias("v"), "attrition")
    counts = class_counts(long, ["feature"], F.col("v"), F.col("attrition") == "Yes")
    auc = auc_from_counts(counts, ["feature"])
    imp = F.greatest(F.col("auc"), 1.0 - F.col("auc"))
    # One row per feature: a small table.
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature")))
    return auc.withColumn("importance", imp).withColumn("rank", rank.cast("int"))


def attrition_feature_auc_sql() -> str:
    parts = [f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS v, attrition FROM employees" for c in AUC_NUMERIC]
    for c, levels in EMPLOYEE_ORDINALS.items():
        arr = ", ".join(f"'{v}'" for v in levels)
        parts.append(f"SELECT '{c}', CAST(nullif(list_position([{arr}], {c}), 0) AS DOUBLE), attrition FROM employees")
    long = "\n  UNION ALL ".join(parts)
    return f"""
WITH long AS ({long}),
c AS (SELECT feature, v, sum((attrition = 'Yes')::INT) AS pos, sum((attrition <> 'Yes')::INT) AS neg
      FROM long WHERE v IS NOT NULL GROUP BY feature, v),
b AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY v
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM c),
a AS (SELECT feature, sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc FROM b GROUP BY feature)
SELECT feature, auc, greatest(auc, 1 - auc) AS importance,
       CAST(row_number() OVER (ORDER BY greatest(auc, 1 - auc) DESC, feature) AS INTEGER) AS rank FROM a
"""


def design_features(emp: DataFrame) -> tuple[DataFrame, list[tuple[str, F.Column]]]:
    """The employee table prepared for encoding, and (feature name, expression) pairs over it.

    Ordinals become 1..L codes; other strings (attrition aside) become
    indicators of every level but the alphabetically first; numerics are
    median-filled, centred and divided by their sample SD (a constant column
    is only centred). Level lists and the per-column statistics are small
    aggregates; the encoding itself is one projection per row.
    """
    stats_cols = [c for c in NUMERIC if c in emp.columns]
    medians = exact_quantiles(to_long(emp, stats_cols), ["column_name"], "value", [0.5])
    med = {r.column_name: r.value for r in medians.collect()}
    filled = emp.select("employee_id", "attrition", *NOMINAL, *EMPLOYEE_ORDINALS,
                        *[F.coalesce(F.col(c).cast("double"), F.lit(med.get(c))).alias(c) for c in stats_cols])
    moments = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in stats_cols],
                         *[F.stddev_samp(c).alias(f"s_{c}") for c in stats_cols]).first()
    levels = level_lists(emp, NOMINAL)
    feats = []
    for c, lv in EMPLOYEE_ORDINALS.items():
        feats.append((c, ordinal_code(F.col(c), lv).cast("double")))
    for c in NOMINAL:
        for v in levels[c][1:]:
            feats.append((f"{c}_{v}", (F.col(c) == F.lit(v)).cast("double")))
    for c in stats_cols:
        m, s = moments[f"m_{c}"], moments[f"s_{c}"]
        centred = F.col(c) - F.lit(m)
        feats.append((c, centred / F.lit(s) if s and s > 0 else centred))
    return filled, feats


def design_matrix(emp: DataFrame) -> DataFrame:
    """Long design matrix (employee_id, feature, value) of the employee table."""
    filled, feats = design_features(emp)
    long = filled.select("employee_id", F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), e.alias("value"))
                                                            for n, e in feats])).alias("f"))
    return long.select("employee_id", "f.feature", "f.value")


def design_vectors(emp: DataFrame) -> DataFrame:
    """(employee_id, attrition, x array, features vector): the same encoding, one row per employee."""
    filled, feats = design_features(emp)
    out = filled.select("employee_id", "attrition", F.array(*[e for _, e in feats]).alias("x"))
    return out.withColumn("features", array_to_vector("x"))


def level_lists(df: DataFrame, columns: list[str], max_levels: int = 1000) -> dict[str, list[str]]:
    """Sorted distinct non-null levels per categorical column (bounded; an error beyond ``max_levels``)."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v"))
                                         for c in columns])).alias("e")).select("e.c", "e.v")
    rows = long.filter(F.col("v").isNotNull()).distinct().limit(max_levels * len(columns) + 1).collect()
    if len(rows) > max_levels * len(columns):
        raise ValueError("too many categorical levels to encode as indicators")
    out = {c: [] for c in columns}
    for r in rows:
        out[r.c].append(r.v)
    return {c: sorted(v) for c, v in out.items()}


def employee_design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee encoded as numeric features, one row per (employee, feature)."""
    return design_matrix(employees(spark, base_dir))


def employee_mixed_kmeans(spark: SparkSession, base_dir: str, k: int = 6, starts: int = 10,
                          seed: int = SEED) -> DataFrame:
    """Six clusters of employees on their encoded features (best of ten starts)."""
    vectors = design_vectors(employees(spark, base_dir))
    centres, _ = best_kmeans(vectors, "features", k, starts=starts, seed=seed)
    return assign_nearest(vectors, "x", centres).select("employee_id", "cluster", "sq_distance")


def attrition_logistic(spark: SparkSession, base_dir: str, level: float = 0.95) -> DataFrame:
    """Logistic regression of leaving on overtime, income and companies worked.

    Coefficients with Wald statistics, odds ratios, and profile-likelihood
    intervals on the log-odds and odds-ratio scales.
    """
    emp = employees(spark, base_dir)
    xs = {"over_time": (F.col("over_time") == "Yes").cast("double"),
          "monthly_income": F.col("monthly_income"), "num_companies_worked": F.col("num_companies_worked")}
    data = prepare(emp, (F.col("attrition") == "Yes").cast("double"), xs)
    try:
        scale = column_scales(data, len(xs))
        fit = logit_fit(data, list(xs), scale)
        rows = []
        for i, (term, est, se, z, p) in enumerate(wald_rows(fit)):
            lo, hi = profile_interval(data, fit, scale, i, level)
            rows.append(tuple(float(v) if v is not None else None for v in
                              (est, se, z, p, math.exp(est), lo, hi, math.exp(lo), math.exp(hi))))
            rows[-1] = (term,) + rows[-1]
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_value double, "
                                       "p_value double, odds_ratio double, lower double, upper double, "
                                       "or_lower double, or_upper double")


# Candidate mixings and penalties of the attrition classifier.
CLASSIFIER_PENALTIES = [Penalty(alpha, lam) for alpha in (0.0, 0.5, 1.0) for lam in (0.0003, 0.001, 0.003, 0.01, 0.03)]


def ordinal_codes() -> SQLTransformer:
    """A stage that adds the ordered columns as numbers 1..L, named ``<column>__code``."""
    codes = [f"nullif(array_position(array({', '.join(repr(v) for v in levels)}), {c}), 0) AS {c}__code"
             for c, levels in EMPLOYEE_ORDINALS.items()]
    return SQLTransformer(statement=f"SELECT *, {', '.join(codes)} FROM __THIS__")


def learn_attrition_design(coded: DataFrame) -> tuple[Design, np.ndarray, np.ndarray]:
    """The features of a model of leaving, with the mean and SD of each, learned on ``coded`` staff."""
    design = learn_design(coded, NUMERIC + [f"{c}__code" for c in EMPLOYEE_ORDINALS], NOMINAL, drop_nzv=True)
    x = F.array(*design_columns(design))
    moments = coded.select(F.posexplode(x).alias("i", "v")).groupBy("i").agg(
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd")).orderBy("i").collect()
    return design, np.array([r["mean"] for r in moments]), np.array([r["sd"] or 1.0 for r in moments])


def scaled_features(design: Design, mean: np.ndarray, sd: np.ndarray) -> Column:
    return F.array(*[(c - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(design_columns(design), mean, sd)])


def fit_attrition_model(train: DataFrame, folds: int = 10, seed: int = SEED):
    """Tune and fit the elastic-net model of leaving on ``train``.

    Returns (PipelineModel that adds ``probability``, rows (alpha, lambda,
    fold, auc)). The highest mean AUC wins, ties go to the larger penalty.
    """
    codes = ordinal_codes()
    coded = stage(codes.transform(stratified_folds(train, "employee_id", "attrition", folds=folds, seed=seed,
                                                   salt="cv")), "attrition_folds")
    design, mean, sd = learn_attrition_design(coded)
    scaled = scaled_features(design, mean, sd)
    rows = coded.select("fold", (F.col("attrition") == "Yes").cast("double").alias("y"), scaled.alias("x")).persist()
    try:
        coef = fit_logistic_folds(rows, len(mean), CLASSIFIER_PENALTIES, folds)
        auc = held_out_auc(rows, coef)
    finally:
        rows.unpersist()
    results = [(pen.alpha, pen.lam, k, auc.get((k, j))) for j, pen in enumerate(CLASSIFIER_PENALTIES)
               for k in range(1, folds + 1)]

    def mean_auc(j: int) -> float:
        known = [auc[k, j] for k in range(1, folds + 1) if auc.get((k, j)) is not None]
        return sum(known) / len(known) if known else 0.0

    best = max(range(len(CLASSIFIER_PENALTIES)), key=lambda j: (mean_auc(j), CLASSIFIER_PENALTIES[j].lam))
    intercept, slopes = coef[0, best, 0], coef[0, best, 1:] / sd
    log_odds = SQLTransformer(statement=linear_predictor_sql(design, intercept, slopes, mean, "log_odds"))
    chance = SQLTransformer(statement="SELECT *, 1 / (1 + exp(-log_odds)) AS probability FROM __THIS__")
    return PipelineModel(stages=[codes, log_odds, chance]), results


def attrition_classifier(spark: SparkSession, base_dir: str, folds: int = 10, seed: int = SEED) -> DataFrame:
    """Held-out employees with their label and the predicted probability of leaving.

    The model and the cross-validated AUC of every candidate are stored under
    the checkpoint folder.
    """
    emp = with_label(employees(spark, base_dir))
    split = stage(stratified_split(emp, "employee_id", "attrition", share=0.7, seed=seed, salt="split"),
                  "attrition_split")
    model, results = fit_attrition_model(split.filter(F.col("split") == "train"), folds, seed)
    out = scratch_folder(spark, "attrition_classifier")
    model.write().overwrite().save(os.path.join(out, "model"))
    spark.createDataFrame(results, "alpha double, lambda double, fold int, auc double") \
        .write.mode("overwrite").parquet(os.path.join(out, "cv_results"))
    return model.transform(split.filter(F.col("split") == "test")).select("employee_id", "label", "probability")
