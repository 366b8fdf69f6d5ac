"""Which employees leave, by a support vector classifier with a radial kernel."""

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.kernel_machine import Waves, auc_per_cost, calibrate, fit_kernel_folds, held_out_decisions
from tablelearn.operators.sampling import stratified_folds, stratified_split
from tablelearn.plans.employees import SEED, learn_attrition_design, ordinal_codes, scaled_features
from tablelearn.session import scratch_folder, stage
from tablelearn.sources.employees import employees, with_label

COSTS = [0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0, 128.0]
WAVES = 256
#: Width of the kernel against the root of the number of features, where two employees are typically 1.4 apart.
WIDTH = 2.0


def attrition_svm(spark: SparkSession, base_dir: str, folds: int = 10, seed: int = SEED) -> DataFrame:
    """Held-out employees with their label, decision value and probability of leaving.

    The cost is the one with the highest cross-validated AUC, ties to the smaller.
    Probabilities come from the decision values that training staff got from the fits
    without them. AUC per cost is written under the checkpoint folder.
    """
    split = stage(ordinal_codes().transform(stratified_split(
        with_label(employees(spark, base_dir)), "employee_id", "attrition", share=0.7, seed=seed, salt="split")), "attrition_split")
    train = stage(stratified_folds(split.filter(F.col("split") == "train"), "employee_id", "attrition", folds=folds, seed=seed,
                                   salt="cv"), "attrition_folds")
    design, mean, sd = learn_attrition_design(train)
    x = scaled_features(design, mean, sd).alias("x")
    rows = train.select("fold", F.col("label").cast("double").alias("y"), x)
    waves = Waves.draw(len(mean), WAVES, WIDTH * float(np.sqrt(len(mean))), seed)
    weights = fit_kernel_folds(rows, waves, COSTS, folds, tol=1e-4)
    decisions = stage(held_out_decisions(rows, waves, weights), "attrition_decisions")
    auc = auc_per_cost(decisions, len(COSTS))
    best = int(np.argmax(auc))
    slope, intercept = calibrate(decisions.filter(F.col("cost") == best))
    spark.createDataFrame([(c, float(a), i == best) for i, (c, a) in enumerate(zip(COSTS, auc))], "cost double, auc double, chosen boolean") \
        .write.mode("overwrite").parquet(os.path.join(scratch_folder(spark, "attrition_svm"), "cv_results"))
    chosen = weights[0, best]

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if not pdf.empty:
                yield pdf[["employee_id", "label"]].assign(decision=waves(np.stack(pdf["x"].to_numpy())) @ chosen)

    scored = split.filter(F.col("split") == "test").select("employee_id", "label", x).mapInPandas(
        decide, "employee_id bigint, label int, decision double")
    return scored.withColumn("probability", 1 / (1 + F.exp(-(F.col("decision") * slope + intercept))))
