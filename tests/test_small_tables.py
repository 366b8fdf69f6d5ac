import pytest
from pyspark.sql import functions as F
from tablelearn.plans import employees as P


def test_fold_sizes_balanced(spark, sf01):
    folds = P.attrition_repeated_folds(spark, sf01)
    emp = spark.read.parquet(f"{sf01}/employees.parquet").select("employee_id", "attrition")
    sizes = folds.join(emp, "employee_id").groupBy("repeat", "attrition", "fold").count()
    spread = sizes.groupBy("repeat", "attrition").agg((F.max("count") - F.min("count")).alias("d"))
    assert spread.agg(F.max("d")).first()[0] <= 1
