"""Employee snapshot: the attrition table read with its declared schema.

``employee_id`` is unique and the label ``attrition`` is never null, so the
table is used as delivered; the few null incomes and company counts are left
to the jobs that impute or skip them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.sources.readers import read_table

NUMERIC = ["age", "distance_from_home", "monthly_income", "num_companies_worked", "job_level",
           "stock_option_level", "total_working_years", "years_at_company", "years_since_last_promotion",
           "percent_salary_hike"]
NOMINAL = ["business_travel", "department", "job_role", "marital_status", "over_time"]


def employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "employees")


def with_label(df: DataFrame) -> DataFrame:
    """Adds ``label`` = 1 for leavers (attrition Yes), 0 for stayers."""
    return df.withColumn("label", (F.col("attrition") == "Yes").cast("int"))
