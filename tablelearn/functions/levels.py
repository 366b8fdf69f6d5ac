"""Declared level orders of the categorical columns.

Ordinal columns are coded 1..L in the order below; these orders are part of
the data description and must not be sorted alphabetically.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered levels of the homes quality rating, worst to best.
OVERALL_QUAL = ["Very_Poor", "Poor", "Fair", "Below_Average", "Average", "Above_Average",
                "Good", "Very_Good", "Excellent", "Very_Excellent"]

# Ordered levels of the employee questionnaire columns, lowest to highest.
EDUCATION = ["Below_College", "College", "Bachelor", "Master", "Doctor"]
SATISFACTION = ["Low", "Medium", "High", "Very_High"]
WORK_LIFE_BALANCE = ["Bad", "Good", "Better", "Best"]

EMPLOYEE_ORDINALS = {
    "education": EDUCATION,
    "job_satisfaction": SATISFACTION,
    "environment_satisfaction": SATISFACTION,
    "job_involvement": SATISFACTION,
    "work_life_balance": WORK_LIFE_BALANCE,
}


def ordinal_code(col: Column, levels: list[str]) -> Column:
    """1-based position of the value in its level list; 0 for an unseen value, null for null."""
    return F.array_position(F.array(*[F.lit(v) for v in levels]), col).cast("int")
