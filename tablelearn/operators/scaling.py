"""Median filling and standardization learned from one table.

Medians come from the distributed exact quantiles; means and SDs from one
aggregate. The learned values are a few numbers per column, applied as
column expressions.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.profile import to_long
from tablelearn.operators.quantiles import exact_quantiles


def learn_medians(df: DataFrame, columns: list[str]) -> dict[str, float]:
    q = exact_quantiles(to_long(df, columns), ["column_name"], "value", [0.5])
    return {r.column_name: r.value for r in q.collect()}


def median_filled(df: DataFrame, columns: list[str], medians: dict[str, float], keep: list[str]) -> DataFrame:
    return df.select(*keep, *[F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c))).alias(c) for c in columns])


def learn_moments(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                 *[F.stddev_samp(c).alias(f"s_{c}") for c in columns]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def standardize_expr(c: str, moments: dict[str, tuple[float, float]]):
    m, s = moments[c]
    centred = F.col(c) - F.lit(m)
    return centred / F.lit(s) if s and s > 0 else centred


def standardized_vectors(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Median-filled, standardized columns as an array ``z`` and a vector ``features``."""
    filled = median_filled(df, columns, learn_medians(df, columns), keep)
    moments = learn_moments(filled, columns)
    out = filled.select(*keep, F.array(*[standardize_expr(c, moments) for c in columns]).alias("z"))
    return out.withColumn("features", array_to_vector("z"))
