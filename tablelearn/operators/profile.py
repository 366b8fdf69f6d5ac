"""Column profiling: summaries, missingness, near-zero variance, correlations.

All reports are single aggregates (partial, map-side) or aggregates over a
long form of the table; none collects rows to the driver or ranks a whole
column in one task.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.operators.quantiles import exact_quantiles_wide


def is_missing(df: DataFrame, name: str):
    """Null, or NaN for floating columns."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    numeric = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric) and f.name not in exclude]


def to_long(df: DataFrame, columns: list[str], value_type: str = "double",
            name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (column_name, value) rows, keeping nulls."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast(value_type).alias(value_col))
                                for c in columns]))
    return df.select(stack.alias("_kv")).select(f"_kv.{name_col}", f"_kv.{value_col}")


def column_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: non-null count, nulls, min, exact quartiles, mean and max."""
    long = to_long(df, columns)
    present = F.col("value").isNotNull() & ~F.isnan("value")
    basic = long.groupBy("column_name").agg(
        F.count(F.when(present, 1)).alias("n"),
        F.count(F.when(~present | F.col("value").isNull(), 1)).alias("nulls"),
        F.min(F.when(present, F.col("value"))).alias("min"),
        F.avg(F.when(present, F.col("value"))).alias("mean"),
        F.max(F.when(present, F.col("value"))).alias("max"))
    quarts = exact_quantiles_wide(long, ["column_name"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    out = basic.join(quarts, on="column_name", how="left")
    return out.select("column_name", F.col("n").cast("long"), F.col("nulls").cast("long"), "min", "q1",
                      "median", "mean", "q3", "max")


def missing_summary(df: DataFrame, total_name: str = "*") -> DataFrame:
    """Missing cells per column in table order, then a total row; share is over the cells counted."""
    cols = df.columns
    agg = df.agg(F.count("*").alias("_rows"),
                 *[F.count(F.when(is_missing(df, c), 1)).alias(f"_m{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(i).alias("ord"), F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"),
                        F.col("_rows").alias("cells")) for i, c in enumerate(cols)]
    total = F.struct(F.lit(len(cols)).alias("ord"), F.lit(total_name).alias("column_name"),
                     sum((F.col(f"_m{i}") for i in range(len(cols))), F.lit(0)).alias("missing"),
                     (F.col("_rows") * F.lit(len(cols))).alias("cells"))
    rows = agg.select(F.explode(F.array(*entries, total)).alias("e")).select("e.*")
    share = F.when(F.col("cells") > 0, F.col("missing") / F.col("cells"))
    return rows.select("ord", "column_name", F.col("missing").cast("long"), share.alias("share"))


def missing_patterns(df: DataFrame) -> DataFrame:
    """Rows grouped by the sorted list of their null columns, largest group first."""
    flags = F.array_compact(F.array(*[F.when(is_missing(df, c), F.lit(c)) for c in df.columns]))
    counted = df.select(F.array_sort(flags).alias("pattern")).groupBy("pattern").agg(F.count("*").alias("rows"))
    # One row per distinct pattern: a small table, so a global window is cheap here.
    order = Window.orderBy(F.col("rows").desc(), F.array_join("pattern", ",").asc())
    return counted.select("pattern", F.size("pattern").cast("int").alias("n_missing"),
                          F.col("rows").cast("long"), F.row_number().over(order).cast("int").alias("rank"))


def nzv_from_counts(counts: DataFrame, key_col: str, rows: DataFrame | None = None,
                    freq_cut: float = 19.0, unique_cut: float = 10.0) -> DataFrame:
    """Near-zero-variance flags from a table of value counts ``(key_col, value, cnt)``.

    ``rows`` optionally gives the row count per key (``key_col, rows``) used
    as the denominator of the percent unique; by default it is the number of
    non-null values. The top two counts per key come from two small
    aggregates instead of sorting each key's values.
    """
    top = counts.groupBy(key_col).agg(
        F.count("*").alias("distinct"), F.sum("cnt").alias("rows"), F.max("cnt").alias("first"))
    if rows is not None:
        top = top.drop("rows").join(rows, key_col, "left")
    ranked = counts.join(top.select(key_col, "first"), on=key_col)
    second = ranked.groupBy(key_col).agg(
        F.count(F.when(F.col("cnt") == F.col("first"), 1)).alias("n_first"),
        F.max(F.when(F.col("cnt") < F.col("first"), F.col("cnt"))).alias("below"))
    rep = top.join(second, key_col, "left")
    second_count = F.when(F.col("n_first") >= 2, F.col("first")).otherwise(F.col("below"))
    freq_ratio = F.when(F.col("distinct") >= 2, F.col("first") / second_count)
    pct_unique = F.when(F.col("rows") > 0, F.col("distinct") / F.col("rows") * 100.0)
    zero_var = F.coalesce(F.col("distinct"), F.lit(0)) <= 1
    rep = rep.select(key_col, freq_ratio.cast("double").alias("freq_ratio"),
                     pct_unique.cast("double").alias("pct_unique"), zero_var.alias("zero_var"))
    nzv = F.col("zero_var") | (F.coalesce((F.col("freq_ratio") > freq_cut) & (F.col("pct_unique") <= unique_cut),
                                          F.lit(False)))
    return rep.withColumn("nzv", nzv)


def nzv_report(df: DataFrame, columns: list[str], freq_cut: float = 19.0, unique_cut: float = 10.0) -> DataFrame:
    """Frequency ratio of the two commonest values, percent unique, zero and near-zero variance flags.

    Value counts are a partial aggregate over the long form of the table.
    """
    long = to_long(df, columns, value_type="string").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("cnt"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    rep = nzv_from_counts(counts, "column_name", freq_cut=freq_cut, unique_cut=unique_cut)
    return names.join(rep, "column_name", "left").select(
        "column_name", "freq_ratio", "pct_unique", F.coalesce("zero_var", F.lit(True)).alias("zero_var"),
        F.coalesce("nzv", F.lit(True)).alias("nzv"))


def correlation_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present, in one aggregate."""
    aggs = []
    pairs = list(combinations(range(len(columns)), 2)) + [(i, i) for i in range(len(columns))]
    for i, j in pairs:
        a, b = F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")
        both = a.isNotNull() & b.isNotNull() & ~F.isnan(a) & ~F.isnan(b)
        aggs.append(F.count(F.when(both, 1)).alias(f"n_{i}_{j}"))
        aggs.append(F.corr(F.when(both, a), F.when(both, b)).alias(f"r_{i}_{j}"))
    row = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        r = F.col(f"r_{i}_{j}")
        val = F.when(r.isNull() | F.isnan(r) | (F.col(f"n_{i}_{j}") < 2), F.lit(None)).otherwise(r)
        if i == j:
            val = F.when(val.isNotNull(), F.lit(1.0))
        entries.append(F.struct(F.lit(columns[i]).alias("col_a"), F.lit(columns[j]).alias("col_b"),
                                F.col(f"n_{i}_{j}").cast("long").alias("n"), val.cast("double").alias("correlation")))
        if i != j:
            entries.append(F.struct(F.lit(columns[j]).alias("col_a"), F.lit(columns[i]).alias("col_b"),
                                    F.col(f"n_{i}_{j}").cast("long").alias("n"),
                                    val.cast("double").alias("correlation")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
