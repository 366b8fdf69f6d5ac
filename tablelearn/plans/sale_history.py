"""Sales through time: every delivered version of a sale, and prices of parcels that sold more than once."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.dates import utc_date
from tablelearn.session import stage
from tablelearn.sources.homes import clean_sales, rejection_reason
from tablelearn.sources.readers import read_table


def home_sales_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered version of each sale with the period in which it was the current one.

    Copies of a delivery count once. Accepted versions valid at a moment are
    the clean sales as they stood then. The table is written under the
    checkpoint folder.
    """
    deliveries = read_table(spark, base_dir, "homes").groupBy("sale_id", "recorded_at").agg(
        F.max(F.struct("sale_price", "gr_liv_area")).alias("d")).select("sale_id", "recorded_at", "d.*")
    order = Window.partitionBy("sale_id").orderBy("recorded_at")
    versions = deliveries.select(
        "sale_id", F.row_number().over(order).cast("int").alias("version"),
        F.col("recorded_at").alias("valid_from"), F.lead("recorded_at").over(order).alias("valid_to"), "sale_price",
        (F.col("sale_price") - F.lag("sale_price").over(order)).alias("price_change"),
        rejection_reason(deliveries).isNull().alias("accepted"))
    return stage(versions, "sales_versions")


HOME_SALES_VERSIONS_SQL = """
SELECT sale_id, CAST(row_number() OVER w AS INTEGER) AS version, recorded_at AS valid_from,
       lead(recorded_at) OVER w AS valid_to, sale_price, sale_price - lag(sale_price) OVER w AS price_change,
       coalesce(sale_price >= 1000 AND NOT isnan(sale_price) AND gr_liv_area > 0, false) AS accepted
FROM (SELECT DISTINCT sale_id, recorded_at, sale_price, gr_liv_area FROM homes)
WINDOW w AS (PARTITION BY sale_id ORDER BY recorded_at)
"""


def repeat_sale_pairs(sales: DataFrame) -> DataFrame:
    """Consecutive sales of a parcel in different UTC quarters: both quarters and the log price ratio."""
    order = Window.partitionBy("parcel_pid").orderBy("sold_at", "sale_id")
    quarter = F.trunc(utc_date(F.col("sold_at")), "quarter")
    pairs = sales.select(F.lag(quarter).over(order).alias("earlier"), quarter.alias("later"),
                         F.log(F.col("sale_price") / F.lag("sale_price").over(order)).alias("log_ratio"))
    return pairs.filter(F.col("earlier") != F.col("later"))


def solve_price_levels(edges: list[tuple[int, int, int, float]], quarters: int) -> np.ndarray:
    """Least-squares log price level per quarter, 0 for the first; NaN where no pair links it to the first.

    ``edges`` holds (earlier, later, pairs, sum of log ratios).
    """
    normal, right = np.zeros((quarters, quarters)), np.zeros(quarters)
    for a, b, n, ratio in edges:
        normal[[a, b], [a, b]] += n
        normal[[a, b], [b, a]] -= n
        right[a] -= ratio
        right[b] += ratio
    linked, found = {0}, [0]
    while found:
        near = set(np.flatnonzero(normal[found.pop()])) - linked
        linked |= near
        found += near
    free = sorted(linked - {0})
    level = np.full(quarters, np.nan)
    level[0] = 0.0
    if free:
        level[free] = np.linalg.solve(normal[np.ix_(free, free)], right[free])
    return level


def repeat_sale_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly price index from parcels that sold more than once (first quarter = 100).

    Comparing a parcel only with itself keeps a changing mix of homes out of
    the index. The pairs are summed per pair of quarters, so the equations to
    solve depend on the calendar, not on the number of sales.
    """
    sums = repeat_sale_pairs(clean_sales(spark, base_dir)).groupBy("earlier", "later").agg(
        F.count("*").alias("n"), F.sum("log_ratio").alias("ratio")).collect()
    quarters = sorted({q for r in sums for q in (r.earlier, r.later)})
    place = {q: i for i, q in enumerate(quarters)}
    levels = solve_price_levels([(place[r.earlier], place[r.later], r.n, r.ratio) for r in sums], len(quarters)) \
        if quarters else []
    rows = [(q, sum(r.n for r in sums if q in (r.earlier, r.later)),
             None if np.isnan(b) else float(100 * np.exp(b))) for q, b in zip(quarters, levels)]
    return spark.createDataFrame(rows, "quarter date, pairs long, price_index double")
