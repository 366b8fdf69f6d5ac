"""Property-sale jobs: ingest, profiling, summaries and sampling of clean sales.

Every job takes the folder holding the delivered tables and returns a
DataFrame; the jobs that keep state write it under ``spark.checkpoint.dir``.
Each ``*_SQL`` constant states the same result in DuckDB SQL over the
delivered tables (views named after them); the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.dates import utc_year
from tablelearn.functions.keyed import keyed_uniform_sql
from tablelearn.operators.profile import (column_summary, correlation_pairs, missing_patterns, missing_summary,
                                          nzv_report)
from tablelearn.operators.quantiles import exact_quantiles, exact_quantiles_wide
from tablelearn.operators.sampling import bootstrap_counts, modulo_folds, stratified_split
from tablelearn.sources.homes import NUMERIC_COLUMNS, SALE_COLUMNS, clean_sales, staged_clean_sales, write_sales_tables
from tablelearn.session import scratch_folder
from tablelearn.sources.readers import read_table
from tablelearn.sources.sales_table import SalesTable

SEED = 123

# Clean sales in DuckDB: the latest delivery per sale, accepted rows only.
CLEAN_SALES_SQL = """
SELECT k.sale_id, k.parcel_pid, k.recorded_at, k.sold_at,
       lower(regexp_replace(k.neighborhood, '^\\s+|\\s+$', '', 'g')) AS neighborhood,
       k.ms_subclass, k.overall_qual, k.year_built, k.year_remod, k.gr_liv_area, k.first_flr_sf,
       k.total_bsmt_sf, k.lot_area, k.lot_frontage, k.bedrooms, k.full_baths, k.garage_type, k.garage_cars,
       k.garage_area, k.screen_porch, k.latitude, k.longitude, k.sale_condition, k.sale_price,
       CAST(c.n AS INTEGER) AS n_deliveries
FROM (SELECT * FROM homes QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1) k
JOIN (SELECT sale_id, count(DISTINCT recorded_at) AS n FROM homes GROUP BY sale_id) c USING (sale_id)
WHERE k.sale_price IS NOT NULL AND NOT isnan(k.sale_price) AND k.sale_price >= 1000 AND k.gr_liv_area > 0
"""

HOME_SALES_INGEST_SQL = CLEAN_SALES_SQL


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_SALES_SQL})\n{body}"


def home_sales_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current, accepted row per sale (latest delivery wins; copies count once).

    The clean table and the rejected sales with their reason are written under the
    checkpoint folder; the clean one is returned from there.
    """
    return spark.read.parquet(write_sales_tables(spark, base_dir, scratch_folder(spark, "sales_ingest"))["clean"])


def home_column_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, nulls, min, exact quartiles, mean and max of every numeric column of the clean sales."""
    return column_summary(staged_clean_sales(spark, base_dir), NUMERIC_COLUMNS)


def home_missing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells per column of the raw deliveries, and for the whole table."""
    return missing_summary(read_table(spark, base_dir, "homes")).orderBy("ord").drop("ord")


HOME_MISSING_SUMMARY_SQL = """
WITH cols AS (SELECT * FROM (UNPIVOT (SELECT {nulls} FROM homes) ON COLUMNS(*) INTO NAME column_name VALUE missing)),
     n AS (SELECT count(*) AS rows FROM homes)
SELECT column_name, CAST(missing AS BIGINT) AS missing, missing / rows AS share FROM cols, n
UNION ALL
SELECT '*', CAST(sum(missing) AS BIGINT), sum(missing) / (max(rows) * count(*)) FROM cols, n
"""


def home_missing_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw deliveries grouped by which columns are missing together, largest pattern first."""
    return missing_patterns(read_table(spark, base_dir, "homes"))


def home_nzv_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-zero-variance flags for every clean-sales column except the sale id."""
    clean = clean_sales(spark, base_dir)
    return nzv_report(clean, [c for c in clean.columns if c != "sale_id"])


def neighborhood_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per neighborhood, rarest first, with shares and the levels a 1% lumping pools."""
    counts = clean_sales(spark, base_dir).groupBy("neighborhood").agg(F.count("*").alias("sales"))
    # One row per neighborhood: a small table, so whole-table windows are cheap.
    share = F.col("sales") / F.sum("sales").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy("sales", "neighborhood"))
    return counts.select("neighborhood", F.col("sales").cast("long"), share.alias("share"),
                         (share < 0.01).alias("lumped"), rank.cast("int").alias("rank"))


NEIGHBORHOOD_COUNTS_SQL = _with_clean("""
SELECT neighborhood, sales, sales / sum(sales) OVER () AS share, sales / sum(sales) OVER () < 0.01 AS lumped,
       CAST(row_number() OVER (ORDER BY sales, neighborhood) AS INTEGER) AS rank
FROM (SELECT neighborhood, count(*) AS sales FROM clean GROUP BY neighborhood)
""")


def neighborhood_year_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and median price per (neighborhood, sale year), per neighborhood, and overall."""
    clean = staged_clean_sales(spark, base_dir).select("neighborhood", utc_year(F.col("sold_at")).alias("year"),
                                                "sale_price")
    levels = F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("_lvl")
    long = clean.select("*", levels).select(
        "_lvl",
        F.when(F.col("_lvl") < 2, F.col("neighborhood")).otherwise(F.lit("")).alias("_nb"),
        F.when(F.col("_lvl") < 1, F.col("year")).otherwise(F.lit(-1)).alias("_yr"),
        "sale_price")
    keys = ["_lvl", "_nb", "_yr"]
    means = long.groupBy(*keys).agg(F.count("*").alias("sales"), F.avg("sale_price").alias("mean_price"))
    medians = exact_quantiles_wide(long, keys, "sale_price", {"median_price": 0.5})
    out = means.join(medians, on=keys, how="left")
    return out.select(F.when(F.col("_lvl") < 2, F.col("_nb")).alias("neighborhood"),
                      F.when(F.col("_lvl") < 1, F.col("_yr")).cast("int").alias("year"),
                      F.col("sales").cast("long"), "mean_price", "median_price")


NEIGHBORHOOD_YEAR_PRICES_SQL = _with_clean("""
SELECT neighborhood, CAST(year AS INTEGER) AS year, count(*) AS sales, avg(sale_price) AS mean_price,
       quantile_cont(sale_price, 0.5) AS median_price
FROM (SELECT neighborhood, year(sold_at AT TIME ZONE 'UTC') AS year, sale_price FROM clean)
GROUP BY ROLLUP (neighborhood, year)
""")


def home_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric clean-sales columns (pairwise complete)."""
    return correlation_pairs(clean_sales(spark, base_dir), NUMERIC_COLUMNS)


def neighborhood_price_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of log price on log living area, per neighborhood."""
    clean = clean_sales(spark, base_dir)
    y, x = F.log(F.col("sale_price")), F.log(F.col("gr_liv_area").cast("double"))
    return clean.groupBy("neighborhood").agg(
        F.regr_count(y, x).cast("long").alias("n"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("r_squared"))


NEIGHBORHOOD_PRICE_TREND_SQL = _with_clean("""
SELECT neighborhood, regr_count(ln(sale_price), ln(gr_liv_area)) AS n,
       regr_intercept(ln(sale_price), ln(gr_liv_area)) AS intercept,
       regr_slope(ln(sale_price), ln(gr_liv_area)) AS slope,
       regr_r2(ln(sale_price), ln(gr_liv_area)) AS r_squared
FROM clean GROUP BY neighborhood
""")


def parcel_sale_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each parcel's sales in time order, with the running mean price and the latest sale flagged."""
    clean = clean_sales(spark, base_dir)
    order = Window.partitionBy("parcel_pid").orderBy("sold_at", "sale_id")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return clean.select(
        "sale_id", "parcel_pid",
        F.row_number().over(order).cast("int").alias("sale_number"),
        F.avg("sale_price").over(running).alias("running_mean"),
        F.lead("sale_id").over(order).isNull().alias("latest"))


PARCEL_SALE_HISTORY_SQL = _with_clean("""
SELECT sale_id, parcel_pid,
       CAST(row_number() OVER w AS INTEGER) AS sale_number,
       avg(sale_price) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_mean,
       lead(sale_id) OVER w IS NULL AS latest
FROM clean WINDOW w AS (PARTITION BY parcel_pid ORDER BY sold_at, sale_id)
""")


def top_neighborhoods(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Neighborhoods with the ten highest median prices, ties kept, with each one's dearest sale."""
    clean = staged_clean_sales(spark, base_dir)
    medians = exact_quantiles_wide(clean, ["neighborhood"], "sale_price", {"median_price": 0.5})
    dearest = clean.groupBy("neighborhood").agg(
        F.max(F.struct(F.col("sale_price"), (-F.col("sale_id")).alias("neg_id"))).alias("_top"))
    # One row per neighborhood: a small table.
    ranked = medians.withColumn("rank", F.rank().over(Window.orderBy(F.col("median_price").desc())).cast("int"))
    kept = ranked.filter(F.col("rank") <= top).join(dearest, "neighborhood")
    return kept.select("neighborhood", "median_price", "rank", (-F.col("_top.neg_id")).alias("top_sale_id"))


TOP_NEIGHBORHOODS_SQL = _with_clean("""
SELECT neighborhood, median_price, rank, top_sale_id FROM (
  SELECT neighborhood, quantile_cont(sale_price, 0.5) AS median_price,
         CAST(rank() OVER (ORDER BY quantile_cont(sale_price, 0.5) DESC) AS INTEGER) AS rank,
         arg_max(sale_id, (sale_price, -sale_id)) AS top_sale_id
  FROM clean GROUP BY neighborhood) WHERE rank <= 10
""")


def subclass_price_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dwelling subclasses ordered by mean sale price (1 = cheapest), for plots and ordinal coding."""
    agg = clean_sales(spark, base_dir).groupBy("ms_subclass").agg(
        F.count("*").alias("sales"), F.avg("sale_price").alias("mean_price"))
    pos = F.row_number().over(Window.orderBy("mean_price", "ms_subclass"))
    return agg.select("ms_subclass", F.col("sales").cast("long"), "mean_price", pos.cast("int").alias("position"))


SUBCLASS_PRICE_ORDER_SQL = _with_clean("""
SELECT ms_subclass, count(*) AS sales, avg(sale_price) AS mean_price,
       CAST(row_number() OVER (ORDER BY avg(sale_price), ms_subclass) AS INTEGER) AS position
FROM clean GROUP BY ms_subclass
""")


def neighborhood_price_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate price deciles per neighborhood (rank error at most 1/accuracy of n)."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    q = clean_sales(spark, base_dir).groupBy("neighborhood").agg(
        F.percentile_approx("sale_price", probs, accuracy).alias("_q"))
    return q.select("neighborhood", F.posexplode("_q").alias("_i", "price")).select(
        "neighborhood", F.round((F.col("_i") + 1) / 10.0, 1).alias("p"), "price")


def price_strata(clean: DataFrame) -> DataFrame:
    """Quartile group 1..4 of sale_price; a price equal to a break goes to the lower group."""
    breaks = exact_quantiles_wide(clean.withColumn("_all", F.lit(1)), ["_all"], "sale_price",
                                  {"b1": 0.25, "b2": 0.5, "b3": 0.75})
    # A single row of three breaks.
    joined = clean.withColumn("_all", F.lit(1)).join(F.broadcast(breaks), "_all")
    stratum = (F.lit(1) + (F.col("sale_price") > F.col("b1")).cast("int")
               + (F.col("sale_price") > F.col("b2")).cast("int") + (F.col("sale_price") > F.col("b3")).cast("int"))
    return joined.withColumn("stratum", stratum.cast("int")).drop("_all", "b1", "b2", "b3")


def split_sales(clean: DataFrame, seed: int = SEED, share: float = 0.7) -> DataFrame:
    """Clean sales with their price stratum and a reproducible train/test mark."""
    return stratified_split(price_strata(clean), "sale_id", "stratum", share=share, seed=seed, salt="split")


def home_price_split(spark: SparkSession, base_dir: str, seed: int = SEED, share: float = 0.7) -> DataFrame:
    """70/30 train/test split of clean sales, stratified on price quartiles, reproducible from a seed."""
    return split_sales(staged_clean_sales(spark, base_dir), seed, share).select("sale_id", "stratum", "split")


HOME_PRICE_SPLIT_SQL = _with_clean(f"""
, b AS (SELECT quantile_cont(sale_price, 0.25) b1, quantile_cont(sale_price, 0.5) b2,
               quantile_cont(sale_price, 0.75) b3 FROM clean)
, s AS (SELECT sale_id, CAST(1 + (sale_price > b1)::INT + (sale_price > b2)::INT + (sale_price > b3)::INT AS INTEGER)
               AS stratum, {keyed_uniform_sql(SEED, 'split', 'sale_id')} AS u FROM clean, b)
SELECT sale_id, stratum,
       CASE WHEN row_number() OVER (PARTITION BY stratum ORDER BY u, sale_id)
                 <= floor(0.7 * count(*) OVER (PARTITION BY stratum)) THEN 'train' ELSE 'test' END AS split
FROM s
""")


def home_modulo_folds(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Fold = position in ascending sale_id order modulo the fold count, plus one."""
    return modulo_folds(staged_clean_sales(spark, base_dir).select("sale_id"), "sale_id", folds)


HOME_MODULO_FOLDS_SQL = _with_clean("""
SELECT sale_id, row_number() OVER (ORDER BY sale_id) - 1 AS row_number,
       CAST((row_number() OVER (ORDER BY sale_id) - 1) % 5 + 1 AS INTEGER) AS fold
FROM clean
""")


def home_bootstrap(spark: SparkSession, base_dir: str, replicates: int = 25, seed: int = SEED) -> DataFrame:
    """Bootstrap replicates of the clean sales: draw counts per sale and out-of-bag marks."""
    return bootstrap_counts(staged_clean_sales(spark, base_dir).select("sale_id"), "sale_id", replicates, seed)


HOME_BOOTSTRAP_SQL = _with_clean(f"""
, p AS (SELECT sale_id, row_number() OVER (ORDER BY sale_id) - 1 AS pos FROM clean)
, n AS (SELECT count(*) AS n FROM clean)
, d AS (SELECT CAST(r.replicate AS INTEGER) AS replicate,
               CAST(floor({keyed_uniform_sql(SEED, 'bootstrap', "r.replicate || '|' || j.draw")} * n.n) AS BIGINT) AS pos
        FROM n, range(1, 26) r(replicate), range(0, n.n) j(draw))
, c AS (SELECT replicate, pos, count(*) AS times FROM d GROUP BY ALL)
SELECT r.replicate, p.sale_id, CAST(coalesce(c.times, 0) AS INTEGER) AS times, coalesce(c.times, 0) = 0 AS oob
FROM p CROSS JOIN (SELECT CAST(range AS INTEGER) AS replicate FROM range(1, 26)) r
LEFT JOIN c ON c.replicate = r.replicate AND c.pos = p.pos
""")


def home_median_mode_impute(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Fill nulls of four columns with medians and a mode learned on the train sales only."""
    split = split_sales(staged_clean_sales(spark, base_dir), seed)
    train = split.filter(F.col("split") == "train")
    fill_cols = ["lot_frontage", "total_bsmt_sf", "garage_area"]
    long = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v"))
                                            for c in fill_cols])).alias("e")).select("e.c", "e.v")
    medians = exact_quantiles(long, ["c"], "v", [0.5])
    med_row = medians.groupBy().agg(*[F.max(F.when(F.col("c") == c, F.col("value"))).alias(f"_fill_{c}")
                                      for c in fill_cols])
    mode = (train.filter(F.col("garage_type").isNotNull()).groupBy("garage_type").agg(F.count("*").alias("n"))
            .agg(F.min_by("garage_type", F.struct(-F.col("n"), F.col("garage_type"))).alias("_fill_garage_type")))
    # A single row of learned fill values.
    out = split.crossJoin(F.broadcast(med_row.crossJoin(mode)))
    return out.select("sale_id", *[F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c)
                                   for c in fill_cols + ["garage_type"]])


HOME_MEDIAN_MODE_IMPUTE_SQL = _with_clean(f"""
, b AS (SELECT quantile_cont(sale_price, 0.25) b1, quantile_cont(sale_price, 0.5) b2,
               quantile_cont(sale_price, 0.75) b3 FROM clean)
, s AS (SELECT clean.*, 1 + (sale_price > b1)::INT + (sale_price > b2)::INT + (sale_price > b3)::INT AS stratum,
               {keyed_uniform_sql(SEED, 'split', 'sale_id')} AS u FROM clean, b)
, t AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY stratum ORDER BY u, sale_id)
                                <= floor(0.7 * count(*) OVER (PARTITION BY stratum)))
, f AS (SELECT quantile_cont(lot_frontage, 0.5) lf, quantile_cont(total_bsmt_sf, 0.5) tb,
               quantile_cont(garage_area, 0.5) ga,
               (SELECT garage_type FROM t WHERE garage_type IS NOT NULL GROUP BY garage_type
                ORDER BY count(*) DESC, garage_type LIMIT 1) AS gt FROM t)
SELECT sale_id, coalesce(lot_frontage, lf) AS lot_frontage, coalesce(total_bsmt_sf, tb) AS total_bsmt_sf,
       coalesce(garage_area, ga) AS garage_area, coalesce(garage_type, gt) AS garage_type
FROM clean, f
""")


def home_missing_summary_sql() -> str:
    from tablelearn.sources.schemas import HOMES
    nulls = ", ".join(
        f"count(*) FILTER (WHERE \"{f.name}\" IS NULL"
        + (f" OR isnan(\"{f.name}\")" if f.dataType.typeName() == "double" else "") + f") AS \"{f.name}\""
        for f in HOMES.fields)
    return HOME_MISSING_SUMMARY_SQL.format(nulls=nulls)


__all__ = ["SALE_COLUMNS"]


def home_sales_upsert(spark: SparkSession, base_dir: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Clean sales built from deliveries recorded before ``cutoff`` (UTC), then merged with the later ones.

    The stored table lives under the checkpoint folder; the later deliveries
    arrive as one batch, merged in place. The result equals a full ingest of
    all deliveries.
    """
    raw = read_table(spark, base_dir, "homes")
    at = F.to_timestamp(F.lit(cutoff))
    table = SalesTable(spark, scratch_folder(spark, "sales_table"))
    table.create(raw.filter(F.col("recorded_at") < at), "initial")
    table.merge(raw.filter(F.col("recorded_at") >= at), f"from-{cutoff}")
    return table.clean()


# A full ingest restricted to the merged table's columns: the merge must equal it.
HOME_SALES_UPSERT_SQL = f"""
SELECT sale_id, parcel_pid, recorded_at, sold_at, neighborhood, overall_qual, gr_liv_area, sale_price, n_deliveries
FROM ({CLEAN_SALES_SQL})
"""
