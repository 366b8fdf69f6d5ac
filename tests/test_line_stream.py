from pyspark.sql import functions as F

from tablelearn.sources.readers import read_table
from tablelearn.streaming.basket_lines import run_line_stream, stream_totals


def test_late_files_count_and_redelivered_lines_do_not(spark, sf001, tmp_path):
    lines, products = read_table(spark, sf001, "basket_lines"), read_table(spark, sf001, "products")
    middle = F.lit("2022-06-01").cast("timestamp")
    newer, older = lines.filter(F.col("received_at") >= middle), lines.filter(F.col("received_at") < middle)

    def feed(landing, out, *deliveries):
        for part in deliveries:  # each delivery is one file and one run: the second resumes from the checkpoint
            part.coalesce(1).write.mode("append").parquet(str(tmp_path / landing))
            run_line_stream(spark, str(tmp_path / landing), products, str(tmp_path / out), str(tmp_path / f"{out}-state"))
        return sorted((r["sale_day"], r["product_id"], r["n_lines"], r["units"]) for r in
                      stream_totals(spark, str(tmp_path / out)).collect())

    at_once = feed("a", "all", lines)
    assert at_once and feed("b", "late", newer, older.unionByName(newer.limit(500))) == at_once
