import glob
import os

import pytest
from pyspark.sql import functions as F

from tablelearn.plans import homes as H
from tablelearn.session import scratch_folder
from tablelearn.sources.readers import read_table
from tablelearn.sources.sales_table import SalesTable
from tests.oracle import assert_matches


def test_upsert_equals_full_ingest(spark, sf001):
    assert_matches(H.home_sales_upsert(spark, sf001), H.HOME_SALES_UPSERT_SQL, sf001)


def test_upsert_on_odd_rows(spark, odd_dir):
    assert_matches(H.home_sales_upsert(spark, odd_dir, "2022-06-01 00:00:00"), H.HOME_SALES_UPSERT_SQL, odd_dir)


def test_every_cutoff_and_repeated_batch(spark, sf001):
    raw = read_table(spark, sf001, "homes")
    full = sorted(tuple(r) for r in H.home_sales_upsert(spark, sf001, "2019-01-01 00:00:00").collect())
    for cutoff in ["2020-06-01 00:00:00", "2023-01-01 00:00:00", "2027-01-01 00:00:00"]:
        table = SalesTable(spark, scratch_folder(spark, "sales_test"))
        at = F.to_timestamp(F.lit(cutoff))
        table.create(raw.filter(F.col("recorded_at") < at), "initial")
        later = raw.filter(F.col("recorded_at") >= at)
        assert table.merge(later, "b1")
        once = sorted(tuple(r) for r in table.clean().collect())
        assert not table.merge(later, "b1")  # logged: skipped
        # The same rows under a new id (a redelivered batch) change nothing either.
        assert table.merge(later, "b1-again")
        twice = sorted(tuple(r) for r in table.clean().collect())
        assert once == twice == full


def test_merge_that_stopped_with_a_bucket_missing(spark, sf001, tmp_path, monkeypatch):
    raw = read_table(spark, sf001, "homes")
    at = F.to_timestamp(F.lit("2023-01-01 00:00:00"))
    table = SalesTable(spark, str(tmp_path))
    table.create(raw.filter(F.col("recorded_at") < at), "initial")

    def stop(self, staging):
        for part in glob.glob(os.path.join(self.data_path, "bucket=7", "part-*")):
            os.rename(part, str(tmp_path / "lost"))
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(SalesTable, "_publish", stop)
        with pytest.raises(RuntimeError):
            table.merge(raw.filter(F.col("recorded_at") >= at), "later")
    assert not table.merge(raw.filter(F.col("recorded_at") >= at), "later")  # finished from its staging copy
    full = H.home_sales_upsert(spark, sf001, "2019-01-01 00:00:00")
    assert sorted(map(tuple, table.clean().collect())) == sorted(map(tuple, full.collect()))
