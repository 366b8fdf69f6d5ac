"""Tables that jobs write beside their result, read back from the checkpoint folder."""

import glob
import os

import numpy as np
import pytest

from tablelearn.plans import  home_models
from tablelearn.session import checkpoint_root
from tablelearn.sources.readers import read_table


def written(spark, job, name):
    """The table ``name`` that the latest run of ``job`` wrote."""
    found = glob.glob(os.path.join(checkpoint_root(spark).replace("file:", ""), f"{job}-*", name))
    return spark.read.parquet(max(found, key=os.path.getmtime))


def test_coefficients_come_with_intervals(spark, sf001):
    table = {r["term"]: r for r in home_models.home_ols_summary(spark, sf001).collect()}
    for r in written(spark, "ols_summary", "intervals").collect():
        assert (r["lower"] + r["upper"]) / 2 == pytest.approx(table[r["term"]]["estimate"])
        assert 1.9 < (r["upper"] - r["lower"]) / 2 / r["std_error"] < 2.1
