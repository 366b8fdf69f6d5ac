import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.plans import sale_history as S
from tablelearn.plans.homes import home_sales_ingest
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_versions_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches(S.home_sales_versions(spark, base), S.HOME_SALES_VERSIONS_SQL, base, key=["sale_id", "version"])


def test_current_accepted_versions_are_the_clean_sales(spark, sf01):
    versions = S.home_sales_versions(spark, sf01)
    current = versions.filter(F.col("valid_to").isNull() & F.col("accepted")).select("sale_id", "sale_price")
    assert sorted(current.collect()) == sorted(home_sales_ingest(spark, sf01).select("sale_id", "sale_price").collect())


def test_price_index_solves_least_squares_over_all_pairs(spark, sf01):
    pairs = S.repeat_sale_pairs(home_sales_ingest(spark, sf01)).collect()
    got = {r.quarter: r for r in S.repeat_sale_price_index(spark, sf01).collect()}
    quarters = sorted(got)
    design = np.zeros((len(pairs), len(quarters)))
    for i, r in enumerate(pairs):
        design[i, quarters.index(r.earlier)], design[i, quarters.index(r.later)] = -1, 1
    level = np.linalg.lstsq(design[:, 1:], np.array([r.log_ratio for r in pairs]), rcond=None)[0]
    assert sum(r.pairs for r in got.values()) == 2 * len(pairs)
    assert np.allclose([got[q].price_index for q in quarters], 100 * np.exp(np.append(0.0, level)), rtol=1e-6)


def test_pairs_follow_time_and_skip_single_and_same_quarter_sales(spark):
    def sale(i, parcel, month, day, price):
        return i, parcel, dt.datetime(2020, month, day), price

    sales = spark.createDataFrame(
        [sale(3, "a", 8, 1, 200.0), sale(1, "a", 1, 5, 100.0), sale(2, "a", 2, 5, 50.0), sale(4, "b", 3, 1, 9.0)],
        "sale_id long, parcel_pid string, sold_at timestamp, sale_price double")
    found = S.repeat_sale_pairs(sales).collect()
    assert [(r.earlier, r.later) for r in found] == [(dt.date(2020, 1, 1), dt.date(2020, 7, 1))]
    assert found[0].log_ratio == pytest.approx(np.log(4))


def test_quarters_without_a_link_to_the_first_have_no_level():
    level = S.solve_price_levels([(0, 1, 2, 2.0), (2, 3, 1, 0.5)], 4)
    assert level[:2] == pytest.approx([0.0, 1.0]) and np.isnan(level[2:]).all()
