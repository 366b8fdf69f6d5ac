import pytest

from tablelearn.plans import homes as H
from tests.oracle import assert_matches

EXACT = [
    ("home_sales_ingest", H.home_sales_ingest, H.HOME_SALES_INGEST_SQL, ["sale_id"]),
    ("neighborhood_counts", H.neighborhood_counts, H.NEIGHBORHOOD_COUNTS_SQL, ["neighborhood"]),
    ("neighborhood_year_prices", H.neighborhood_year_prices, H.NEIGHBORHOOD_YEAR_PRICES_SQL,
     ["neighborhood", "year"]),
    ("neighborhood_price_trend", H.neighborhood_price_trend, H.NEIGHBORHOOD_PRICE_TREND_SQL, ["neighborhood"]),
    ("parcel_sale_history", H.parcel_sale_history, H.PARCEL_SALE_HISTORY_SQL, ["sale_id"]),
    ("top_neighborhoods", H.top_neighborhoods, H.TOP_NEIGHBORHOODS_SQL, ["neighborhood"]),
    ("subclass_price_order", H.subclass_price_order, H.SUBCLASS_PRICE_ORDER_SQL, ["ms_subclass"]),
    ("home_price_split", H.home_price_split, H.HOME_PRICE_SPLIT_SQL, ["sale_id"]),
    ("home_modulo_folds", H.home_modulo_folds, H.HOME_MODULO_FOLDS_SQL, ["sale_id"]),
    ("home_bootstrap", H.home_bootstrap, H.HOME_BOOTSTRAP_SQL, ["replicate", "sale_id"]),
    ("home_median_mode_impute", H.home_median_mode_impute, H.HOME_MEDIAN_MODE_IMPUTE_SQL, ["sale_id"]),
    ("home_missing_summary", H.home_missing_summary, H.home_missing_summary_sql(), ["column_name"]),
]


@pytest.mark.parametrize("name,fn,sql,key", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, which, name, fn, sql, key):
    base = request.getfixturevalue(which)
    assert_matches(fn(spark, base), sql, base, key=key)
