"""Declared schemas of the delivered tables.

Every reader passes one of these to ``spark.read.schema`` so that a delivery
with a drifted physical type fails loudly instead of silently changing the
meaning of a column, and so that no job pays for schema inference.
"""

from pyspark.sql import types as T

HOMES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("parcel_pid", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("sold_at", T.TimestampType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("ms_subclass", T.StringType()),
    T.StructField("overall_qual", T.StringType()),
    T.StructField("year_built", T.IntegerType()),
    T.StructField("year_remod", T.IntegerType()),
    T.StructField("gr_liv_area", T.IntegerType()),
    T.StructField("first_flr_sf", T.IntegerType()),
    T.StructField("total_bsmt_sf", T.DoubleType()),
    T.StructField("lot_area", T.IntegerType()),
    T.StructField("lot_frontage", T.DoubleType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("full_baths", T.IntegerType()),
    T.StructField("garage_type", T.StringType()),
    T.StructField("garage_cars", T.DoubleType()),
    T.StructField("garage_area", T.DoubleType()),
    T.StructField("screen_porch", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("sale_condition", T.StringType()),
    T.StructField("sale_price", T.DoubleType()),
    T.StructField("remarks", T.StringType()),
])

BASKET_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("basket_id", T.LongType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("loyalty_card", T.StringType()),
    T.StructField("scanned_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("aisle", T.StringType()),
    T.StructField("unit_size", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
])

EMPLOYEES = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("attrition", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("business_travel", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("job_role", T.StringType()),
    T.StructField("job_level", T.IntegerType()),
    T.StructField("education", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("distance_from_home", T.IntegerType()),
    T.StructField("monthly_income", T.IntegerType()),
    T.StructField("num_companies_worked", T.IntegerType()),
    T.StructField("over_time", T.StringType()),
    T.StructField("job_satisfaction", T.StringType()),
    T.StructField("environment_satisfaction", T.StringType()),
    T.StructField("job_involvement", T.StringType()),
    T.StructField("work_life_balance", T.StringType()),
    T.StructField("stock_option_level", T.IntegerType()),
    T.StructField("total_working_years", T.IntegerType()),
    T.StructField("years_at_company", T.IntegerType()),
    T.StructField("years_since_last_promotion", T.IntegerType()),
    T.StructField("percent_salary_hike", T.IntegerType()),
    T.StructField("hired_at", T.TimestampType()),
])

DIGIT_IMAGES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.DoubleType())),
    T.StructField("captured_at", T.TimestampType()),
])

ERUPTIONS = T.StructType([
    T.StructField("eruption_id", T.LongType()),
    T.StructField("geyser", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("waiting", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("night_coded", T.BooleanType()),
    T.StructField("observer", T.StringType()),
])

SCHEMAS = {
    "homes": HOMES,
    "basket_lines": BASKET_LINES,
    "products": PRODUCTS,
    "employees": EMPLOYEES,
    "digit_images": DIGIT_IMAGES,
    "eruptions": ERUPTIONS,
}
