"""Fixed schemas of the input tables, as Spark DDL.

The warehouse loader binds raw tables to these by column name; readers use
them so that a renamed or retyped column fails at analysis time instead of
producing wrong numbers later.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

USER_VISIT_ACTION = (
    "date STRING, user_id BIGINT, session_id STRING, page_id BIGINT, action_time STRING, "
    "search_keyword STRING, click_category_id BIGINT, click_product_id BIGINT, "
    "order_category_ids STRING, order_product_ids STRING, pay_category_ids STRING, "
    "pay_product_ids STRING, city_id BIGINT"
)
USER_INFO = (
    "user_id BIGINT, username STRING, name STRING, age INT, professional STRING, gender STRING"
)
PRODUCT_INFO = "product_id BIGINT, product_name STRING, extend_info STRING"
CITY_INFO = "city_id BIGINT, city_name STRING, area STRING"
AD_CLICK_LINES = "arrival_seq BIGINT, value STRING"
APP_LOG_RAW = "arrival_seq BIGINT, received_at TIMESTAMP, body STRING"
LAUNCH_LINES = "arrival_seq BIGINT, value STRING"
SALE_DETAIL_RAW = (
    "user_id STRING, sku_id STRING, user_gender STRING, user_age STRING, user_level STRING, "
    "order_price DECIMAL(16,2), sku_name STRING, sku_tm_id STRING, sku_category1_id STRING, "
    "sku_category2_id STRING, sku_category3_id STRING, sku_category1_name STRING, "
    "sku_category2_name STRING, sku_category3_name STRING, spu_id STRING, sku_num BIGINT, "
    "order_count STRING, order_amount DECIMAL(16,2), dt STRING"
)

TABLES: dict[str, str] = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "ad_click_lines": AD_CLICK_LINES,
    "app_log_raw": APP_LOG_RAW,
    "launch_lines": LAUNCH_LINES,
    "sale_detail_raw": SALE_DETAIL_RAW,
}

# Typed rows produced by the parsers and the conform step.
AD_CLICK = "arrival_seq BIGINT, ts BIGINT, area STRING, city STRING, user_id STRING, ad_id STRING"
STARTUP_LOG = (
    "arrival_seq BIGINT, mid STRING, uid STRING, app_id STRING, area STRING, os STRING, "
    "channel STRING, log_type STRING, version STRING, ts BIGINT, log_date STRING, "
    "log_hour STRING, log_hour_minute STRING"
)


def struct_of(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct_of(ddl).fields]


def empty_frame(spark, ddl_or_schema) -> "DataFrame":
    """An empty DataFrame with the given schema, built without Python data
    (so no Python worker starts)."""
    from pyspark.sql import functions as F

    schema = struct_of(ddl_or_schema) if isinstance(ddl_or_schema, str) else ddl_or_schema
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                   for f in schema.fields])
