"""Daily sale details: one day's rows, typed, as index documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALE_COLUMNS = [
    "user_id", "sku_id", "user_gender", "user_age", "user_level", "order_price", "sku_name",
    "sku_tm_id", "sku_category1_id", "sku_category2_id", "sku_category3_id",
    "sku_category1_name", "sku_category2_name", "sku_category3_name", "spu_id", "sku_num",
    "order_count", "order_amount", "dt",
]


def sale_detail_day(sales: DataFrame, dt: str) -> DataFrame:
    """Rows of one day, unchanged (the equality filter reaches the scan and
    prunes partitions when the table is partitioned by ``dt``)."""
    return sales.where(F.col("dt") == F.lit(dt)).select(*SALE_COLUMNS)


def whole_number(text: str, spark_type: str) -> Column:
    """Trimmed decimal text truncated toward zero; empty or non-numeric gives null."""
    # A cast to a decimal rounds its last digit, so the fraction is cut short first.
    short = F.regexp_replace(F.trim(F.col(text)), r"^([+-]?\d*\.\d{0,9})\d*$", "$1")
    return short.try_cast("decimal(38,10)").try_cast(spark_type)


def conform(sales: DataFrame, *keep: Column) -> DataFrame:
    """Cast to fixed types: ages and order counts to whole numbers, money to
    double, a missing price to 0.0.  Other columns are unchanged; ``keep`` adds some."""
    typed = {
        "user_age": whole_number("user_age", "int"),
        "order_count": whole_number("order_count", "bigint"),
        "order_price": F.coalesce(F.col("order_price").cast("double"), F.lit(0.0)),
        "order_amount": F.col("order_amount").cast("double"),
    }
    return sales.select(*[typed.get(c, F.col(c)).alias(c) for c in SALE_COLUMNS], *keep)


def sale_documents(conformed_day: DataFrame) -> DataFrame:
    """One document per distinct conformed row, id ``<dt>_<user_id>_<sku_id>_<hash>``.

    A user can have several different rows for one SKU and day.  The hash of the whole
    document tells them apart, and is the same in every run.
    """
    doc = F.to_json(F.struct(*SALE_COLUMNS), {"ignoreNullFields": "false"})
    documents = conformed_day.dropDuplicates().withColumn("document", doc)
    return documents.select(F.concat_ws("_", "dt", "user_id", "sku_id", F.md5("document")).alias("doc_id"),
                            *SALE_COLUMNS, "document")


def buyer_groups(sales: DataFrame) -> DataFrame:
    """Buyers, units and exact revenue per day, top category, gender and decade of age.

    Rows that are equal once conformed count once.  ``amount_share`` is the group's part of
    its day's and category's revenue, null if that is 0.
    """
    spelled = F.lower(F.trim("user_gender"))
    gender = (F.when(spelled.isin("male", "m"), F.lit("male")).when(spelled.isin("female", "f"), F.lit("female"))
              .otherwise(F.lit("unknown")))
    # Conforming turns amounts into doubles; the sums need the cents.
    once = conform(sales, F.col("order_amount").alias("cents")).dropDuplicates(SALE_COLUMNS)
    groups = (once.groupBy("dt", "sku_category1_id", gender.alias("gender"),
                           (F.floor(F.col("user_age") / 10) * 10).cast("int").alias("age_from"))
              .agg(F.count_distinct("user_id").alias("buyers"), F.sum("sku_num").alias("units"),
                   F.sum("cents").cast("decimal(26,2)").alias("amount")))
    total = F.sum("amount").over(Window.partitionBy("dt", "sku_category1_id"))
    return (groups.withColumn("total", total)
            .withColumn("amount_share", F.when(F.col("total") != 0, F.col("amount").cast("double")
                                               / F.col("total").cast("double"))).drop("total"))
