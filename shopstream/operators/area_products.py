"""Regional product popularity: clicks per area and product, ranks, names.

City shares in the remark are computed from integer counts; the label of the
remainder is a parameter whose default, 其他, means "other".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.percent import percent_text_sql

OTHER_LABEL = "其他"


def product_clicks(actions: DataFrame) -> DataFrame:
    """Click actions on a product: id not null and above -1 (0 counts)."""
    return (actions
            .where(F.col("click_product_id").isNotNull() & (F.col("click_product_id") > -1))
            .select("city_id", F.col("click_product_id").alias("product_id")))


def area_product_counts(actions: DataFrame, cities: DataFrame, top_cities: int = 2,
                        other_label: str = OTHER_LABEL) -> DataFrame:
    """Clicks per (area, product) with a remark on the leading cities' shares.

    Clicks are joined to the city dimension (unknown or null cities drop out;
    a null area is its own group), counted per (area, product, city) with
    map-side partial aggregation, and the ``top_cities`` leading cities (ties
    by name) are picked with a window limit, so no group is ever collected
    beyond ``top_cities`` elements.
    """
    per_city = (product_clicks(actions)
                .join(cities.select("city_id", "city_name", "area"), "city_id")
                .groupBy("area", "product_id", "city_name")
                .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("area", "product_id").orderBy(F.col("n").desc(),
                                                         F.col("city_name").asc())
    ranked = per_city.withColumn("pos", F.row_number().over(w))
    grouped = (ranked.groupBy("area", "product_id")
               .agg(F.sum("n").alias("click_count"),
                    F.collect_list(F.when(F.col("pos") <= top_cities,
                                          F.struct("pos", "city_name", "n"))).alias("lead")))
    named = percent_text_sql("e.n", "click_count")
    rest = percent_text_sql("click_count - aggregate(lead, 0L, (acc, e) -> acc + e.n)",
                            "click_count")
    other = other_label.replace("'", "\\'")
    remark = F.expr(
        f"array_join(concat(transform(array_sort(lead), e -> concat(e.city_name, ':', {named})),"
        f" array(concat('{other}:', {rest}))), ', ')")
    return grouped.select("area", "product_id", F.col("click_count").cast("bigint"),
                          remark.alias("city_remark"))


def area_product_ranks(counts: DataFrame, k: int = 3) -> DataFrame:
    """Dense rank of products by clicks within each area, ranks up to ``k``.

    Ties share a rank, so an area may keep more than ``k`` rows.  The
    dense-rank filter is planned with a partial group limit before the
    shuffle by area.  Extra columns of ``counts`` are carried along.
    """
    w = Window.partitionBy("area").orderBy(F.col("click_count").desc())
    return (counts.withColumn("rank_no", F.dense_rank().over(w).cast("int"))
            .where(F.col("rank_no") <= k))


def area_top_products(ranks: DataFrame, products: DataFrame) -> DataFrame:
    """Name the ranked products.  Names are joined after ranking, so a
    product missing from ``products`` keeps its rank and then drops out."""
    return (ranks.join(products.select("product_id", "product_name"), "product_id")
            .select("area", "product_id", "product_name", "click_count", "rank_no",
                    "city_remark"))
