"""Dashboard rollups of the sales detail and of the marketing feeds.

Distinct counts use Spark's two-phase distinct aggregation (group by key and
value, then by key), so a hot group such as the flagship store's busiest day
is spread over tasks by its distinct values before the final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.functions.columns import age_band, month_start, ratio


def store_daily_sales(sales_detail: DataFrame) -> DataFrame:
    """Orders, shoppers, units, revenue, goods cost and margin per (day, store, channel)."""
    return (
        sales_detail.groupBy("date", "store_id", "purchase_type")
        .agg(
            F.max("store_name").alias("store_name"),
            F.max("city").alias("city"),
            F.max("province").alias("province"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("shoppers"),
            F.sum("number_of_items").alias("items"),
            F.sum("total_price").alias("revenue"),
            F.sum("total_cost").alias("goods_cost"),
        )
        .withColumn("margin", F.col("revenue") - F.col("goods_cost"))
    )


def city_daily_sales(sales_detail: DataFrame) -> DataFrame:
    """Revenue per (day, city, province, channel) with the city's map coordinates."""
    return sales_detail.groupBy("date", "city", "province", "purchase_type").agg(
        F.max("city_lat").alias("city_lat"),
        F.max("city_long").alias("city_long"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("customer_id").alias("shoppers"),
        F.sum("number_of_items").alias("items"),
        F.sum("total_price").alias("revenue"),
    )


def category_brand_daily_sales(sales_detail: DataFrame) -> DataFrame:
    """Products sold, units, revenue and goods cost per (day, category, brand, channel)."""
    return sales_detail.groupBy("date", "category", "brand", "purchase_type").agg(
        F.count_distinct("product_id").alias("products_sold"),
        F.sum("number_of_items").alias("items"),
        F.sum("total_price").alias("revenue"),
        F.sum("total_cost").alias("goods_cost"),
    )


def shopper_profile_sales(sales_detail: DataFrame) -> DataFrame:
    """Monthly sales by shopper profile; guests and unknown shoppers form the all-null profile."""
    keys = ["month", "age_group", "gender", "is_vip_membership", "family_size", "occupation", "purchase_type"]
    return (
        sales_detail.select(
            month_start("date").alias("month"), age_band("age").alias("age_group"), "gender",
            "is_vip_membership", "family_size", "occupation", "purchase_type", "customer_id",
            "date", "order_id", "number_of_items", "total_price",
        )
        .groupBy(*keys)
        .agg(
            F.count_distinct("customer_id").alias("shoppers"),
            F.count_distinct("date", "order_id").alias("orders"),
            F.sum("number_of_items").alias("items"),
            F.sum("total_price").alias("revenue"),
        )
        .withColumn("avg_order_revenue", ratio("revenue", "orders"))
    )


def campaign_channel_performance(ad_placements: DataFrame) -> DataFrame:
    """Online ad spend, reach, clicks, conversions and unit rates per (campaign, channel)."""
    return (
        ad_placements.dropDuplicates()
        .groupBy("campaign_id", "ads_campaign_type")
        .agg(
            F.count(F.lit(1)).alias("placements"),
            F.count_distinct("date").alias("days"),
            F.sum("cost").alias("cost"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum("conversions").alias("conversions"),
        )
        .withColumn("ctr", ratio("clicks", "impressions"))
        .withColumn("cpc", ratio("cost", "clicks"))
        .withColumn("cost_per_conversion", ratio("cost", "conversions"))
    )


def agency_spend_summary(budget_log: DataFrame) -> DataFrame:
    """Active days, spend and products covered per (campaign, agency, activity).

    Lists are unnested once; spend is counted on each log row's first list
    position only (or its single row when the list is empty), so unnesting
    never multiplies it.
    """
    rows = budget_log.dropDuplicates().select(
        "campaign_id", "agency_or_specialist", "activity", "date", "spent",
        F.posexplode_outer("product_id_list").alias("_pos", "_pid"),
    )
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return rows.groupBy("campaign_id", "agency_or_specialist", "activity").agg(
        F.count_distinct("date").alias("days"),
        F.sum(F.when(first, F.col("spent"))).alias("spent"),
        F.count_distinct("_pid").alias("products_covered"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
