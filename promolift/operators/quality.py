"""Data-quality checks: revenue reconciliation, overlaps, duplicates, orphans and late loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.functions.columns import month_start, utc_date
from promolift.operators.ingest import PURCHASE_COLUMNS

REVENUE_TOLERANCE = 0.01


def reconcile_revenue(product_daily: DataFrame, sales_detail: DataFrame, tolerance: float = REVENUE_TOLERANCE) -> DataFrame:
    """Per day: product-daily revenue beside sales-detail revenue, their difference and a verdict."""
    pd_day = product_daily.groupBy("date").agg(
        F.sum(F.coalesce(F.col("total_discount_price"), F.lit(0.0))).alias("discount_revenue"),
        F.sum("total_price").alias("revenue"),
    )
    sd_day = sales_detail.groupBy("date").agg(F.sum("total_price").alias("revenue_sale"))
    diff = F.col("revenue") - F.col("revenue_sale")
    return (
        pd_day.join(sd_day, "date", "left")
        .select("date", "discount_revenue", "revenue", "revenue_sale", diff.alias("difference"))
        .withColumn("agrees", F.abs(F.col("difference")) <= tolerance)
        .orderBy("date")
    )


def overlapping_campaigns(campaigns: DataFrame) -> DataFrame:
    """Pairs of campaigns whose inclusive intervals share a day, with shared days and products.

    Intervals are matched by an equi-join on the days they cover (a bounded
    table: campaign plans times their length), not by a nested-loop join.
    """
    valid = campaigns.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    days = valid.select("campaign_id", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    a, b = days.alias("a"), days.alias("b")
    pairs = (
        a.join(b, (F.col("a.date") == F.col("b.date")) & (F.col("a.campaign_id") < F.col("b.campaign_id")))
        .groupBy(F.col("a.campaign_id").alias("first_campaign_id"), F.col("b.campaign_id").alias("second_campaign_id"))
        .agg(F.min("a.date").alias("overlap_start"), F.max("a.date").alias("overlap_end"))
    )
    lists = valid.select(
        "campaign_id", F.array_distinct(F.filter("product_ids", lambda x: x.isNotNull())).alias("_ids")
    )
    l1 = lists.select(F.col("campaign_id").alias("first_campaign_id"), F.col("_ids").alias("_ids1"))
    l2 = lists.select(F.col("campaign_id").alias("second_campaign_id"), F.col("_ids").alias("_ids2"))
    return (
        pairs.join(l1, "first_campaign_id").join(l2, "second_campaign_id")
        .select(
            "first_campaign_id", "second_campaign_id", "overlap_start", "overlap_end",
            (F.datediff("overlap_end", "overlap_start") + 1).cast("long").alias("overlap_days"),
            F.size(F.array_intersect("_ids1", "_ids2")).cast("long").alias("shared_products"),
        )
    )


def duplicate_campaign_products(campaigns: DataFrame) -> DataFrame:
    """Products listed at more than one position of a campaign plan, with their distinct discounts."""
    items = campaigns.select(
        "campaign_id", "discounts", F.posexplode("product_ids").alias("_pos", "product_id")
    ).where(F.col("product_id").isNotNull())
    return (
        items.withColumn("_discount", F.get(F.col("discounts"), F.col("_pos")))
        .groupBy("campaign_id", "product_id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("_discount").alias("distinct_discounts"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_purchase_lines(purchases: DataFrame) -> DataFrame:
    """Till lines loaded more than once (identical in every column), with their number of copies."""
    return (
        purchases.groupBy(*PURCHASE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def duplicate_product_skus(products: DataFrame) -> DataFrame:
    """SKUs held by two or more catalogue rows, with the sorted product ids holding them."""
    return (
        products.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.count(F.lit(1)).alias("products"), F.sort_array(F.collect_list("product_id")).alias("product_ids"))
        .where(F.col("products") >= 2)
    )


def orphan_purchase_keys(purchases: DataFrame, products: DataFrame, stores: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Till lines per month whose product, store or shopper key matches no dimension row.

    Lines are counted per (month, key) before the anti-join, so only one row
    per key and month meets the (possibly large) dimension.
    """
    lines = purchases.select(month_start("sale_date").alias("month"), "product_id", "store_id", "customer_id")
    parts = []
    for kind, col, dim, dim_col in (
        ("product", "product_id", products, "product_id"),
        ("store", "store_id", stores, "store_id"),
        ("customer", "customer_id", shoppers, "customer_id"),
    ):
        counted = (
            lines.where(F.col(col).isNotNull())
            .groupBy("month", F.col(col).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("lines"))
        )
        keys = dim.select(F.col(dim_col).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
        parts.append(
            counted.join(keys, "key_value", "left_anti").select(
                "month", F.lit(kind).alias("key_kind"), "key_value", "lines"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_arrival_days(purchases: DataFrame) -> DataFrame:
    """Per sale day: distinct lines, lines loaded more than a day late, the largest delay, last load time."""
    delay = F.datediff(utc_date("ingested_at"), F.col("sale_date"))
    return (
        purchases.dropDuplicates()
        .groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(delay > 1, F.lit(1))).alias("late_lines"),
            F.max(delay).cast("long").alias("max_delay_days"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
