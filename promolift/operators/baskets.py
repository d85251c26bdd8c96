"""Products that are bought together with promoted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts that a basket's products are dealt into, so that a huge basket is more than one task's work.
BASKET_PARTS = 8
BASKET = ["sale_date", "order_id"]


def promoted_basket_pairs(purchases: DataFrame, campaigns: DataFrame, products: DataFrame) -> DataFrame:
    """Per campaign, how often each promoted product and any other product lie in the same basket.

    A basket is an order of a day; it holds a product once, however many lines
    name it with a quantity above 0. ``lift`` compares the baskets that hold both
    with what two independent products would give. Products are the same brand
    or category only if both values are known and equal.
    """
    plans = campaigns.select("campaign_id", "start_date", "end_date", F.array_compact("product_ids").alias("promoted"))
    days = plans.where("start_date <= end_date").select("campaign_id", F.explode(F.sequence("start_date", "end_date")).alias("sale_date"))
    promoted = plans.select("campaign_id", F.explode(F.array_distinct("promoted")).alias("promoted_id"))
    span = plans.agg(F.min("start_date"), F.max("end_date")).first()
    held = purchases.where(F.col("sale_date").between(F.lit(span[0]), F.lit(span[1])) & (F.col("number_of_items") > 0)).select(*BASKET, "product_id").distinct()
    # Campaigns overlap, so baskets are counted by day first.
    baskets = held.select(*BASKET).distinct().groupBy("sale_date").agg(F.count("*").alias("baskets"))
    baskets = days.join(baskets, "sale_date").groupBy("campaign_id").agg(F.sum("baskets").alias("baskets"))
    sold = held.groupBy("sale_date", "product_id").agg(F.count("*").alias("baskets"))
    sold = sold.join(days, "sale_date").groupBy("campaign_id", "product_id").agg(F.sum("baskets").alias("baskets_product"))

    chosen = held.join(days, "sale_date").join(promoted.withColumn("product_id", F.col("promoted_id")), ["campaign_id", "product_id"])
    part = F.pmod(F.xxhash64("product_id"), F.lit(BASKET_PARTS))
    chosen = chosen.select("campaign_id", *BASKET, "promoted_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(BASKET_PARTS - 1).cast("long"))).alias("part"))
    both = chosen.join(held.withColumn("part", part), [*BASKET, "part"]).where("product_id <> promoted_id")
    both = both.groupBy("campaign_id", "promoted_id", "product_id").agg(F.count("*").alias("baskets_both"))

    kinds = products.select("product_id", "brand", "category")
    of_promoted = kinds.select(F.col("product_id").alias("promoted_id"), F.col("brand").alias("_brand"), F.col("category").alias("_category"))
    alone = sold.select("campaign_id", F.col("product_id").alias("promoted_id"), F.col("baskets_product").alias("baskets_promoted"))
    rows = both.join(alone, ["campaign_id", "promoted_id"]).join(sold, ["campaign_id", "product_id"]).join(baskets, "campaign_id")
    rows = rows.join(kinds, "product_id", "left").join(of_promoted, "promoted_id", "left")
    expected = F.col("baskets_promoted").cast("double") * F.col("baskets_product")
    return rows.select(
        "campaign_id", "promoted_id", "product_id", "baskets_both", "baskets_promoted", "baskets_product",
        (F.col("baskets_both") * F.col("baskets").cast("double") / expected).alias("lift"),
        F.coalesce(F.col("brand") == F.col("_brand"), F.lit(False)).alias("same_brand"),
        F.coalesce(F.col("category") == F.col("_category"), F.lit(False)).alias("same_category"),
    )
