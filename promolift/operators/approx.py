"""Approximate dashboard tiles: sketches merged map-side, so hot groups never gather in one task.

Distinct counts are HyperLogLog sketches, which are exact in small groups, and ``percentile_approx`` a
mergeable quantile summary; both aggregate partially per task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.operators.traffic import clean_product_views

# Logarithm of the number of sketch registers: a standard error under 1%.
DISTINCT_BITS = 14
# Quantile accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_daily_shoppers(purchases: DataFrame, bits: int = DISTINCT_BITS) -> DataFrame:
    """Approximate distinct shoppers and exact line count per (sale day, store)."""
    return purchases.groupBy("sale_date", "store_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", bits)).cast("double").alias("shoppers_approx"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_basket_size_quantiles(purchases: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact order count and approximate median and 90th percentile basket size per store."""
    baskets = (
        purchases.where(F.col("store_id").isNotNull())
        .dropDuplicates()
        .groupBy("store_id", "sale_date", "order_id")
        .agg(F.coalesce(F.sum("number_of_items"), F.lit(0)).alias("basket"))
    )
    q = F.percentile_approx("basket", [0.5, 0.9], accuracy)
    return (
        baskets.groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "store_id", "orders",
            F.col("_q")[0].cast("double").alias("p50_items"),
            F.col("_q")[1].cast("double").alias("p90_items"),
        )
    )


def approx_product_viewers(web_events: DataFrame, bits: int = DISTINCT_BITS) -> DataFrame:
    """Exact views and approximate distinct viewers per (product, month)."""
    return clean_product_views(web_events).groupBy("product_id", "month").agg(
        F.count(F.lit(1)).alias("views"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).cast("double").alias("viewers_approx"),
    )
