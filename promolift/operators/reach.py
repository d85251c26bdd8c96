"""Distinct shoppers over any range of days from stored daily sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.operators.approx import DISTINCT_BITS

LONG, SHORT = 28, 7


def daily_shopper_sketches(purchases: DataFrame, bits: int = DISTINCT_BITS) -> DataFrame:
    """A mergeable sketch of the distinct shoppers of each sale day and store."""
    return purchases.groupBy(F.col("sale_date").alias("date"), "store_id").agg(F.hll_sketch_agg("customer_id", bits).alias("shoppers"))


def shopper_reach(sketches: DataFrame) -> DataFrame:
    """Distinct shoppers in the 7 and 28 days ending each day, per store and over the whole chain.

    A store has a row for each day that follows one of its sale days within 28
    days, itself included, up to the last day stored. Null is a store of its own.
    """
    first, last = sketches.agg(F.min("date"), F.max("date")).first()
    chain = sketches.groupBy("date").agg(F.hll_union_agg("shoppers").alias("shoppers"))
    chain = chain.select("date", F.lit("chain").alias("scope"), F.lit(None).cast("long").alias("store_id"), "shoppers")
    days = sketches.select("date", F.lit("store").alias("scope"), "store_id", "shoppers").union(chain)
    days = days.select("scope", "store_id", "shoppers", F.posexplode(F.sequence("date", F.date_add("date", LONG - 1))).alias("age", "date"))
    days = days.where(F.col("date") <= F.lit(last))

    def union(sketch: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0)).cast("double")

    found = days.groupBy("date", "scope", "store_id").agg(
        union(F.when(F.col("age") < SHORT, F.col("shoppers"))).alias("reach_7"), union(F.col("shoppers")).alias("reach_28"),
    )
    if first is None:
        return found
    # The chain has a row for every day, also where no store sold for weeks.
    every = sketches.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"), F.lit("chain").alias("scope"))
    idle = every.join(found.where("scope = 'chain'").select("date", "scope"), ["date", "scope"], "left_anti")
    return found.unionByName(idle.select("date", "scope", F.lit(None).cast("long").alias("store_id"), F.lit(0.0).alias("reach_7"), F.lit(0.0).alias("reach_28")))
