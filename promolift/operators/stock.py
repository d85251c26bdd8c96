"""Stock per store and product from real counts, deliveries and in-store sales."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["store_id", "product_id"]
# Deliveries come once a week; four weeks of sales tell the rate.
COVER_DAYS, RECENT_DAYS = 7, 28


def stock_ledger(purchases: DataFrame, stock_snapshots: DataFrame) -> DataFrame:
    """Stock at the end of each day on which a store counted, received or sold a product.

    Columns: ``store_id``, ``product_id``, ``date``, ``counted``, ``restock``,
    ``sold``, ``closing`` and ``until``, the last day on which ``closing`` still
    holds (null for the latest row). The balance carries over from day to day,
    never falls below zero, and starts anew at each count. Before the first count
    it is unknown. Repeated rows count once; deliveries of a day add up; of
    different counts on a day, the lowest holds.
    """
    moved = stock_snapshots.dropDuplicates().groupBy("date", *KEY).agg(F.min("opening_stock").alias("counted"), F.coalesce(F.sum("restock"), F.lit(0)).alias("restock"))
    sold = purchases.where((F.col("purchase_type") == "instore") & F.col("store_id").isNotNull()).dropDuplicates()
    sold = sold.groupBy(F.col("sale_date").alias("date"), *KEY).agg(F.coalesce(F.sum("number_of_items"), F.lit(0)).alias("sold"))
    days = moved.join(sold, ["date", *KEY], "full").fillna(0, ["restock", "sold"])
    # A balance that may not fall below zero is the running total less its lowest point so far.
    in_order = Window.partitionBy(*KEY).orderBy("date")
    days = days.withColumn("_count", F.count("counted").over(in_order)).withColumn("until", F.date_sub(F.lead("date").over(in_order), 1))
    since = Window.partitionBy(*KEY, "_count").orderBy("date")
    days = days.withColumn("_net", F.sum(F.col("restock") - F.col("sold")).over(since)).withColumn("_from", F.first("counted").over(since))
    closing = F.when(F.col("_count") > 0, F.col("_net") + F.greatest("_from", -F.min("_net").over(since)))
    return days.select(*KEY, "date", "counted", "restock", "sold", closing.alias("closing"), "until")


def reorder_needs(ledger: DataFrame, as_of: _dt.date, cover_days: int = COVER_DAYS, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Units that each store should order of a product to last ``cover_days`` after ``as_of``.

    Sales of the last ``recent_days`` give the daily rate. Days that began with
    an empty shelf are left out of it unless something moved on them, as they say
    nothing about demand; with fewer than ``cover_days`` left, their sales are
    taken as those of ``cover_days``, so that one good day is not multiplied.
    Returns the products to order: ``stock`` left, units ``sold_recently``,
    ``days_in_stock`` and ``order_units``. Products whose stock was never counted
    are left out.
    """
    now, since = F.lit(as_of), F.date_sub(F.lit(as_of), recent_days)
    # A ledger row holds until the next one, so an empty one stands for the idle days after it.
    idle = F.datediff(F.least(F.coalesce("until", now), now), F.greatest("date", since))
    latest = ledger.where(F.col("date") <= now).groupBy(*KEY).agg(
        F.max_by("closing", "date").alias("stock"),
        F.greatest(F.coalesce(F.sum(F.when(F.col("date") > since, F.col("sold"))), F.lit(0)), F.lit(0)).alias("sold_recently"),
        (recent_days - F.coalesce(F.sum(F.when(F.col("closing") == 0, F.greatest(idle, F.lit(0)))), F.lit(0))).alias("days_in_stock"),
    )
    need = F.ceil(F.col("sold_recently") * cover_days / F.greatest("days_in_stock", F.lit(cover_days)))
    return latest.where("stock IS NOT NULL").withColumn("order_units", need - F.col("stock")).where("order_units > 0")


def campaign_stockouts(ledger: DataFrame, campaigns: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Per campaign and promoted product: days with known and with no stock over all stores, and units sold.

    A ledger row stands for all days up to ``until``, so no grid of days is built.
    """
    plans = campaigns.select("campaign_id", "start_date", "end_date", F.explode(F.array_distinct("product_ids")).alias("product_id"))
    plans = plans.join(products.select("product_id"), "product_id", "left_semi")
    rows = ledger.join(stores.select("store_id"), "store_id", "left_semi").join(plans, "product_id")
    rows = rows.where("date <= end_date AND (until IS NULL OR until >= start_date)").selectExpr(
        "*", "greatest(date, start_date) AS _from", "datediff(least(coalesce(until, end_date), end_date), greatest(date, start_date)) + 1 AS _days",
    )
    empty = F.col("closing") == 0
    found = rows.groupBy("campaign_id", "product_id").agg(
        F.sum(F.when(F.col("closing").isNotNull(), F.col("_days"))).alias("store_days"), F.sum(F.when(empty, F.col("_days"))).alias("empty_days"),
        F.count_distinct(F.when(empty, F.col("store_id"))).alias("empty_stores"), F.min(F.when(empty, F.col("_from"))).alias("first_empty"),
        F.sum(F.when(F.col("date") >= F.col("start_date"), F.col("sold"))).alias("sold"),
    )
    every = plans.select("campaign_id", "product_id").join(found, ["campaign_id", "product_id"], "left")
    return every.fillna(0, ["store_days", "empty_days", "empty_stores", "sold"])
