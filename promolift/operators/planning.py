"""Planning operators: budget burndown, discounts in force, stock, ad funding and calendars."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolift.functions.columns import ratio
from promolift.operators.ingest import AD_COLUMNS, PURCHASE_COLUMNS
from promolift.operators.warehouse import spread

# Public holidays that drive demand in the sales span.
HOLIDAYS = [
    "2024-01-01", "2024-02-19", "2024-03-29", "2024-05-20", "2024-07-01", "2024-09-02",
    "2024-10-14", "2024-12-25", "2024-12-26", "2025-01-01", "2025-02-17", "2025-04-18",
]

# Built stock inputs: opening stock 50 + (product_id + store_id) mod 51, and a
# restock of 50 units every Wednesday.
OPENING_BASE = 50
OPENING_MODULUS = 51
RESTOCK_UNITS = 50
RESTOCK_WEEKDAY = 4  # dayofweek(): Sunday 1 ... Wednesday 4

ADS_ACTIVITY = "Online Ads"


def budget_burndown(campaigns: DataFrame, budget_log: DataFrame) -> DataFrame:
    """Remaining budget per campaign activity and day against an even share of the estimate."""
    rows = budget_log.dropDuplicates()
    daily = rows.groupBy("campaign_id", "activity", "date").agg(
        F.coalesce(F.sum("spent"), F.lit(0)).cast("long").alias("spent")
    )
    labels = rows.groupBy("campaign_id").agg(F.count_distinct("activity").alias("_labels"))
    plans = campaigns.select("campaign_id", "estimated_budget").join(labels, "campaign_id")
    share = plans.select(
        "campaign_id", F.floor(F.col("estimated_budget") / F.col("_labels")).cast("long").alias("activity_share")
    )
    w = Window.partitionBy("campaign_id", "activity").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily.join(share, "campaign_id")
        .withColumn("cumulative_spent", F.sum("spent").over(w).cast("long"))
        .withColumn("left_budget", F.greatest(F.col("activity_share") - F.col("cumulative_spent"), F.lit(0)).cast("long"))
        .select("campaign_id", "activity", "date", "activity_share", "spent", "cumulative_spent", "left_budget")
    )


def ad_unit_metrics(ad_placements: DataFrame) -> DataFrame:
    """Per distinct placement: recomputed cost, click-through rate and the clicks its cost implies."""
    expected = F.bround(F.col("clicks") * F.col("cpc"), 2)
    return (
        ad_placements.select(*AD_COLUMNS)
        .dropDuplicates()
        .withColumn("expected_cost", expected)
        .withColumn("ctr", ratio("clicks", "impressions"))
        .withColumn("implied_clicks", F.when(F.col("cpc") != 0, F.bround(F.col("cost") / F.col("cpc"), 0)).cast("long"))
        .withColumn("cost_matches", F.col("cost") == F.col("expected_cost"))
    )


def active_discount(purchases: DataFrame, campaign_products: DataFrame) -> DataFrame:
    """Each till line with the discount of every campaign promoting its product on its sale day.

    Matched by product with a date-range condition.
    """
    cp = (
        campaign_products.select(
            F.col("product_id").alias("_cp_product"), "start_date", "end_date", "campaign_id", "discount"
        )
    )
    cond = (
        (F.col("product_id") == F.col("_cp_product"))
        & (F.col("sale_date") >= F.col("start_date"))
        & (F.col("sale_date") <= F.col("end_date"))
    )
    return purchases.select(*PURCHASE_COLUMNS).join(cp, cond, "left").select(*PURCHASE_COLUMNS, "campaign_id", "discount")


def inventory_position(purchases: DataFrame, store_ids: list, products: DataFrame, start, end) -> DataFrame:
    """Closing stock per (day, store, product): built opening stock plus restock, less in-store units sold.

    ``store_ids`` is the store list (a bounded dimension). Sales join the pairs
    of store and product, as one list of days each; only then does a pair get its
    days, so the grid itself is never moved. Days do not carry stock over.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    pairs = spread(products.select("product_id")).select(
        "product_id", F.explode(F.array(*[F.lit(s).cast("long") for s in store_ids])).alias("store_id")
    )
    sold = (
        purchases.where((F.col("purchase_type") == "instore") & F.col("sale_date").between(lo, hi))
        .dropDuplicates()
        .groupBy(F.col("sale_date").alias("date"), "store_id", "product_id")
        .agg(F.sum("number_of_items").alias("sold"))
        .groupBy("store_id", "product_id")
        .agg(F.collect_list(F.struct("date", "sold")).alias("_sold"))
    )
    no_sales = F.array().cast("array<struct<date:date,sold:bigint>>")
    sales = F.coalesce("_sold", no_sales)
    # Days with sales come first; the others get null as their units.
    days = F.concat(sales["date"], F.array_except(F.sequence(lo, hi), sales["date"]))
    grid = pairs.join(sold, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", F.inline(F.arrays_zip(days, sales["sold"])).alias("date", "sold")
    )
    opening = (F.lit(OPENING_BASE) + F.pmod(F.col("product_id") + F.col("store_id"), F.lit(OPENING_MODULUS))).cast("long")
    restock = F.when(F.dayofweek("date") == RESTOCK_WEEKDAY, F.lit(RESTOCK_UNITS)).otherwise(F.lit(0)).cast("long")
    return (
        grid.select(
            "date", "store_id", "product_id", opening.alias("opening"), restock.alias("restock"),
            F.coalesce("sold", F.lit(0)).cast("long").alias("sold"),
        )
        .withColumn("closing", F.greatest(F.lit(0), F.col("opening") + F.col("restock") - F.col("sold")).cast("long"))
    )


def cap_ad_spend(ad_placements: DataFrame, budget_log: DataFrame) -> DataFrame:
    """Fund ad requests in order until each (day, campaign) ads budget runs out.

    The request that overdraws gets the rest and later ones are dropped; when
    everything is funded, the unspent budget becomes an extra row for the last
    product and ad group.
    """
    budget = (
        budget_log.dropDuplicates()
        .where(F.col("activity") == ADS_ACTIVITY)
        .groupBy("date", "campaign_id")
        .agg(F.sum("spent").cast("double").alias("_budget"))
        .where(F.col("_budget").isNotNull())
    )
    req = ad_placements.dropDuplicates().select("date", "campaign_id", "product_id", "ad_group", F.col("cost").alias("requested"))
    order = Window.partitionBy("date", "campaign_id").orderBy("product_id", "ad_group", "requested")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("date", "campaign_id")
    ranked = (
        req.join(budget, ["date", "campaign_id"])
        .withColumn("_prior", F.coalesce(F.sum("requested").over(before), F.lit(0.0)))
        .withColumn("_n", F.row_number().over(order))
        .withColumn("_count", F.count(F.lit(1)).over(whole))
        .withColumn("_total", F.sum("requested").over(whole))
    )
    funded = ranked.where(F.col("_prior") < F.col("_budget")).select(
        "date", "campaign_id", "product_id", "ad_group", "requested",
        F.least(F.col("requested"), F.col("_budget") - F.col("_prior")).alias("funded"),
        F.lit(False).alias("is_remainder"),
    )
    remainder = ranked.where(
        (F.col("_n") == F.col("_count")) & (F.col("_budget") > F.col("_total"))
    ).select(
        "date", "campaign_id", "product_id", "ad_group", F.lit(None).cast("double").alias("requested"),
        (F.col("_budget") - F.col("_total")).alias("funded"), F.lit(True).alias("is_remainder"),
    )
    return funded.unionByName(remainder)


def trading_calendar(purchases: DataFrame, holidays: list[str] | None = None) -> DataFrame:
    """Every day of the sales span labelled holiday, weekend or weekday, with its till lines."""
    hols = [_dt.date.fromisoformat(h) for h in (holidays or HOLIDAYS)]
    days = purchases.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("date")
    )
    lines = purchases.groupBy(F.col("sale_date").alias("date")).agg(F.count(F.lit(1)).alias("_lines"))
    iso = (F.weekday("date") + 1).cast("long")
    day_class = (
        F.when(F.col("date").isin(*hols), "holiday").when(iso >= 6, "weekend").otherwise("weekday")
    )
    return days.join(lines, "date", "left").select(
        "date", day_class.alias("day_class"), iso.alias("weekday"),
        F.coalesce("_lines", F.lit(0)).cast("long").alias("lines"),
    )


def preview_rows(products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` catalogue rows with the smallest product ids, in id order."""
    return products.orderBy("product_id").limit(n)
