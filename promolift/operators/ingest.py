"""Validation and unnesting of the raw feeds.

Each function takes raw DataFrames and returns clean ones; quarantine
functions return the rejected rows with their reasons, so that clean and
quarantined rows together are exactly the distinct input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


PURCHASE_COLUMNS = [
    "sale_date", "customer_id", "order_id", "store_id", "product_id",
    "number_of_items", "purchase_type", "ingested_at",
]
CHANNELS = ("instore", "online")

CAMPAIGN_PRODUCT_COLUMNS = [
    "campaign_id", "campaign_name", "campaign_type", "start_date", "end_date",
    "estimated_budget", "approved_budget", "real_spent_budget", "product_id",
    "discount", "estimated_sales_increase",
]

BUDGET_ROW_COLUMNS = [
    "date", "campaign_id", "activity", "spent", "product_id", "product_list_len",
    "agency_or_specialist",
]

AD_COLUMNS = [
    "date", "ad_group", "product_id", "impressions", "clicks", "cpc", "conversions",
    "cost", "campaign_id", "ads_campaign_type", "agency_or_specialist",
]


def _reasons(*checks: tuple) -> F.Column:
    """Array of the reason labels whose condition holds (null conditions count as false)."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) for label, cond in checks])
    )


def _purchase_checks(purchases: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct till lines with a ``reasons`` array (empty for a good line)."""
    lines = purchases.select(*PURCHASE_COLUMNS).dropDuplicates()
    known_products = products.select(F.col("product_id").alias("_known_product")).where("_known_product IS NOT NULL").distinct()
    known_stores = stores.select(F.col("store_id").alias("_known_store")).where("_known_store IS NOT NULL").distinct()
    checked = (
        lines.join(known_products, lines.product_id == known_products._known_product, "left")
        .join(known_stores, lines.store_id == known_stores._known_store, "left")
    )
    pt = F.col("purchase_type")
    reasons = _reasons(
        ("unknown_product", F.col("_known_product").isNull()),
        ("bad_quantity", F.col("number_of_items").isNull() | (F.col("number_of_items") < 1)),
        ("bad_purchase_type", pt.isNull() | ~pt.isin(*CHANNELS)),
        ("instore_without_known_store", (pt == "instore") & F.col("_known_store").isNull()),
    )
    return checked.select(*PURCHASE_COLUMNS, reasons.alias("reasons"))


def clean_purchases(purchases: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct good till lines, the eight purchase columns unchanged."""
    return _purchase_checks(purchases, products, stores).where(F.size("reasons") == 0).select(*PURCHASE_COLUMNS)


def quarantined_purchases(purchases: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct bad till lines with the list of rules each one breaks."""
    return _purchase_checks(purchases, products, stores).where(F.size("reasons") > 0)


def split_purchases(purchases: DataFrame, products: DataFrame, stores: DataFrame) -> tuple[DataFrame, DataFrame]:
    checked = _purchase_checks(purchases, products, stores)
    good = checked.where(F.size("reasons") == 0).select(*PURCHASE_COLUMNS)
    bad = checked.where(F.size("reasons") > 0)
    return good, bad


def campaign_actual_spend(campaigns: DataFrame, budget_log: DataFrame) -> DataFrame:
    """Actual spend per campaign: sum of ``spent`` over distinct spend-log rows.

    Spend is summed per log row before any unnesting, so the product list
    length never multiplies it; campaigns without log rows get 0.
    """
    spend = (
        budget_log.dropDuplicates()
        .groupBy("campaign_id")
        .agg(F.sum("spent").alias("_spent"))
    )
    return (
        campaigns.select("campaign_id", "campaign_name", "estimated_budget", "approved_budget")
        .join(spend, "campaign_id", "left")
        .select(
            "campaign_id", "campaign_name", "estimated_budget", "approved_budget",
            F.coalesce("_spent", F.lit(0)).cast("long").alias("real_spent_budget"),
        )
    )


def _lists_pair_up() -> F.Column:
    return F.coalesce(F.size("product_ids") == F.size("discounts"), F.lit(False))


def quarantined_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaign plans whose product and discount lists differ in length, kept whole."""
    return campaigns.where(~_lists_pair_up()).withColumn(
        "reasons", F.array(F.lit("product_and_discount_lists_differ_in_length"))
    )


def campaign_products(campaigns: DataFrame, budget_log: DataFrame) -> DataFrame:
    """One row per promoted product of each campaign plan, with its discount and actual spend.

    Lists are unnested pairwise by position; a product listed twice gives two
    rows. Plans whose lists do not pair up give no rows (see
    :func:`quarantined_campaigns`).
    """
    spend = campaign_actual_spend(campaigns, budget_log).select("campaign_id", "real_spent_budget")
    paired = campaigns.where(_lists_pair_up()).select(
        "campaign_id", "campaign_name", "campaign_type", "start_date", "end_date",
        "estimated_budget", "approved_budget", "estimated_sales_increase",
        F.posexplode(F.arrays_zip("product_ids", "discounts")).alias("_pos", "_item"),
    )
    return paired.join(spend, "campaign_id", "left").select(
        "campaign_id", "campaign_name", "campaign_type", "start_date", "end_date",
        "estimated_budget", "approved_budget", "real_spent_budget",
        F.col("_item.product_ids").alias("product_id"),
        F.col("_item.discounts").alias("discount"),
        "estimated_sales_increase",
    )


def budget_rows(budget_log: DataFrame) -> DataFrame:
    """Spend log unnested to one row per covered product.

    ``spent`` stays the activity's whole spend for the day and
    ``product_list_len`` stays as recorded; an empty or null list keeps one
    row with a null product.
    """
    return budget_log.dropDuplicates().select(
        "date", "campaign_id", "activity", "spent",
        F.explode_outer("product_id_list").alias("product_id"),
        "product_list_len", "agency_or_specialist",
    )


def _ad_checks(ad_placements: DataFrame, campaigns: DataFrame) -> DataFrame:
    ads = ad_placements.select(*AD_COLUMNS).dropDuplicates()
    known = campaigns.select(F.col("campaign_id").alias("_known_campaign")).where("_known_campaign IS NOT NULL").distinct()
    checked = ads.join(known, ads.campaign_id == known._known_campaign, "left")
    reasons = _reasons(
        ("unknown_campaign", F.col("_known_campaign").isNull()),
        ("clicks_exceed_impressions", F.col("clicks") > F.col("impressions")),
    )
    return checked.select(*AD_COLUMNS, reasons.alias("reasons"))


def split_ad_placements(ad_placements: DataFrame, campaigns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct placements split into good rows and quarantined rows with reasons."""
    checked = _ad_checks(ad_placements, campaigns)
    return (
        checked.where(F.size("reasons") == 0).select(*AD_COLUMNS),
        checked.where(F.size("reasons") > 0),
    )


def clean_ad_placements(ad_placements: DataFrame, campaigns: DataFrame) -> DataFrame:
    return split_ad_placements(ad_placements, campaigns)[0]
