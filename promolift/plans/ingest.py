"""Ingestion jobs: validate and unnest the raw feeds, quarantine bad rows, write clean tables.

A run into the same folder replaces whole tables: days and campaigns that have
left the source leave the tables too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.operators import ingest as I
from promolift.plans import daily as _d
from promolift.plans.common import Inputs
from promolift.session import run_dir
from promolift.sources.csv_io import csv_export, csv_load, text_schema
from promolift.sources.sinks import replace_table
from promolift.sources.tables import SCHEMAS


def ingest_purchases(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distinct good till lines written partitioned by sale day; bad lines quarantined with reasons.

    Returns the clean table as written; ``<out_dir>/purchases_quarantine`` holds
    the rejected lines and ``<out_dir>/purchases_load_log`` the rows written per
    sale day.
    """
    t = Inputs(spark, root).t
    out_dir = out_dir or run_dir(spark, "ingest_purchases")
    checked = I._purchase_checks(t.purchases, t.products, t.stores)
    good = checked.where(F.size("reasons") == 0).select(*I.PURCHASE_COLUMNS)
    bad = checked.where(F.size("reasons") > 0)
    written = replace_table(good, f"{out_dir}/purchases", "sale_date", cluster_by=["store_id", "order_id"])
    replace_table(bad, f"{out_dir}/purchases_quarantine", "sale_date", cluster_by=["order_id"])
    replace_table(written.log, f"{out_dir}/purchases_load_log", "sale_date")
    return written.table


def ingest_campaigns(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Campaign plans unnested to one row per promoted product; unpaired plans quarantined whole."""
    t = Inputs(spark, root).t
    out_dir = out_dir or run_dir(spark, "ingest_campaigns")
    replace_table(I.quarantined_campaigns(t.campaigns), f"{out_dir}/campaigns_quarantine", "campaign_id")
    rows = I.campaign_products(t.campaigns, t.budget_log)
    return replace_table(rows, f"{out_dir}/campaign_products", "campaign_id").table


def ingest_budget_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Spend log unnested to one row per covered product, written partitioned by day."""
    t = Inputs(spark, root).t
    out_dir = out_dir or run_dir(spark, "ingest_budget_log")
    rows = I.budget_rows(t.budget_log)
    return replace_table(rows, f"{out_dir}/budget", "date", cluster_by=["campaign_id"]).table


def ingest_ad_placements(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distinct good placements written partitioned by day; impossible or unowned ones quarantined."""
    t = Inputs(spark, root).t
    out_dir = out_dir or run_dir(spark, "ingest_ad_placements")
    good, bad = I.split_ad_placements(t.ad_placements, t.campaigns)
    replace_table(bad, f"{out_dir}/ads_quarantine", "date")
    return replace_table(good, f"{out_dir}/ads", "date", cluster_by=["campaign_id"]).table


def campaign_actual_spend(spark: SparkSession, root: str) -> DataFrame:
    """Actual spend per campaign from the spend log beside its budgets."""
    t = Inputs(spark, root).t
    return I.campaign_actual_spend(t.campaigns, t.budget_log)


def export_table_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export the campaign plans as CSV (lists as JSON text) and read the files back with a fixed schema."""
    t = Inputs(spark, root).t
    path = f"{out_dir or run_dir(spark, 'export_csv')}/campaigns_csv"
    csv_export(t.campaigns, path)
    return csv_load(spark, path, text_schema(SCHEMAS["campaigns"]))


# Reference SQL (DuckDB) for the ingestion jobs.

INGEST_PURCHASES_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM purchases) l
WHERE l.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  AND l.number_of_items >= 1
  AND l.purchase_type IN ('instore', 'online')
  AND NOT (l.purchase_type = 'instore'
           AND (l.store_id IS NULL OR l.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)))"""

INGEST_CAMPAIGNS_SQL = "WITH" + _d.CAMPAIGN_PRODUCTS_CTE + "\nSELECT * FROM campaign_products"

INGEST_BUDGET_LOG_SQL = "WITH" + _d.BUDGET_ROWS_CTE + "\nSELECT * FROM budget_rows"

INGEST_AD_PLACEMENTS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM ad_placements)
WHERE campaign_id IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)
  AND NOT coalesce(clicks > impressions, false)"""

CAMPAIGN_ACTUAL_SPEND_SQL = """
SELECT c.campaign_id, c.campaign_name, c.estimated_budget, c.approved_budget,
       CAST(coalesce((SELECT sum(b.spent) FROM (SELECT DISTINCT * FROM budget_log) b
                      WHERE b.campaign_id = c.campaign_id), 0) AS BIGINT) AS real_spent_budget
FROM campaigns c"""
