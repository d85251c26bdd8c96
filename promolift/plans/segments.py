"""Shopper segmentation jobs: segment sales, features, model training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.operators import segments as S
from promolift.operators.campaigns import RC
from promolift.plans import reports as _r
from promolift.plans.common import Inputs
from promolift.plans.reports import ReportInputs
from promolift.session import materialize, run_dir
from promolift.sources.sinks import replace_partitions, replace_table


def segment_period_sales(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """In-store sales per product and shopper segment in each campaign's windows."""
    r = ReportInputs(spark, root, warehouse_dir=warehouse_dir)
    return S.segment_period_sales(r.sales_detail, r.product_daily, r.windows)


def segment_features(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Per campaign and segment: offline cost and baseline, campaign and incremental revenue."""
    r = ReportInputs(spark, root, warehouse_dir=warehouse_dir)
    return S.segment_features(r.sales_detail, r.product_daily, r.windows)


def training_campaign(campaigns: DataFrame) -> int:
    """The campaign that a model is trained on unless another is named: the lowest id."""
    return campaigns.agg(F.min("campaign_id")).first()[0]


def train_segment_model(
    spark: SparkSession, root: str, campaign_id: int | None = None, model_path: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Fit the five-cluster segment model on one campaign, save it, and return the training labels."""
    c = campaign_id if campaign_id is not None else training_campaign(Inputs(spark, root).t.campaigns)
    r = ReportInputs(spark, root, campaign_ids=[c], warehouse_dir=warehouse_dir)
    features = S.segment_features(r.sales_detail, r.product_daily, r.windows)
    path = model_path or f"{run_dir(spark, 'models')}/segment_kmeans"
    _, labels = S.train_segments(features, path)
    return labels


def score_segments(
    spark: SparkSession, root: str, model_path: str | None = None, out_dir: str | None = None, warehouse_dir: str | None = None,
) -> DataFrame:
    """Score every campaign's segments with a saved model (trained first when none is given) and write them.

    Scores of campaigns that are no longer planned leave the table.
    """
    r = ReportInputs(spark, root, warehouse_dir=warehouse_dir)
    features = S.segment_features(r.sales_detail, r.product_daily, r.windows)
    if model_path is None:
        model_path = f"{run_dir(spark, 'models')}/segment_kmeans"
        features = materialize(features)
        S.train_segments(features.where(F.col(RC) == training_campaign(r.windows)), model_path)
    scored = S.score_segments(model_path, features)
    path = f"{out_dir or run_dir(spark, 'scored_segments')}/scored_segments"
    return replace_table(scored, path, RC).table


def shopper_audiences(
    spark: SparkSession, root: str, model_path: str | None = None, campaign_id: int | None = None,
    out_dir: str | None = None, warehouse_dir: str | None = None,
) -> DataFrame:
    """Audience lists for targeting: every loyalty member with the campaign-response cluster of their segment.

    ``model_path`` names a saved segment model; without one, a model is trained
    first. The campaign is the one that the model was trained on unless another
    is named. Lists are written per campaign, and a rerun replaces them.
    """
    if model_path is None:
        model_path = f"{run_dir(spark, 'models')}/segment_kmeans"
        train_segment_model(spark, root, campaign_id, model_path, warehouse_dir)
    c = campaign_id if campaign_id is not None else S.latest_fit(spark, model_path).campaign_id
    r = ReportInputs(spark, root, campaign_ids=[c], warehouse_dir=warehouse_dir)
    scored = S.score_segments(model_path, S.segment_features(r.sales_detail, r.product_daily, r.windows))
    lists = S.shopper_audiences(r.inp.t.shoppers, scored)
    path = f"{out_dir or run_dir(spark, 'shopper_audiences')}/shopper_audiences"
    written = replace_partitions(lists.withColumn(RC, F.lit(c).cast("long")), path, RC, [c], cluster_by=["customer_id"])
    return written.table.where(F.col(RC) == c).drop(RC)


# Reference SQL (DuckDB): in-store sales per campaign, period, product and segment.
SEGMENT_PERIOD_SALES_SQL = (
    _r._REPORT_BASE + """,
disc AS (SELECT DISTINCT date, product_id, campaign_id, discount FROM pd WHERE campaign_id IS NOT NULL),
s AS (
  SELECT wd.rc, wd.period, sd.*, coalesce(disc.discount, 0) AS d,
         CASE WHEN age <= 19 THEN '<19' WHEN age <= 29 THEN '20 - 29' WHEN age <= 39 THEN '30 - 39'
              WHEN age <= 59 THEN '40 - 59' WHEN age >= 60 THEN '60+' END AS age_group
  FROM sd JOIN wd ON wd.date = sd.date AND wd.period IN ('baseline', 'post')
  JOIN w ON w.campaign_id = wd.rc
  LEFT JOIN disc ON disc.date = sd.date AND disc.product_id = sd.product_id
                AND sd.date BETWEEN w.campaign_start AND w.campaign_end
  WHERE sd.purchase_type = 'instore'
)
SELECT rc AS report_campaign_id, period, product_id, age_group, is_vip_membership, family_size, occupation,
       CAST(sum(number_of_items) AS BIGINT) AS number_of_items, sum(total_price) AS total_price,
       sum(total_cost) AS total_cost, sum(total_price * (1 - d)) AS total_discount_price,
       avg(retail_price) AS retail_price, avg(retail_cost) AS retail_cost,
       avg(retail_price * (1 - d)) AS retail_discount_price
FROM s GROUP BY rc, period, product_id, age_group, is_vip_membership, family_size, occupation"""
)
