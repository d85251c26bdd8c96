"""Deeper questions about campaigns, demand, stock, shoppers and web journeys, over the tables under a root folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.operators import baskets, demand, journeys, lift, reach, stock
from promolift.plans.common import Inputs
from promolift.session import run_dir
from promolift.sources.sinks import read_partitioned, replace_partitions


def promoted_basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Products bought in the same baskets as promoted ones, to test whether a halo follows brand and category."""
    t = Inputs(spark, root).t
    return baskets.promoted_basket_pairs(t.purchases, t.campaigns, t.products)


def matched_product_lift(spark: SparkSession, root: str) -> DataFrame:
    """Lift of promoted products over similar products without a campaign, so that a general rise does not count."""
    t = Inputs(spark, root).t
    return lift.matched_product_lift(t.purchases, t.campaigns, t.products)


def campaign_lift_interval(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's daily revenue gain with a 95 % interval."""
    t = Inputs(spark, root).t
    return lift.campaign_lift_interval(t.purchases, t.campaigns, t.products)


def calendar_adjusted_lift(spark: SparkSession, root: str) -> DataFrame:
    """Units that promoted products gained over their usual weekdays and holidays, so that an extra weekend does not count."""
    t = Inputs(spark, root).t
    return lift.calendar_adjusted_lift(t.purchases, t.campaigns, t.holidays)


def discount_response(spark: SparkSession, root: str) -> DataFrame:
    """Sales and margin at each discount of a campaign against the days before, to choose the next one's discounts."""
    t = Inputs(spark, root).t
    return lift.discount_response(t.purchases, t.campaigns, t.products)


def forecast_product_demand(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """Four weeks of forecast demand per product beside what was then sold."""
    t = Inputs(spark, root).t
    return demand.forecast_product_demand(t.purchases, t.products, t.holidays, as_of)


def journey_source_credit(spark: SparkSession, root: str) -> DataFrame:
    """Web revenue shared among all traffic sources on the way to an order."""
    t = Inputs(spark, root).t
    return journeys.journey_source_credit(t.web_events, t.web_orders, t.web_order_items)


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Stock per store and product after each day on which it was counted, delivered or sold."""
    t = Inputs(spark, root).t
    return stock.stock_ledger(t.purchases, t.stock_snapshots)


def reorder_needs(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """What each store should order to last until the next weekly delivery; ``as_of`` defaults to the last sale day."""
    inp = Inputs(spark, root)
    as_of = as_of or inp.sales_span()[1] or _dt.date.today()
    known = [table.join(inp.t.products.select("product_id"), "product_id", "left_semi") for table in (inp.t.purchases, inp.t.stock_snapshots)]
    return stock.reorder_needs(stock.stock_ledger(*known), as_of)


def campaign_stockouts(spark: SparkSession, root: str) -> DataFrame:
    """Promoted products that ran out in stores during their campaign, to tell weak demand from empty shelves."""
    t = Inputs(spark, root).t
    promoted = t.campaigns.select(F.explode("product_ids").alias("product_id")).distinct()
    kept = [table.join(promoted, "product_id", "left_semi") for table in (t.purchases, t.stock_snapshots)]
    return stock.campaign_stockouts(stock.stock_ledger(*kept), t.campaigns, t.stores, t.products)


def store_shopper_sketches(spark: SparkSession, root: str, path: str, loaded_after: _dt.datetime | None = None) -> DataFrame:
    """Store a sketch of each sale day's shoppers per store, for all days or those with lines loaded after a time."""
    lines = Inputs(spark, root).t.purchases
    if loaded_after is not None:
        late = lines.where(F.col("ingested_at") > F.lit(loaded_after)).select("sale_date").distinct()
        lines = lines.join(late, "sale_date", "left_semi")
    return replace_partitions(reach.daily_shopper_sketches(lines), path, "date", cluster_by=["store_id"]).table


def shopper_reach(spark: SparkSession, root: str, summaries: str | None = None, loaded_after: _dt.datetime | None = None) -> DataFrame:
    """Distinct shoppers over the last 7 and 28 days, per store and for the chain, from stored daily sketches.

    With the folder of earlier ``summaries`` and the time of the last load, only
    days with newer till lines are read.
    """
    path = summaries or f"{run_dir(spark, 'shopper_reach')}/sketches"
    table = store_shopper_sketches(spark, root, path, loaded_after)
    return reach.shopper_reach(read_partitioned(spark, path, table.schema)).select("date", "scope", "store_id", "reach_7", "reach_28")


# Reference SQL (DuckDB).

PROMOTED_BASKET_PAIRS_SQL = """
WITH held AS (SELECT DISTINCT sale_date, order_id, product_id FROM purchases WHERE number_of_items > 0),
promoted AS (
  SELECT DISTINCT campaign_id, unnest(product_ids) AS promoted_id FROM campaigns
),
h AS (SELECT c.campaign_id, held.* FROM campaigns c JOIN held ON sale_date BETWEEN start_date AND end_date),
n AS (SELECT campaign_id, count(DISTINCT (sale_date, order_id)) AS n FROM h GROUP BY campaign_id),
one AS (SELECT campaign_id, product_id, count(*) AS n FROM h GROUP BY campaign_id, product_id),
two AS (
  SELECT a.campaign_id, a.product_id AS promoted_id, b.product_id, count(*) AS n
  FROM h a JOIN promoted p ON p.campaign_id = a.campaign_id AND p.promoted_id = a.product_id
  JOIN h b ON b.campaign_id = a.campaign_id AND b.sale_date = a.sale_date AND b.order_id = a.order_id AND b.product_id <> a.product_id
  GROUP BY a.campaign_id, a.product_id, b.product_id
)
SELECT two.campaign_id, two.promoted_id, two.product_id, two.n AS baskets_both, x.n AS baskets_promoted, y.n AS baskets_product,
       CAST(two.n AS DOUBLE) * n.n / (CAST(x.n AS DOUBLE) * y.n) AS lift,
       coalesce(a.brand = b.brand, false) AS same_brand, coalesce(a.category = b.category, false) AS same_category
FROM two JOIN n ON n.campaign_id = two.campaign_id
JOIN one x ON x.campaign_id = two.campaign_id AND x.product_id = two.promoted_id
JOIN one y ON y.campaign_id = two.campaign_id AND y.product_id = two.product_id
LEFT JOIN products a ON a.product_id = two.promoted_id
LEFT JOIN products b ON b.product_id = two.product_id"""

_WINDOWS_CTE = """
w AS (
  SELECT campaign_id, start_date, end_date, CAST(end_date + 6 AS DATE) AS post_end,
         CAST(start_date - CAST(date_diff('day', start_date, end_date) + 8 AS INTEGER) AS DATE) AS baseline_start
  FROM campaigns
),
lines AS (SELECT DISTINCT * FROM purchases WHERE purchase_type = 'instore')"""

MATCHED_PRODUCT_LIFT_SQL = "WITH" + _WINDOWS_CTE + """,
units AS (SELECT product_id, sale_date AS date, coalesce(sum(number_of_items), 0) AS units FROM lines GROUP BY ALL),
promoted AS (SELECT DISTINCT campaign_id, product_id FROM (SELECT campaign_id, unnest(product_ids) AS product_id FROM campaigns) WHERE product_id IS NOT NULL),
controls AS (
  SELECT w.campaign_id, p.product_id FROM w, products p WHERE NOT EXISTS (
    SELECT 1 FROM campaigns k WHERE k.start_date <= w.post_end AND k.end_date >= w.baseline_start AND list_contains(k.product_ids, p.product_id))
),
asked AS (SELECT * FROM promoted UNION SELECT * FROM controls),
days AS (SELECT campaign_id, CAST(unnest(generate_series(baseline_start, start_date - 1, INTERVAL 1 DAY)) AS DATE) AS date FROM w),
total AS (
  SELECT a.campaign_id, a.product_id, d.date, sum(coalesce(u.units, 0)) OVER (PARTITION BY a.campaign_id, a.product_id ORDER BY d.date) AS units
  FROM asked a JOIN days d ON d.campaign_id = a.campaign_id LEFT JOIN units u ON u.product_id = a.product_id AND u.date = d.date
),
sums AS (
  SELECT a.campaign_id, a.product_id,
         coalesce(sum(u.units) FILTER (u.date < w.start_date), 0) AS baseline_units, coalesce(sum(u.units) FILTER (u.date >= w.start_date), 0) AS post_units
  FROM asked a JOIN w ON w.campaign_id = a.campaign_id
  LEFT JOIN units u ON u.product_id = a.product_id AND u.date BETWEEN w.baseline_start AND w.post_end GROUP BY ALL
),
near AS (
  SELECT p.campaign_id, p.product_id, c.product_id AS control_id,
         row_number() OVER (PARTITION BY p.campaign_id, p.product_id ORDER BY sum((a.units - b.units) ** 2), c.product_id) AS rank
  FROM promoted p JOIN controls c ON c.campaign_id = p.campaign_id
  JOIN total a ON a.campaign_id = p.campaign_id AND a.product_id = p.product_id
  JOIN total b ON b.campaign_id = p.campaign_id AND b.product_id = c.product_id AND b.date = a.date
  GROUP BY p.campaign_id, p.product_id, c.product_id QUALIFY rank <= 5
),
grouped AS (
  SELECT n.campaign_id, n.product_id, list(n.control_id ORDER BY n.rank) AS control_ids, sum(s.baseline_units) AS control_baseline, sum(s.post_units) AS control_post
  FROM near n JOIN sums s ON s.campaign_id = n.campaign_id AND s.product_id = n.control_id GROUP BY ALL
)
SELECT p.campaign_id, p.product_id, coalesce(g.control_ids, []) AS control_ids, CAST(s.baseline_units AS BIGINT) AS baseline_units,
       CAST(s.post_units AS BIGINT) AS post_units, CAST(coalesce(g.control_baseline, 0) AS BIGINT) AS control_baseline,
       CAST(coalesce(g.control_post, 0) AS BIGINT) AS control_post,
       CASE WHEN g.control_baseline > 0 THEN CAST(s.baseline_units AS DOUBLE) * g.control_post / g.control_baseline END AS expected_units,
       s.post_units - CASE WHEN g.control_baseline > 0 THEN CAST(s.baseline_units AS DOUBLE) * g.control_post / g.control_baseline END AS lift_units
FROM promoted p JOIN sums s ON s.campaign_id = p.campaign_id AND s.product_id = p.product_id
LEFT JOIN grouped g ON g.campaign_id = p.campaign_id AND g.product_id = p.product_id"""

DISCOUNT_RESPONSE_SQL = "WITH" + _WINDOWS_CTE + """,
offers AS (
  SELECT campaign_id, product_id, coalesce(max(discount), 0) AS discount
  FROM (SELECT campaign_id, unnest(product_ids) AS product_id, unnest(discounts) AS discount FROM campaigns)
  WHERE product_id IS NOT NULL GROUP BY ALL
),
sold AS (
  SELECT o.campaign_id, o.discount, p.retail_price, p.cost, w.end_date - w.start_date + 1 AS days,
         (SELECT coalesce(sum(number_of_items), 0) FROM lines l WHERE l.product_id = o.product_id AND l.sale_date >= w.baseline_start AND l.sale_date < w.start_date) AS before,
         (SELECT coalesce(sum(number_of_items), 0) FROM lines l WHERE l.product_id = o.product_id AND l.sale_date BETWEEN w.start_date AND w.end_date) AS during
  FROM offers o JOIN products p ON p.product_id = o.product_id JOIN w ON w.campaign_id = o.campaign_id
)
SELECT campaign_id, discount, count(*) AS products, sum(before / (days + 7)) AS units_before, sum(during / days) AS units_during,
       CASE WHEN sum(before) > 0 THEN sum(during / days) / sum(before / (days + 7)) - 1 END AS extra_share,
       coalesce(sum(before / (days + 7) * (retail_price - cost)), 0) AS margin_before,
       coalesce(sum(during / days * (retail_price * (1 - discount) - cost)), 0) AS margin_during
FROM sold GROUP BY campaign_id, discount"""

ABANDONED_CARTS_SQL = """
WITH cart AS (
  SELECT session_id, max((sequence_number, id)) AS last FROM web_events WHERE event_type = 'cart' GROUP BY session_id
),
e AS (SELECT v.* FROM web_events v JOIN cart c ON c.session_id = v.session_id AND c.last = (v.sequence_number, v.id) WHERE v.event_type = 'cart'),
viewed AS (
  SELECT session_id, list(DISTINCT CAST(regexp_extract(uri, '^/product/([0-9]+)$', 1) AS BIGINT)) AS ids
  FROM web_events WHERE event_type = 'product' AND regexp_full_match(uri, '/product/[0-9]+') GROUP BY session_id
)
SELECT e.session_id, e.user_id, e.traffic_source, e.created_at AS cart_at, coalesce(list_sort(viewed.ids), []) AS viewed_products
FROM e LEFT JOIN viewed ON viewed.session_id = e.session_id
WHERE NOT EXISTS (SELECT 1 FROM web_events b WHERE b.session_id = e.session_id AND b.event_type = 'purchase' AND b.sequence_number > e.sequence_number)"""
