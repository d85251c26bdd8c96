"""Dashboard marts, data-quality checks, planning tables and web-traffic reports over a root folder.

Each function takes ``(spark, root)`` and returns a DataFrame over the whole
tables (or the whole span of their dates where the job takes a range).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.functions.columns import utc_date
from promolift.operators import approx, campaigns, dashboards, planning, quality, traffic, warehouse
from promolift.plans import daily as _d
from promolift.plans.common import Inputs, resolve


# --------------------------------------------------------------------------- sales marts


def store_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, shoppers, units, revenue, goods cost and margin per store and channel."""
    return dashboards.store_daily_sales(Inputs(spark, root).store_sales())


def city_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per city and channel with the city's coordinates."""
    return dashboards.city_daily_sales(Inputs(spark, root).store_sales())


def category_brand_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per category, brand and channel."""
    return dashboards.category_brand_daily_sales(Inputs(spark, root).store_sales())


def shopper_profile_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per shopper profile."""
    return dashboards.shopper_profile_sales(Inputs(spark, root).sales_detail())


def campaign_channel_performance(spark: SparkSession, root: str) -> DataFrame:
    """Online ad performance per campaign and channel."""
    return dashboards.campaign_channel_performance(Inputs(spark, root).t.ad_placements)


def agency_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Spend, active days and products covered per campaign, agency and activity."""
    return dashboards.agency_spend_summary(Inputs(spark, root).t.budget_log)


def approx_daily_shoppers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct shoppers per store and day."""
    return approx.approx_daily_shoppers(Inputs(spark, root).t.purchases)


def approx_basket_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile basket size per store."""
    return approx.approx_basket_size_quantiles(Inputs(spark, root).t.purchases)


def approx_product_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct web viewers per product and month."""
    return approx.approx_product_viewers(Inputs(spark, root).t.web_events)


# --------------------------------------------------------------------------- warehouse steps


def active_campaigns(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Campaign-product pairs live on each day of a range (default: every campaign day)."""
    inp = Inputs(spark, root)
    start, end = resolve(inp.campaign_span(), start, end)
    return warehouse.active_campaigns(inp.campaign_products(), start, end)


def allocate_budget(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Offline spend per day, campaign, agency and product, divided by the average list length."""
    return warehouse.allocate_budget(Inputs(spark, root).budget_rows(), start, end)


def allocate_budget_exact(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Offline spend per day, campaign, agency and product, conserving each activity's spend."""
    return warehouse.allocate_budget(Inputs(spark, root).budget_rows(), start, end, exact=True)


def ad_channel_metrics(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Ad measures per day, campaign, ad group, product and agency, in total and per channel."""
    return warehouse.ad_channel_metrics(Inputs(spark, root).t.ad_placements, start, end)


def campaign_cost_trailing(spark: SparkSession, root: str, as_of: list | None = None, lookback_days: int = 7) -> DataFrame:
    """Eight-day trailing campaign cost; by default measured at every campaign's end date in one plan."""
    inp = Inputs(spark, root)
    if as_of is None:
        dates = inp.t.campaigns.select(F.col("end_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    else:
        dates = spark.createDataFrame([(_dt.date.fromisoformat(str(d)),) for d in as_of], "date date")
    return warehouse.campaign_cost_trailing(inp.campaign_products(), inp.budget_rows(), inp.t.ad_placements, dates, lookback_days)


def product_day_sales(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Sales detail rolled up to day, product and channel."""
    return warehouse.product_day_sales(Inputs(spark, root).product_sales(start, end))


def product_day_costs(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Campaign cost rolled up to day, product and campaign (default: every campaign day)."""
    inp = Inputs(spark, root)
    start, end = resolve(inp.campaign_span(), start, end)
    return warehouse.product_day_costs(inp.campaign_cost(start, end))


# --------------------------------------------------------------------------- quality


def reconcile_revenue(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per day, product-daily revenue against sales-detail revenue (default: every sale day)."""
    inp = Inputs(spark, root)
    start, end = resolve(inp.sales_span(), start, end)
    sd = inp.product_sales(start, end)
    pd = warehouse.product_daily(inp.t.products, sd, inp.campaign_cost(start, end), [(start, end)])
    return quality.reconcile_revenue(pd, sd)


def overlapping_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of campaigns whose dates overlap, with shared days and products."""
    return quality.overlapping_campaigns(Inputs(spark, root).t.campaigns)


def duplicate_campaign_products(spark: SparkSession, root: str) -> DataFrame:
    """Products listed more than once in a campaign plan."""
    return quality.duplicate_campaign_products(Inputs(spark, root).t.campaigns)


def duplicate_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Till lines loaded more than once."""
    return quality.duplicate_purchase_lines(Inputs(spark, root).t.purchases)


def duplicate_product_skus(spark: SparkSession, root: str) -> DataFrame:
    """SKUs shared by more than one catalogue product."""
    return quality.duplicate_product_skus(Inputs(spark, root).t.products)


def orphan_purchase_keys(spark: SparkSession, root: str) -> DataFrame:
    """Till lines per month whose product, store or shopper is missing from its dimension."""
    t = Inputs(spark, root).t
    return quality.orphan_purchase_keys(t.purchases, t.products, t.stores, t.shoppers)


def late_arrival_days(spark: SparkSession, root: str) -> DataFrame:
    """Per sale day, how many lines arrived late and how late."""
    return quality.late_arrival_days(Inputs(spark, root).t.purchases)


# --------------------------------------------------------------------------- planning


def budget_burndown(spark: SparkSession, root: str) -> DataFrame:
    """Remaining budget per campaign activity and day."""
    t = Inputs(spark, root).t
    return planning.budget_burndown(t.campaigns, t.budget_log)


def ad_unit_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed cost, click-through rate and implied clicks per placement."""
    return planning.ad_unit_metrics(Inputs(spark, root).t.ad_placements)


def active_discount(spark: SparkSession, root: str) -> DataFrame:
    """Each till line with the campaign discounts in force for its product that day."""
    inp = Inputs(spark, root)
    return planning.active_discount(inp.t.purchases, inp.campaign_products())


def inventory_position(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Closing stock per day, store and product over a range (default: every sale day)."""
    inp = Inputs(spark, root)
    start, end = resolve(inp.sales_span(), start, end)
    # The store list is a bounded dimension, passed as a parameter of the grid.
    store_ids = [r[0] for r in inp.t.stores.select("store_id").distinct().collect()]
    return planning.inventory_position(inp.t.purchases, store_ids, inp.t.products, start, end)


def cap_ad_spend(spark: SparkSession, root: str) -> DataFrame:
    """Ad requests funded in order against each day's ads budget."""
    t = Inputs(spark, root).t
    return planning.cap_ad_spend(t.ad_placements, t.budget_log)


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every day of the sales span labelled holiday, weekend or weekday, with its till lines."""
    return planning.trading_calendar(Inputs(spark, root).t.purchases)


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first catalogue rows in product id order."""
    return planning.preview_rows(Inputs(spark, root).t.products, n)


# --------------------------------------------------------------------------- web traffic


def _created_span(*dfs: DataFrame) -> tuple[_dt.date, _dt.date]:
    spans = [df.agg(F.min(utc_date("created_at")), F.max(utc_date("created_at"))).first() for df in dfs]
    return min(s[0] for s in spans), max(s[1] for s in spans)


def user_acquisition(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Accounts created in a date range (default: all of them)."""
    t = Inputs(spark, root).t
    start, end = resolve(_created_span(t.web_users), start, end)
    return traffic.user_acquisition(t.web_users, start, end)


def product_page_views(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Product page views in a date range (default: all of them) with the product id from the address."""
    t = Inputs(spark, root).t
    start, end = resolve(_created_span(t.web_events), start, end)
    return traffic.product_page_views(t.web_events, start, end)


def completed_order_revenue(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Completed-item revenue per order day, product and user (default: the whole order span)."""
    t = Inputs(spark, root).t
    start, end = resolve(_created_span(t.web_orders, t.web_order_items), start, end)
    return traffic.completed_order_revenue(t.web_orders, t.web_order_items, start, end)


def user_activity_trace(spark: SparkSession, root: str, user_id=None, product_id=None) -> DataFrame:
    """One user's events, items of one product and orders.

    By default the user with the most order items (lowest id on ties) and
    that user's most bought product.
    """
    t = Inputs(spark, root).t
    items = t.web_order_items.where(F.col("user_id").isNotNull())
    if user_id is None:
        user_id = (
            items.groupBy("user_id").count().orderBy(F.col("count").desc(), F.col("user_id")).first()[0]
        )
    if product_id is None:
        product_id = (
            items.where(F.col("user_id") == user_id).groupBy("product_id").count()
            .orderBy(F.col("count").desc(), F.col("product_id")).first()[0]
        )
    return traffic.user_activity_trace(t.web_events, t.web_orders, t.web_order_items, user_id, product_id)


def web_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Daily events, visitors, sessions, views, new accounts and completed revenue per traffic source."""
    t = Inputs(spark, root).t
    return traffic.web_daily_traffic(t.web_users, t.web_events, t.web_order_items)


def product_view_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Views, viewers, completed units and revenue per catalogue product and month."""
    t = Inputs(spark, root).t
    return traffic.product_view_conversion(t.products, t.web_events, t.web_order_items)


def web_sales_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Completed web revenue credited to traffic sources by last product view."""
    t = Inputs(spark, root).t
    return traffic.web_sales_attribution(t.web_users, t.web_events, t.web_order_items)



# --------------------------------------------------------------------------- reference SQL (DuckDB)

_SD = "WITH " + _d.SALES_DETAIL_CTE
_UTC_DAY = "CAST(timezone('UTC', {c}) AS DATE)"
_AGE_BAND = """CASE WHEN age <= 19 THEN '<19' WHEN age <= 29 THEN '20 - 29' WHEN age <= 39 THEN '30 - 39'
            WHEN age <= 59 THEN '40 - 59' WHEN age >= 60 THEN '60+' END"""

STORE_DAILY_SALES_SQL = _SD + """
SELECT date, store_id, purchase_type, max(store_name) AS store_name, max(city) AS city, max(province) AS province,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS shoppers,
       CAST(sum(number_of_items) AS BIGINT) AS items, sum(total_price) AS revenue, sum(total_cost) AS goods_cost,
       sum(total_price) - sum(total_cost) AS margin
FROM sd GROUP BY date, store_id, purchase_type"""

CITY_DAILY_SALES_SQL = _SD + """
SELECT date, city, province, purchase_type, max(city_lat) AS city_lat, max(city_long) AS city_long,
       count(DISTINCT store_id) AS stores, count(DISTINCT customer_id) AS shoppers,
       CAST(sum(number_of_items) AS BIGINT) AS items, sum(total_price) AS revenue
FROM sd GROUP BY date, city, province, purchase_type"""

CATEGORY_BRAND_DAILY_SALES_SQL = _SD + """
SELECT date, category, brand, purchase_type, count(DISTINCT product_id) AS products_sold,
       CAST(sum(number_of_items) AS BIGINT) AS items, sum(total_price) AS revenue, sum(total_cost) AS goods_cost
FROM sd GROUP BY date, category, brand, purchase_type"""

SHOPPER_PROFILE_SALES_SQL = _SD + f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, {_AGE_BAND} AS age_group, gender, is_vip_membership,
       family_size, occupation, purchase_type, count(DISTINCT customer_id) AS shoppers,
       count(DISTINCT CAST(date AS VARCHAR) || '#' || CAST(order_id AS VARCHAR)) AS orders,
       CAST(sum(number_of_items) AS BIGINT) AS items, sum(total_price) AS revenue,
       sum(total_price) / count(DISTINCT CAST(date AS VARCHAR) || '#' || CAST(order_id AS VARCHAR)) AS avg_order_revenue
FROM sd GROUP BY ALL"""

CAMPAIGN_CHANNEL_PERFORMANCE_SQL = """
SELECT campaign_id, ads_campaign_type, count(*) AS placements, count(DISTINCT date) AS days, sum(cost) AS cost,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(conversions) AS BIGINT) AS conversions,
       CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END AS ctr,
       CASE WHEN sum(clicks) <> 0 THEN sum(cost) / sum(clicks) END AS cpc,
       CASE WHEN sum(conversions) <> 0 THEN sum(cost) / sum(conversions) END AS cost_per_conversion
FROM (SELECT DISTINCT * FROM ad_placements) GROUP BY campaign_id, ads_campaign_type"""

AGENCY_SPEND_SUMMARY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM budget_log),
base AS (
  SELECT campaign_id, agency_or_specialist, activity, count(DISTINCT date) AS days,
         CAST(sum(spent) AS BIGINT) AS spent, min(date) AS first_date, max(date) AS last_date
  FROM rows GROUP BY ALL
),
covered AS (
  SELECT campaign_id, agency_or_specialist, activity, count(DISTINCT pid) AS n
  FROM (SELECT campaign_id, agency_or_specialist, activity, unnest(product_id_list) AS pid FROM rows)
  GROUP BY ALL
)
SELECT b.campaign_id, b.agency_or_specialist, b.activity, b.days, b.spent,
       CAST(coalesce(c.n, 0) AS BIGINT) AS products_covered, b.first_date, b.last_date
FROM base b LEFT JOIN covered c
  ON c.campaign_id IS NOT DISTINCT FROM b.campaign_id
 AND c.agency_or_specialist IS NOT DISTINCT FROM b.agency_or_specialist
 AND c.activity IS NOT DISTINCT FROM b.activity"""

_CAMPAIGN_SIDE = _d.CAMPAIGN_PRODUCTS_CTE + "," + _d.BUDGET_ROWS_CTE + "," + _d.ALLOC_CTE + "," + _d.ADS_CTE

ACTIVE_CAMPAIGNS_SQL = (
    "WITH cc_span AS (SELECT min(start_date) AS lo, max(end_date) AS hi FROM campaigns)," + _CAMPAIGN_SIDE + ","
    + _d.CAMPAIGN_COST_CTE + """
SELECT date, campaign_id, product_id, campaign_name, campaign_type, start_date, end_date, estimated_budget,
       approved_budget, real_spent_budget, discount, estimated_sales_increase, count_product
FROM live"""
)

ALLOCATE_BUDGET_SQL = "WITH" + _d.BUDGET_ROWS_CTE + _d.allocate_sql(False)
ALLOCATE_BUDGET_EXACT_SQL = "WITH" + _d.BUDGET_ROWS_CTE + _d.allocate_sql(True)
AD_CHANNEL_METRICS_SQL = "WITH" + _d.ADS_CTE + "\nSELECT * FROM ads"

_TRAILING_MEASURES = _d.AD_METRIC_NAMES
CAMPAIGN_COST_TRAILING_SQL = (
    "WITH" + _CAMPAIGN_SIDE + f""",
ends AS (SELECT DISTINCT end_date AS date, CAST(end_date - 7 AS DATE) AS lo FROM campaigns WHERE end_date IS NOT NULL),
live_t AS (
  SELECT e.date, cp.*, cc.count_product FROM campaign_products cp JOIN campaign_counts cc USING (campaign_id), ends e
  WHERE (e.lo BETWEEN cp.start_date AND cp.end_date) OR (e.date BETWEEN cp.start_date AND cp.end_date)
),
b_t AS (
  SELECT e.date, a.campaign_id, a.agency_or_specialist, a.product_id,
         {", ".join(f"sum(a.{c.strip()}) AS {c.strip()}" for c in _d.OFFLINE_NAMES.split(","))}
  FROM alloc a JOIN ends e ON a.date BETWEEN e.lo AND e.date
  GROUP BY e.date, a.campaign_id, a.agency_or_specialist, a.product_id
),
a_t AS (
  SELECT e.date, x.campaign_id, x.ad_group, x.product_id, x.agency_or_specialist,
         {", ".join(f"CAST(sum(x.{c.strip()}) AS {'DOUBLE' if c.strip().startswith('cost') else 'BIGINT'}) AS {c.strip()}" for c in _TRAILING_MEASURES.split(","))}
  FROM ads x JOIN ends e ON x.date BETWEEN e.lo AND e.date
  GROUP BY e.date, x.campaign_id, x.ad_group, x.product_id, x.agency_or_specialist
)
SELECT l.date, l.campaign_id, l.product_id, l.campaign_name, l.campaign_type, l.start_date, l.end_date,
       l.estimated_budget, l.approved_budget, l.real_spent_budget, l.discount, l.estimated_sales_increase,
       l.count_product, b.agency_or_specialist, {", ".join("b." + c.strip() for c in _d.OFFLINE_NAMES.split(","))},
       a.ad_group, {", ".join("a." + c.strip() for c in _TRAILING_MEASURES.split(","))}
FROM live_t l
LEFT JOIN b_t b ON b.date = l.date AND b.campaign_id = l.campaign_id AND b.product_id = l.product_id
LEFT JOIN a_t a ON a.date = l.date AND a.campaign_id = l.campaign_id AND a.product_id = l.product_id
               AND a.agency_or_specialist = b.agency_or_specialist"""
)

PRODUCT_DAY_SALES_SQL = _SD + """
SELECT date, product_id, purchase_type, product_name, category, brand, CAST(sum(number_of_items) AS BIGINT) AS number_of_items,
       avg(retail_price) AS retail_price, avg(retail_cost) AS retail_cost, sum(total_price) AS total_price,
       sum(total_cost) AS total_cost
FROM sd GROUP BY date, product_id, purchase_type, product_name, category, brand"""

PRODUCT_DAY_COSTS_SQL = (
    "WITH cc_span AS (SELECT min(start_date) AS lo, max(end_date) AS hi FROM campaigns)," + _CAMPAIGN_SIDE + ","
    + _d.CAMPAIGN_COST_CTE + f"""
SELECT date, product_id, {_d.CAMPAIGN_ATTRS},
       {", ".join(f"sum({c.strip()}) AS {c.strip()}" for c in _d.OFFLINE_NAMES.split(","))},
       {", ".join(f"CAST(sum({c.strip()}) AS {'DOUBLE' if c.strip().startswith('cost') else 'BIGINT'}) AS {c.strip()}" for c in _d.AD_METRIC_NAMES.split(","))}
FROM campaign_cost GROUP BY date, product_id, {_d.CAMPAIGN_ATTRS}"""
)

RECONCILE_REVENUE_SQL = (
    "WITH cc_span AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM purchases),"
    "\npd_span AS (SELECT * FROM cc_span)," + _d.SALES_DETAIL_CTE + "," + _CAMPAIGN_SIDE + ","
    + _d.CAMPAIGN_COST_CTE + "," + _d.PRODUCT_DAILY_CTE + """,
p AS (SELECT date, sum(coalesce(total_discount_price, 0)) AS discount_revenue, sum(total_price) AS revenue FROM pd GROUP BY date),
s AS (SELECT date, sum(total_price) AS revenue_sale FROM sd GROUP BY date)
SELECT p.date, p.discount_revenue, p.revenue, s.revenue_sale, p.revenue - s.revenue_sale AS difference,
       abs(p.revenue - s.revenue_sale) <= 0.01 AS agrees
FROM p LEFT JOIN s ON s.date = p.date ORDER BY p.date"""
)

OVERLAPPING_CAMPAIGNS_SQL = """
SELECT a.campaign_id AS first_campaign_id, b.campaign_id AS second_campaign_id,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end,
       CAST(date_diff('day', greatest(a.start_date, b.start_date), least(a.end_date, b.end_date)) + 1 AS BIGINT) AS overlap_days,
       CAST((SELECT count(DISTINCT x) FROM (SELECT unnest(a.product_ids) AS x) WHERE x IS NOT NULL
             AND list_contains(b.product_ids, x)) AS BIGINT) AS shared_products
FROM campaigns a JOIN campaigns b ON a.campaign_id < b.campaign_id
 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
 AND a.start_date <= a.end_date AND b.start_date <= b.end_date"""

DUPLICATE_CAMPAIGN_PRODUCTS_SQL = """
WITH items AS (
  SELECT campaign_id, product_ids[i] AS product_id, discounts[i] AS discount
  FROM (SELECT *, unnest(generate_series(1, len(product_ids))) AS i FROM campaigns)
)
SELECT campaign_id, product_id, count(*) AS occurrences, count(DISTINCT discount) AS distinct_discounts
FROM items WHERE product_id IS NOT NULL GROUP BY campaign_id, product_id HAVING count(*) > 1"""

DUPLICATE_PURCHASE_LINES_SQL = """
SELECT sale_date, customer_id, order_id, store_id, product_id, number_of_items, purchase_type, ingested_at,
       count(*) AS copies
FROM purchases GROUP BY ALL HAVING count(*) > 1"""

DUPLICATE_PRODUCT_SKUS_SQL = """
SELECT sku, count(*) AS products, list(product_id ORDER BY product_id) AS product_ids
FROM products WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) >= 2"""

ORPHAN_PURCHASE_KEYS_SQL = """
WITH l AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, product_id, store_id, customer_id FROM purchases)
SELECT month, 'product' AS key_kind, product_id AS key_value, count(*) AS lines FROM l
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT month, 'store', store_id, count(*) FROM l
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT month, 'customer', customer_id, count(*) FROM l
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
GROUP BY ALL"""

LATE_ARRIVAL_DAYS_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchases),
d AS (SELECT *, date_diff('day', sale_date, """ + _UTC_DAY.format(c="ingested_at") + """) AS delay FROM l)
SELECT sale_date, count(*) AS lines, count(*) FILTER (WHERE delay > 1) AS late_lines,
       CAST(max(delay) AS BIGINT) AS max_delay_days, max(ingested_at) AS last_ingested_at
FROM d GROUP BY sale_date"""

BUDGET_BURNDOWN_SQL = """
WITH r AS (SELECT DISTINCT * FROM budget_log),
daily AS (SELECT campaign_id, activity, date, CAST(coalesce(sum(spent), 0) AS BIGINT) AS spent FROM r GROUP BY ALL),
labels AS (SELECT campaign_id, count(DISTINCT activity) AS n FROM r GROUP BY campaign_id),
share AS (
  SELECT c.campaign_id, CAST(floor(c.estimated_budget / l.n) AS BIGINT) AS activity_share
  FROM campaigns c JOIN labels l ON l.campaign_id = c.campaign_id
)
SELECT d.campaign_id, d.activity, d.date, s.activity_share, d.spent,
       CAST((SELECT sum(x.spent) FROM daily x WHERE x.campaign_id = d.campaign_id AND x.activity = d.activity
             AND x.date <= d.date) AS BIGINT) AS cumulative_spent,
       CAST(greatest(s.activity_share - (SELECT sum(x.spent) FROM daily x WHERE x.campaign_id = d.campaign_id
             AND x.activity = d.activity AND x.date <= d.date), 0) AS BIGINT) AS left_budget
FROM daily d JOIN share s ON s.campaign_id = d.campaign_id"""

AD_UNIT_METRICS_SQL = """
SELECT *, round_even(clicks * cpc, 2) AS expected_cost,
       CASE WHEN impressions <> 0 THEN clicks / impressions END AS ctr,
       CAST(CASE WHEN cpc <> 0 THEN round_even(cost / cpc, 0) END AS BIGINT) AS implied_clicks,
       cost = round_even(clicks * cpc, 2) AS cost_matches
FROM (SELECT DISTINCT date, ad_group, product_id, impressions, clicks, cpc, conversions, cost, campaign_id,
                      ads_campaign_type, agency_or_specialist FROM ad_placements)"""

ACTIVE_DISCOUNT_SQL = "WITH" + _d.CAMPAIGN_PRODUCTS_CTE + """
SELECT p.sale_date, p.customer_id, p.order_id, p.store_id, p.product_id, p.number_of_items, p.purchase_type,
       p.ingested_at, c.campaign_id, c.discount
FROM purchases p LEFT JOIN campaign_products c
  ON c.product_id = p.product_id AND p.sale_date BETWEEN c.start_date AND c.end_date"""

INVENTORY_POSITION_SQL = """
WITH span AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM purchases),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
grid AS (SELECT d.date, s.store_id, p.product_id FROM days d, (SELECT DISTINCT store_id FROM stores) s, products p),
sold AS (
  SELECT sale_date AS date, store_id, product_id, sum(number_of_items) AS sold
  FROM (SELECT DISTINCT * FROM purchases) WHERE purchase_type = 'instore' GROUP BY ALL
)
SELECT g.date, g.store_id, g.product_id, CAST(50 + (g.product_id + g.store_id) % 51 AS BIGINT) AS opening,
       CAST(CASE WHEN dayofweek(g.date) = 3 THEN 50 ELSE 0 END AS BIGINT) AS restock,
       CAST(coalesce(s.sold, 0) AS BIGINT) AS sold,
       CAST(greatest(0, 50 + (g.product_id + g.store_id) % 51 + CASE WHEN dayofweek(g.date) = 3 THEN 50 ELSE 0 END
                        - coalesce(s.sold, 0)) AS BIGINT) AS closing
FROM grid g LEFT JOIN sold s ON s.date = g.date AND s.store_id = g.store_id AND s.product_id = g.product_id"""

CAP_AD_SPEND_SQL = """
WITH budget AS (
  SELECT date, campaign_id, CAST(sum(spent) AS DOUBLE) AS budget FROM (SELECT DISTINCT * FROM budget_log)
  WHERE activity = 'Online Ads' GROUP BY date, campaign_id HAVING sum(spent) IS NOT NULL
),
req AS (
  SELECT r.date, r.campaign_id, r.product_id, r.ad_group, r.cost AS requested, b.budget,
         coalesce(sum(r.cost) OVER (PARTITION BY r.date, r.campaign_id ORDER BY r.product_id, r.ad_group, r.cost
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior,
         row_number() OVER (PARTITION BY r.date, r.campaign_id ORDER BY r.product_id, r.ad_group, r.cost) AS n,
         count(*) OVER (PARTITION BY r.date, r.campaign_id) AS cnt,
         sum(r.cost) OVER (PARTITION BY r.date, r.campaign_id) AS total
  FROM (SELECT DISTINCT * FROM ad_placements) r JOIN budget b ON b.date = r.date AND b.campaign_id = r.campaign_id
)
SELECT date, campaign_id, product_id, ad_group, requested, least(requested, budget - prior) AS funded, false AS is_remainder
FROM req WHERE prior < budget
UNION ALL
SELECT date, campaign_id, product_id, ad_group, NULL::DOUBLE, budget - total, true
FROM req WHERE n = cnt AND budget > total"""

TRADING_CALENDAR_SQL = """
WITH span AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM purchases),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
lines AS (SELECT sale_date AS date, count(*) AS n FROM purchases GROUP BY sale_date)
SELECT d.date,
       CASE WHEN d.date IN ('2024-01-01', '2024-02-19', '2024-03-29', '2024-05-20', '2024-07-01', '2024-09-02',
                            '2024-10-14', '2024-12-25', '2024-12-26', '2025-01-01', '2025-02-17', '2025-04-18')
            THEN 'holiday' WHEN isodow(d.date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_class,
       CAST(isodow(d.date) AS BIGINT) AS weekday, CAST(coalesce(l.n, 0) AS BIGINT) AS lines
FROM days d LEFT JOIN lines l ON l.date = d.date"""

PREVIEW_ROWS_SQL = "SELECT * FROM products ORDER BY product_id LIMIT 5"

USER_ACQUISITION_SQL = """
SELECT """ + _UTC_DAY.format(c="created_at") + """ AS traffic_day, id AS user_id, traffic_source, age, gender,
       country, state, city, user_geom
FROM web_users WHERE created_at IS NOT NULL"""

PRODUCT_PAGE_VIEWS_SQL = """
SELECT """ + _UTC_DAY.format(c="created_at") + """ AS event_day, id AS event_id, user_id, traffic_source, event_type,
       uri, string_split(uri, '/')[3] AS product_id
FROM web_events WHERE event_type = 'product'"""

COMPLETED_ORDER_REVENUE_SQL = """
WITH span AS (
  SELECT least((SELECT min(""" + _UTC_DAY.format(c="created_at") + """) FROM web_orders),
               (SELECT min(""" + _UTC_DAY.format(c="created_at") + """) FROM web_order_items)) AS lo,
         greatest((SELECT max(""" + _UTC_DAY.format(c="created_at") + """) FROM web_orders),
                  (SELECT max(""" + _UTC_DAY.format(c="created_at") + """) FROM web_order_items)) AS hi
),
o AS (SELECT order_id, user_id, """ + _UTC_DAY.format(c="created_at") + """ AS order_day FROM web_orders, span
      WHERE """ + _UTC_DAY.format(c="created_at") + """ BETWEEN lo AND hi),
i AS (SELECT order_id, user_id, product_id, sale_price FROM web_order_items, span
      WHERE status = 'Complete' AND """ + _UTC_DAY.format(c="created_at") + """ BETWEEN lo AND hi)
SELECT o.order_day, i.product_id, o.user_id, sum(i.sale_price) AS revenue
FROM o LEFT JOIN i ON i.order_id = o.order_id AND i.user_id = o.user_id
GROUP BY o.order_day, i.product_id, o.user_id"""

USER_ACTIVITY_TRACE_SQL = """
WITH u AS (
  SELECT user_id FROM web_order_items WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
),
p AS (
  SELECT product_id FROM web_order_items WHERE user_id = (SELECT user_id FROM u)
  GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1
)
SELECT 'event' AS source, id AS record_id, created_at, event_type AS detail, uri, NULL::BIGINT AS order_id,
       NULL::DOUBLE AS sale_price FROM web_events WHERE user_id = (SELECT user_id FROM u)
UNION ALL
SELECT 'item', id, created_at, status, NULL, order_id, sale_price FROM web_order_items
WHERE user_id = (SELECT user_id FROM u) AND product_id = (SELECT product_id FROM p)
UNION ALL
SELECT 'order', order_id, created_at, status, NULL, order_id, NULL FROM web_orders WHERE user_id = (SELECT user_id FROM u)
ORDER BY created_at, record_id"""

WEB_DAILY_TRAFFIC_SQL = """
WITH ev AS (
  SELECT """ + _UTC_DAY.format(c="created_at") + """ AS day, traffic_source, count(*) AS events,
         count(DISTINCT user_id) AS visitors, count(DISTINCT session_id) AS sessions,
         count(*) FILTER (WHERE event_type = 'product') AS product_views
  FROM web_events GROUP BY ALL
),
nu AS (SELECT """ + _UTC_DAY.format(c="created_at") + """ AS day, traffic_source, count(*) AS new_users FROM web_users GROUP BY ALL),
rev AS (
  SELECT """ + _UTC_DAY.format(c="i.created_at") + """ AS day, u.traffic_source, sum(i.sale_price) AS revenue
  FROM web_order_items i LEFT JOIN web_users u ON u.id = i.user_id WHERE i.status = 'Complete' GROUP BY ALL
),
keys AS (SELECT day, traffic_source FROM ev UNION SELECT day, traffic_source FROM nu UNION SELECT day, traffic_source FROM rev)
SELECT k.day, k.traffic_source, CAST(coalesce(ev.events, 0) AS BIGINT) AS events,
       CAST(coalesce(ev.visitors, 0) AS BIGINT) AS visitors, CAST(coalesce(ev.sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(ev.product_views, 0) AS BIGINT) AS product_views, CAST(coalesce(nu.new_users, 0) AS BIGINT) AS new_users,
       coalesce(rev.revenue, 0.0) AS completed_revenue
FROM keys k
LEFT JOIN ev ON ev.day = k.day AND ev.traffic_source IS NOT DISTINCT FROM k.traffic_source
LEFT JOIN nu ON nu.day = k.day AND nu.traffic_source IS NOT DISTINCT FROM k.traffic_source
LEFT JOIN rev ON rev.day = k.day AND rev.traffic_source IS NOT DISTINCT FROM k.traffic_source"""

PRODUCT_VIEW_CONVERSION_SQL = """
WITH v AS (
  SELECT CAST(regexp_extract(uri, '^/product/([0-9]+)$', 1) AS BIGINT) AS product_id,
         CAST(date_trunc('month', """ + _UTC_DAY.format(c="created_at") + """) AS DATE) AS month, user_id
  FROM web_events WHERE event_type = 'product' AND regexp_matches(uri, '^/product/[0-9]+$')
),
va AS (SELECT product_id, month, count(*) AS views, count(DISTINCT user_id) AS viewers FROM v GROUP BY ALL),
ia AS (
  SELECT product_id, CAST(date_trunc('month', """ + _UTC_DAY.format(c="created_at") + """) AS DATE) AS month,
         count(*) AS units, sum(sale_price) AS revenue
  FROM web_order_items WHERE status = 'Complete' GROUP BY ALL
),
k AS (SELECT product_id, month FROM va UNION SELECT product_id, month FROM ia)
SELECT k.product_id, k.month, CAST(coalesce(va.views, 0) AS BIGINT) AS views,
       CAST(coalesce(va.viewers, 0) AS BIGINT) AS viewers, CAST(coalesce(ia.units, 0) AS BIGINT) AS units,
       coalesce(ia.revenue, 0.0) AS revenue,
       CASE WHEN coalesce(va.views, 0) <> 0 THEN coalesce(ia.units, 0) / va.views END AS conversion
FROM k LEFT JOIN va USING (product_id, month) LEFT JOIN ia USING (product_id, month)
WHERE k.product_id IN (SELECT product_id FROM products)"""


def web_session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel of web-shop sessions per traffic source."""
    return traffic.web_session_funnel(Inputs(spark, root).t.web_events)


# Reference SQL (DuckDB): sessions by first event, and the steps reached in sequence order.
WEB_SESSION_FUNNEL_SQL = """
WITH v AS (SELECT session_id, min(sequence_number) AS v FROM web_events WHERE event_type = 'product' GROUP BY 1),
c AS (SELECT session_id, min(sequence_number) AS c FROM web_events JOIN v USING (session_id)
      WHERE event_type = 'cart' AND sequence_number > v GROUP BY 1),
p AS (SELECT session_id, min(sequence_number) AS p FROM web_events JOIN c USING (session_id)
      WHERE event_type = 'purchase' AND sequence_number > c GROUP BY 1),
s AS (SELECT DISTINCT ON (session_id) session_id, CAST(created_at AS DATE) AS day, traffic_source
      FROM web_events ORDER BY session_id, sequence_number, id)
SELECT day, traffic_source, count(*) AS sessions, count(v) AS viewed, count(c) AS carted, count(p) AS purchased,
       count(p) / count(*) AS conversion
FROM s LEFT JOIN v USING (session_id) LEFT JOIN c USING (session_id) LEFT JOIN p USING (session_id) GROUP BY 1, 2"""


def campaign_shopper_retention(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, new buyers and returning new buyers of every campaign's promoted products."""
    t = Inputs(spark, root).t
    return campaigns.campaign_shopper_retention(t.purchases, t.campaigns)


# Reference SQL (DuckDB): buyers by campaign from all their purchases of promoted products.
CAMPAIGN_SHOPPER_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT campaign_id, start_date, end_date, unnest(product_ids) AS product_id FROM campaigns),
b AS (SELECT campaign_id, customer_id, bool_or(sale_date BETWEEN start_date AND end_date) AS during,
             bool_or(sale_date < start_date) AS before, bool_or(sale_date > end_date) AS after
      FROM purchases JOIN p USING (product_id) WHERE customer_id IS NOT NULL AND number_of_items > 0 GROUP BY 1, 2)
SELECT campaign_id, count(*) FILTER (during) AS buyers, count(*) FILTER (during AND NOT before) AS new_buyers,
       count(*) FILTER (during AND NOT before AND after) AS kept_buyers,
       count(*) FILTER (during AND NOT before AND after) / nullif(count(*) FILTER (during AND NOT before), 0) AS retention
FROM campaigns LEFT JOIN b USING (campaign_id) GROUP BY 1"""
