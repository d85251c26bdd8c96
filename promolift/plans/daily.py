"""Day-partitioned warehouse loads: sales detail, campaign cost and product-daily.

Each ``build_*`` function computes a whole day range in one Spark plan and
replaces exactly the requested day partitions of its table (clearing those
that come out empty), returning the rows-written log. The ``load_*``
functions run a build over the tables under ``root`` and return the table
contents for the range; by default the range is the full span of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.operators import warehouse
from promolift.plans.common import Inputs, resolve
from promolift.session import run_dir
from promolift.sources.sinks import Written, day_list, partition_row_counts, replace_partitions


def build_sales_detail(inp: Inputs, path: str, start, end) -> Written:
    df = inp.sales_detail(start, end, by_day=True).select(*warehouse.SALES_DETAIL_COLUMNS)
    return replace_partitions(df, path, "date", day_list(start, end), dealt=True)


def build_campaign_cost(inp: Inputs, path: str, start, end) -> Written:
    df = inp.campaign_cost(start, end)
    return replace_partitions(df, path, "date", day_list(start, end), cluster_by=["campaign_id", "product_id"])


def build_product_daily(
    inp: Inputs, path: str, start, end, sales_detail_df: DataFrame, campaign_cost_df: DataFrame
) -> Written:
    df = warehouse.product_daily(inp.t.products, sales_detail_df, campaign_cost_df, [(start, end)])
    return replace_partitions(df, path, "date", day_list(start, end), cluster_by=["product_id"])


def _logged(written: Written, path: str) -> Written:
    """Store the rows written per requested day beside the table; a rerun replaces the rows of its days."""
    replace_partitions(written.log, f"{path}_load_log", "date")
    return written


def _in(written: Written, start, end) -> DataFrame:
    return written.table.where(F.col("date").between(F.lit(start), F.lit(end)))


def load_sales_detail(spark: SparkSession, root: str, start=None, end=None, path: str | None = None) -> DataFrame:
    """Build the day-partitioned sales detail over a range (default: every sale day) and return it."""
    inp = Inputs(spark, root)
    start, end = resolve(inp.sales_span(), start, end)
    path = path or f"{run_dir(spark, 'sales_detail')}/sales_detail"
    return _in(_logged(build_sales_detail(inp, path, start, end), path), start, end)


def load_campaign_cost(spark: SparkSession, root: str, start=None, end=None, path: str | None = None) -> DataFrame:
    """Build the day-partitioned campaign cost table over a range (default: every campaign day)."""
    inp = Inputs(spark, root)
    start, end = resolve(inp.campaign_span(), start, end)
    path = path or f"{run_dir(spark, 'campaign_cost')}/campaign_cost"
    return _in(_logged(build_campaign_cost(inp, path, start, end), path), start, end)


def load_product_daily(spark: SparkSession, root: str, start=None, end=None, path: str | None = None) -> DataFrame:
    """Build the dense product-day table over a range (default: every sale day)."""
    inp = Inputs(spark, root)
    start, end = resolve(inp.sales_span(), start, end)
    path = path or f"{run_dir(spark, 'product_daily')}/product_daily"
    sd = inp.product_sales(start, end)
    cc = inp.campaign_cost(start, end)
    return _in(_logged(build_product_daily(inp, path, start, end, sd, cc), path), start, end)


def load_row_counts(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Load log of sales detail: rows per requested day, 0 for a day without rows."""
    inp = Inputs(spark, root)
    start, end = resolve(inp.sales_span(), start, end)
    lines = warehouse.summed_lines(inp.t.purchases, start, end).withColumnRenamed("sale_date", "date")
    return partition_row_counts(lines, "date", day_list(start, end))


def run_daily_layers(spark: SparkSession, root: str, start=None, end=None, warehouse_dir: str | None = None) -> DataFrame:
    """Daily entry point: sales detail, then campaign cost, then product-daily, for each requested day.

    Each layer replaces only the requested day partitions of its table and the
    product-daily layer reads the two tables just written, so a failed or
    stopped run is finished by running it again. Returns the load log, one row
    per (layer, day).
    """
    inp = Inputs(spark, root)
    start, end = resolve(inp.sales_span(), start, end)
    base = warehouse_dir or run_dir(spark, "daily_layers")
    sd_path, cc_path, pd_path = (f"{base}/{n}" for n in ("sales_detail", "campaign_cost", "product_daily"))
    sd = build_sales_detail(inp, sd_path, start, end)
    cc = build_campaign_cost(inp, cc_path, start, end)
    pdl = build_product_daily(inp, pd_path, start, end, _in(sd, start, end), _in(cc, start, end))
    logs = [
        w.log.select(F.lit(name).alias("layer"), "date", "rows")
        for name, w in (("sales_detail", sd), ("campaign_cost", cc), ("product_daily", pdl))
    ]
    out = logs[0].unionByName(logs[1]).unionByName(logs[2])
    return replace_partitions(out, f"{base}/load_log", "date").table


# Reference SQL (DuckDB) for the sales detail over every sale day: distinct
# till lines summed per key, then the four lookups.
SALES_DETAIL_SQL = """
WITH span AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM purchases),
lines AS (SELECT DISTINCT * FROM purchases),
summed AS (
  SELECT sale_date, product_id, customer_id, store_id, order_id, purchase_type,
         CAST(sum(number_of_items) AS BIGINT) AS number_of_items
  FROM lines, span WHERE sale_date BETWEEN span.lo AND span.hi
  GROUP BY sale_date, product_id, customer_id, store_id, order_id, purchase_type
)
SELECT s.sale_date AS date, s.product_id, s.purchase_type, p.product_name, p.category, p.brand,
       s.order_id, s.number_of_items, p.retail_price, p.cost AS retail_cost,
       s.number_of_items * p.retail_price AS total_price, s.number_of_items * p.cost AS total_cost,
       s.customer_id, c.home_address, c.longitude AS customer_long, c.latitude AS customer_lat,
       c.email, c.age, c.gender, c.account_created_date, c.is_vip_membership, c.family_size,
       c.occupation, c.annual_salary_estimate, c.ad_group, s.store_id, st.store_name,
       st.address AS store_address, st.city, st.province, st.lat AS store_lat, st.long AS store_long,
       st.population AS city_population, ci.lat AS city_lat, ci.long AS city_long
FROM summed s
LEFT JOIN products p ON s.product_id = p.product_id
LEFT JOIN shoppers c ON s.customer_id = c.customer_id
LEFT JOIN stores st ON s.store_id = st.store_id
LEFT JOIN cities ci ON st.city = ci.city
"""

LOAD_ROW_COUNTS_SQL = """
WITH span AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM purchases),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
sd AS (""" + SALES_DETAIL_SQL + """)
SELECT d.date, CAST(count(sd.date) AS BIGINT) AS rows
FROM days d LEFT JOIN sd ON sd.date = d.date
GROUP BY d.date
"""


# Reference SQL pieces (DuckDB) for the campaign side of the warehouse, as
# common table expressions that other reference queries build on.
AD_CHANNEL_LABELS = [
    ("search", "online-search"), ("display", "online-displays"), ("event", "online-event"),
    ("retargeting", "retargeting-ads"), ("email", "email-ads"),
]
OFFLINE_LABELS = [
    ("cost_in_store", "In-store Setup"), ("cost_flyer", "Flyer Launch"),
    ("cost_community", "Local Community Events"), ("cost_loyalty", "Loyalty Program"),
    ("cost_push", "Digital Push"),
]


def _ad_measure_sql() -> str:
    parts = []
    for m, typ in (("cost", "DOUBLE"), ("impressions", "BIGINT"), ("clicks", "BIGINT"), ("conversions", "BIGINT")):
        parts.append(f"CAST(sum({m}) AS {typ}) AS {m}_ad_total")
        for suffix, label in AD_CHANNEL_LABELS:
            parts.append(f"CAST(sum(CASE WHEN ads_campaign_type = '{label}' THEN {m} ELSE 0 END) AS {typ}) AS {m}_ad_{suffix}")
    return ",\n       ".join(parts)


AD_METRIC_NAMES = ", ".join(
    f"{m}_ad_{s}" for m in ("cost", "impressions", "clicks", "conversions")
    for s in ["total", *[x for x, _ in AD_CHANNEL_LABELS]]
)
OFFLINE_NAMES = ", ".join(n for n, _ in OFFLINE_LABELS)
CAMPAIGN_ATTRS = (
    "campaign_id, campaign_name, campaign_type, start_date, end_date, estimated_budget, "
    "approved_budget, real_spent_budget, discount, estimated_sales_increase, count_product"
)

CAMPAIGN_PRODUCTS_CTE = """
spend AS (SELECT campaign_id, CAST(sum(spent) AS BIGINT) AS spent FROM (SELECT DISTINCT * FROM budget_log) GROUP BY campaign_id),
paired AS (
  SELECT *, unnest(generate_series(1, len(product_ids))) AS i FROM campaigns
  WHERE len(product_ids) = len(discounts)
),
campaign_products AS (
  SELECT p.campaign_id, p.campaign_name, p.campaign_type, p.start_date, p.end_date, p.estimated_budget,
         p.approved_budget, CAST(coalesce(s.spent, 0) AS BIGINT) AS real_spent_budget,
         p.product_ids[p.i] AS product_id, p.discounts[p.i] AS discount, p.estimated_sales_increase
  FROM paired p LEFT JOIN spend s ON s.campaign_id = p.campaign_id
),
campaign_counts AS (
  SELECT campaign_id, count(DISTINCT product_id) AS count_product FROM campaign_products GROUP BY campaign_id
)"""

BUDGET_ROWS_CTE = """
budget_rows AS (
  SELECT date, campaign_id, activity, spent,
         unnest(CASE WHEN product_id_list IS NULL OR len(product_id_list) = 0 THEN [NULL::BIGINT]
                     ELSE product_id_list END) AS product_id,
         product_list_len, agency_or_specialist
  FROM (SELECT DISTINCT * FROM budget_log)
)"""


def allocate_sql(exact: bool) -> str:
    if exact:
        cols = ",\n         ".join(
            f"coalesce(sum(CASE WHEN activity = '{label}' AND product_list_len <> 0 "
            f"THEN spent / product_list_len END), 0.0) AS {name}"
            for name, label in OFFLINE_LABELS
        )
    else:
        cols = ",\n         ".join(
            f"CASE WHEN avg(product_list_len) <> 0 THEN coalesce(sum(CASE WHEN activity = '{label}' "
            f"THEN spent END), 0) / avg(product_list_len) END AS {name}"
            for name, label in OFFLINE_LABELS
        )
    return f"""
SELECT date, campaign_id, agency_or_specialist, product_id,
         {cols}
FROM budget_rows
GROUP BY date, campaign_id, agency_or_specialist, product_id"""


ALLOC_CTE = "alloc AS (" + allocate_sql(False) + ")"

ADS_CTE = f"""
ads AS (
  SELECT date, campaign_id, ad_group, product_id, agency_or_specialist,
       {_ad_measure_sql()}
  FROM (SELECT DISTINCT * FROM ad_placements)
  GROUP BY date, campaign_id, ad_group, product_id, agency_or_specialist
)"""

# ``cc_span`` (lo, hi) must be defined by the query using this piece.
CAMPAIGN_COST_CTE = f"""
live AS (
  SELECT CAST(unnest(generate_series(greatest(cp.start_date, cc_span.lo), least(cp.end_date, cc_span.hi),
                                     INTERVAL 1 DAY)) AS DATE) AS date,
         cp.*, cc.count_product
  FROM campaign_products cp, cc_span, campaign_counts cc
  WHERE cc.campaign_id = cp.campaign_id
),
campaign_cost AS (
  SELECT l.date, l.campaign_id, l.product_id, l.campaign_name, l.campaign_type, l.start_date, l.end_date,
         l.estimated_budget, l.approved_budget, l.real_spent_budget, l.discount, l.estimated_sales_increase,
         l.count_product, b.agency_or_specialist, b.cost_in_store, b.cost_flyer, b.cost_community,
         b.cost_loyalty, b.cost_push, a.ad_group, {", ".join("a." + c.strip() for c in AD_METRIC_NAMES.split(","))}
  FROM live l
  LEFT JOIN alloc b ON b.date = l.date AND b.campaign_id = l.campaign_id AND b.product_id = l.product_id
  LEFT JOIN ads a ON a.date = l.date AND a.campaign_id = l.campaign_id AND a.product_id = l.product_id
                  AND a.agency_or_specialist = b.agency_or_specialist
)"""

# ``pd_span`` (lo, hi) must be defined by the query using this piece, and ``sd``
# and ``campaign_cost`` must be in scope.
PRODUCT_DAILY_CTE = f"""
pd_days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM pd_span),
spine AS (
  SELECT d.date, p.product_id, p.product_name, p.category, p.brand, p.retail_price AS list_price, p.cost AS list_cost
  FROM products p CROSS JOIN pd_days d
),
day_sales AS (
  SELECT date, product_id, purchase_type, CAST(sum(number_of_items) AS BIGINT) AS number_of_items,
         avg(retail_price) AS retail_price, avg(retail_cost) AS retail_cost,
         sum(total_price) AS total_price, sum(total_cost) AS total_cost, 1 AS sold
  FROM sd GROUP BY date, product_id, purchase_type, product_name, category, brand
),
day_costs AS (
  SELECT date, product_id, {CAMPAIGN_ATTRS},
         {", ".join(f"sum({c.strip()}) AS {c.strip()}" for c in OFFLINE_NAMES.split(","))},
         {", ".join(f"CAST(sum({c.strip()}) AS {'DOUBLE' if c.strip().startswith('cost') else 'BIGINT'}) AS {c.strip()}" for c in AD_METRIC_NAMES.split(","))}
  FROM campaign_cost GROUP BY date, product_id, {CAMPAIGN_ATTRS}
),
pd_base AS (
  SELECT s.date, s.product_id, x.purchase_type, s.product_name, s.category, s.brand,
         CASE WHEN x.sold IS NULL THEN 0 ELSE x.number_of_items END AS number_of_items,
         CASE WHEN x.sold IS NULL THEN s.list_price ELSE x.retail_price END AS retail_price,
         CASE WHEN x.sold IS NULL THEN s.list_cost ELSE x.retail_cost END AS retail_cost,
         CASE WHEN x.sold IS NULL THEN 0.0 ELSE x.total_price END AS total_price,
         CASE WHEN x.sold IS NULL THEN 0.0 ELSE x.total_cost END AS total_cost,
         {", ".join("c." + a.strip() for a in CAMPAIGN_ATTRS.split(","))},
         {", ".join("c." + a.strip() for a in OFFLINE_NAMES.split(","))},
         {", ".join("c." + a.strip() for a in AD_METRIC_NAMES.split(","))}
  FROM spine s
  LEFT JOIN day_sales x ON x.date = s.date AND x.product_id = s.product_id
  LEFT JOIN day_costs c ON c.date = s.date AND c.product_id = s.product_id
),
pd AS (
  SELECT *, retail_price * (1 - discount) AS retail_discount_price, total_price * (1 - discount) AS total_discount_price
  FROM pd_base
)"""

SALES_DETAIL_CTE = "sd AS (" + SALES_DETAIL_SQL + ")"

CAMPAIGN_COST_SQL = (
    "WITH cc_span AS (SELECT min(start_date) AS lo, max(end_date) AS hi FROM campaigns),"
    + CAMPAIGN_PRODUCTS_CTE + "," + BUDGET_ROWS_CTE + "," + ALLOC_CTE + "," + ADS_CTE + "," + CAMPAIGN_COST_CTE
    + "\nSELECT * FROM campaign_cost"
)

PRODUCT_DAILY_SQL = (
    "WITH cc_span AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM purchases),"
    "\npd_span AS (SELECT * FROM cc_span),"
    + SALES_DETAIL_CTE + "," + CAMPAIGN_PRODUCTS_CTE + "," + BUDGET_ROWS_CTE + "," + ALLOC_CTE + "," + ADS_CTE
    + "," + CAMPAIGN_COST_CTE + "," + PRODUCT_DAILY_CTE
    + "\nSELECT * FROM pd"
)

RUN_DAILY_LAYERS_SQL = (
    "WITH cc_span AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM purchases),"
    "\npd_span AS (SELECT * FROM cc_span)," + SALES_DETAIL_CTE + "," + CAMPAIGN_PRODUCTS_CTE + "," + BUDGET_ROWS_CTE
    + "," + ALLOC_CTE + "," + ADS_CTE + "," + CAMPAIGN_COST_CTE + "," + PRODUCT_DAILY_CTE + """,
days AS (SELECT date FROM pd_days)
SELECT 'sales_detail' AS layer, d.date, CAST((SELECT count(*) FROM sd WHERE sd.date = d.date) AS BIGINT) AS rows FROM days d
UNION ALL
SELECT 'campaign_cost', d.date, CAST((SELECT count(*) FROM campaign_cost c WHERE c.date = d.date) AS BIGINT) FROM days d
UNION ALL
SELECT 'product_daily', d.date, CAST((SELECT count(*) FROM pd WHERE pd.date = d.date) AS BIGINT) FROM days d"""
)

STREAM_WEB_DAILY_TRAFFIC_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, traffic_source, count(*) AS events,
       count(DISTINCT user_id) AS visitors, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event_type = 'product') AS product_views
FROM web_events GROUP BY ALL"""

STREAM_CAMPAIGN_SPEND_SQL = """
SELECT c.campaign_id,
       CAST(coalesce((SELECT sum(b.spent) FROM (SELECT DISTINCT * FROM budget_log) b WHERE b.campaign_id = c.campaign_id), 0) AS BIGINT)
         AS real_spent_budget,
       (SELECT max(b.date) FROM budget_log b WHERE b.campaign_id = c.campaign_id) AS last_date,
       CAST(c.approved_budget - coalesce((SELECT sum(b.spent) FROM (SELECT DISTINCT * FROM budget_log) b
                                          WHERE b.campaign_id = c.campaign_id), 0) AS BIGINT) AS remaining
FROM campaigns c"""
