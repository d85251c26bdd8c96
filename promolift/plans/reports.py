"""Campaign reports over the tables under a root folder.

The dense product-day table is built only for the days some campaign's
baseline-to-post span covers, in the same plan as the report. The two report
builds write their result partitioned by ``report_campaign_id`` with dynamic
overwrite, so rerunning a campaign replaces its rows instead of appending, and
return the rows written per campaign.

Every report takes ``warehouse_dir``, the folder of stored daily tables: it then
starts from those instead of the till lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.operators import campaigns as C
from promolift.operators import warehouse
from promolift.plans import daily as _d
from promolift.plans.common import Inputs
from promolift.session import run_dir
from promolift.sources.sinks import Written, day_list, replace_partitions


def merge_ranges(ranges: list[tuple[_dt.date, _dt.date]]) -> list[tuple[_dt.date, _dt.date]]:
    """Union of inclusive day ranges as a sorted list of disjoint ranges."""
    out: list[list[_dt.date]] = []
    for lo, hi in sorted(ranges):
        if out and lo <= out[-1][1] + _dt.timedelta(days=1):
            out[-1][1] = max(out[-1][1], hi)
        else:
            out.append([lo, hi])
    return [(a, b) for a, b in out]


def window_ranges(windows: DataFrame) -> list[tuple[_dt.date, _dt.date]]:
    """The days that the campaigns' windows cover, as disjoint ranges."""
    # One row per campaign plan: a short parameter list, not data.
    return merge_ranges([tuple(r) for r in windows.select("baseline_start", "post_end").collect()])


class ReportInputs:
    """Campaign windows and the product-day table restricted to the days they cover.

    The product-day table feeds several branches of every report (cost rows,
    period sales, halo cells), so it is written once to the shared folder and
    read back: the report plans start from that table instead of repeating
    the sales and cost joins, and a lost executor recomputes from the files.

    ``campaign_ids`` names the campaigns to measure (default: all). With
    ``warehouse_dir``, the folder that ``run_daily_layers`` fills, the stored
    daily tables are read instead of the till lines; a window day that they
    lack is an error, as the report would count it as a day without sales.
    """

    def __init__(
        self, spark: SparkSession, root: str, window_len: int = C.WINDOW_LEN, staging: str | None = None,
        campaign_ids: list[int] | None = None, warehouse_dir: str | None = None,
    ):
        self.inp = Inputs(spark, root)
        t = self.inp.t
        self.windows = C.campaign_windows(t.campaigns, window_len)
        if campaign_ids is not None:
            self.windows = self.windows.where(F.col("campaign_id").isin(campaign_ids))
        self.ranges = window_ranges(self.windows)
        lo = min(r[0] for r in self.ranges)
        hi = max(r[1] for r in self.ranges)
        # Only window days are read; the predicate reaches the till-line scan.
        in_windows = F.lit(False)
        for a, b in self.ranges:
            in_windows = in_windows | F.col("date").between(F.lit(a), F.lit(b))
        if warehouse_dir is not None:
            self.sales_detail = spark.read.parquet(f"{warehouse_dir}/sales_detail").where(in_windows)
            self.product_daily = spark.read.parquet(f"{warehouse_dir}/product_daily").where(in_windows)
            stored = {row[0] for row in self.product_daily.select("date").distinct().collect()}
            missing = [day for a, b in self.ranges for day in day_list(a, b) if day not in stored]
            if missing:
                raise ValueError(f"{warehouse_dir} lacks {len(missing)} days of the campaign windows, first {missing[0]}")
            return
        self.sales_detail = self.inp.sales_detail(lo, hi).where(in_windows)
        self.campaign_cost = self.inp.campaign_cost(lo, hi)
        daily = warehouse.product_daily(t.products, self.inp.product_sales(lo, hi), self.campaign_cost, self.ranges)
        path = f"{staging or run_dir(spark, 'report_inputs')}/product_daily"
        daily.write.parquet(path)
        self.product_daily = spark.read.schema(daily.schema).parquet(path)


def write_report(df: DataFrame, path: str, campaign_ids: list) -> Written:
    """Replace the campaigns' rows of a report, and their row counts in the log beside it."""
    written = replace_partitions(df, path, C.RC, requested=campaign_ids, cluster_by=["product_id"] if "product_id" in df.columns else None)
    replace_partitions(written.log, f"{path}_load_log", C.RC)
    return written


def _campaign_ids(r: ReportInputs) -> list:
    return [row[0] for row in r.windows.select("campaign_id").collect()]


def campaign_windows(spark: SparkSession, root: str) -> DataFrame:
    """Campaign, post and baseline windows of every campaign (w = 7)."""
    return C.campaign_windows(Inputs(spark, root).t.campaigns)


def period_sales(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """In-store sales per product in each campaign's baseline and post windows."""
    r = ReportInputs(spark, root, warehouse_dir=warehouse_dir)
    return C.period_sales(r.product_daily, r.windows)


def product_campaign_cost(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Marketing cost per product and campaign over each campaign's window."""
    r = ReportInputs(spark, root, warehouse_dir=warehouse_dir)
    return C.product_campaign_cost(r.product_daily, r.windows, "campaign")


def halo_flags(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Brand and category halo flags of every catalogue product, per campaign."""
    r = ReportInputs(spark, root, warehouse_dir=warehouse_dir)
    return C.halo_flags(C.product_campaign_cost(r.product_daily, r.windows, "campaign"))


def halo_cost(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Average promoted-product cost per (brand, category) cell, per campaign."""
    r = ReportInputs(spark, root, warehouse_dir=warehouse_dir)
    return C.halo_cost(C.product_campaign_cost(r.product_daily, r.windows, "campaign"))


def product_incremental_revenue(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Baseline and post revenue, goods cost, estimate and lift per product cost row."""
    r = ReportInputs(spark, root, warehouse_dir=warehouse_dir)
    return C.product_incremental_revenue(r.product_daily, r.windows)


def build_product_report(
    spark: SparkSession, root: str, path: str | None = None, fill_nulls: bool = False, campaign_ids: list[int] | None = None,
    window_len: int = C.WINDOW_LEN, warehouse_dir: str | None = None,
) -> DataFrame:
    """Product report of the named campaigns (default: all), written partitioned by campaign; returns the table."""
    r = ReportInputs(spark, root, window_len, campaign_ids=campaign_ids, warehouse_dir=warehouse_dir)
    report = C.product_report(r.product_daily, r.windows, fill_nulls=fill_nulls)
    path = path or f"{run_dir(spark, 'product_report')}/product_report"
    return write_report(report, path, _campaign_ids(r)).table


def product_report_filled(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Product report with missing costs and revenues shown as zero."""
    r = ReportInputs(spark, root, warehouse_dir=warehouse_dir)
    return C.product_report(r.product_daily, r.windows, fill_nulls=True)


def build_campaign_summary(
    spark: SparkSession, root: str, path: str | None = None, campaign_ids: list[int] | None = None,
    window_len: int = C.WINDOW_LEN, warehouse_dir: str | None = None,
) -> DataFrame:
    """Three-scope summary of the named campaigns (default: all), written partitioned by campaign; returns the table."""
    r = ReportInputs(spark, root, window_len, campaign_ids=campaign_ids, warehouse_dir=warehouse_dir)
    summary = C.campaign_summary(r.product_daily, r.windows)
    path = path or f"{run_dir(spark, 'campaign_summary')}/campaign_summary"
    return write_report(summary, path, _campaign_ids(r)).table


def campaign_summary_per_product(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Summary variant with one cost row per product, taken over the campaign window."""
    r = ReportInputs(spark, root, warehouse_dir=warehouse_dir)
    return C.campaign_summary(r.product_daily, r.windows, one_row_per_product=True)


def campaign_roi(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Marketing spend against own and halo incremental revenue, per campaign."""
    r = ReportInputs(spark, root, warehouse_dir=warehouse_dir)
    return C.campaign_roi(C.campaign_summary(r.product_daily, r.windows))


def top_products_by_lift(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """The ten product rows with the largest incremental revenue, per campaign."""
    r = ReportInputs(spark, root, warehouse_dir=warehouse_dir)
    return C.top_products_by_lift(C.product_report(r.product_daily, r.windows))


def campaign_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily in-store revenue of promoted and other products across each campaign's windows."""
    inp = Inputs(spark, root)
    windows = C.campaign_windows(inp.t.campaigns)
    span = windows.agg(F.min("baseline_start"), F.max("post_end")).first()
    return C.campaign_daily_trend(inp.product_sales(span[0], span[1]), inp.t.campaigns, windows)


def promoted_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """In-store against online sales of each campaign's promoted products before, during and after it."""
    inp = Inputs(spark, root)
    windows = C.campaign_windows(inp.t.campaigns)
    span = windows.agg(F.min("baseline_start"), F.max("post_end")).first()
    return C.promoted_channel_mix(inp.product_sales(span[0], span[1]), inp.t.campaigns, windows)


# Reference SQL (DuckDB) for the campaign reports, built on the warehouse pieces.

SIX = "cost_in_store, cost_flyer, cost_community, cost_loyalty, cost_push, cost_ad_total"
_SIX = [c.strip() for c in SIX.split(",")]

WINDOWS_SQL = """
SELECT campaign_id,
       CAST(date_diff('day', start_date, end_date) + 1 AS BIGINT) AS campaign_length,
       start_date AS campaign_start, end_date AS campaign_end,
       start_date AS post_start, CAST(end_date + 6 AS DATE) AS post_end,
       CAST(start_date - CAST(date_diff('day', start_date, end_date) + 8 AS INTEGER) AS DATE) AS baseline_start,
       CAST(start_date - 1 AS DATE) AS baseline_end
FROM campaigns"""

_REPORT_BASE = (
    "WITH w AS (" + WINDOWS_SQL + "),"
    """
cc_span AS (
  SELECT least((SELECT min(sale_date) FROM purchases), min(baseline_start)) AS lo,
         greatest((SELECT max(sale_date) FROM purchases), max(post_end)) AS hi FROM w
),
pd_span AS (SELECT * FROM cc_span),"""
    + _d.SALES_DETAIL_CTE + "," + _d.CAMPAIGN_PRODUCTS_CTE + "," + _d.BUDGET_ROWS_CTE + "," + _d.ALLOC_CTE
    + "," + _d.ADS_CTE + "," + _d.CAMPAIGN_COST_CTE + "," + _d.PRODUCT_DAILY_CTE + ","
    """
wd AS (
  SELECT campaign_id AS rc, 'baseline' AS period,
         CAST(unnest(generate_series(baseline_start, baseline_end, INTERVAL 1 DAY)) AS DATE) AS date FROM w
  UNION ALL
  SELECT campaign_id, 'post', CAST(unnest(generate_series(post_start, post_end, INTERVAL 1 DAY)) AS DATE) FROM w
  UNION ALL
  SELECT campaign_id, 'campaign', CAST(unnest(generate_series(campaign_start, campaign_end, INTERVAL 1 DAY)) AS DATE) FROM w
),
ps_rows AS (
  SELECT wd.rc, wd.period, pd.* FROM pd JOIN wd ON pd.date = wd.date
  WHERE wd.period IN ('baseline', 'post') AND pd.purchase_type = 'instore'
),
ps AS (
  SELECT rc AS report_campaign_id, period, product_id, CAST(sum(number_of_items) AS BIGINT) AS number_of_items,
         sum(total_price) AS total_price, sum(total_cost) AS total_cost, sum(total_discount_price) AS total_discount_price,
         avg(retail_price) AS retail_price, avg(retail_cost) AS retail_cost, avg(retail_discount_price) AS retail_discount_price
  FROM ps_rows GROUP BY rc, period, product_id
),
ps_own AS (
  SELECT rc AS report_campaign_id, period, product_id, sum(total_price) AS total_price, sum(total_cost) AS total_cost,
         sum(total_discount_price) AS total_discount_price
  FROM ps_rows WHERE period = 'post' AND (campaign_id IS NULL OR campaign_id = rc)
  GROUP BY rc, period, product_id
)"""
)


def _product_cost_cte(name: str, period: str) -> str:
    return f"""
{name}_rows AS (
  SELECT DISTINCT wd.rc, pd.date, pd.product_id, pd.product_name, pd.brand, pd.category, pd.campaign_id,
         pd.campaign_name, pd.campaign_type, pd.start_date, pd.end_date, pd.estimated_budget, pd.approved_budget,
         pd.real_spent_budget, pd.discount, pd.estimated_sales_increase, pd.count_product, {", ".join("pd." + c for c in _SIX)}
  FROM pd JOIN wd ON pd.date = wd.date AND wd.period = '{period}'
),
{name} AS (
  SELECT rc AS report_campaign_id, product_id, product_name, brand, category,
         CAST(CASE WHEN campaign_id IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS is_included_in_campaign,
         campaign_id, campaign_name, campaign_type, start_date, end_date, estimated_budget, approved_budget,
         real_spent_budget, discount, estimated_sales_increase, CAST(avg(count_product) AS BIGINT) AS count_product,
         {", ".join(f"sum({c}) AS {c}" for c in _SIX)}
  FROM {name}_rows
  GROUP BY rc, product_id, product_name, brand, category, campaign_id, campaign_name, campaign_type, start_date,
           end_date, estimated_budget, approved_budget, real_spent_budget, discount, estimated_sales_increase
)"""


def _flags_cte(name: str, pc: str) -> str:
    return f"""
{name} AS (
  SELECT b.report_campaign_id, b.product_id, b.brand, b.category,
         CAST(CASE WHEN EXISTS (SELECT 1 FROM {pc} p WHERE p.report_campaign_id = b.report_campaign_id
                                AND p.campaign_id IS NOT NULL AND p.brand = b.brand) THEN 1 ELSE 0 END AS BIGINT)
           AS is_brand_halo_effect,
         CAST(CASE WHEN EXISTS (SELECT 1 FROM {pc} p WHERE p.report_campaign_id = b.report_campaign_id
                                AND p.campaign_id IS NOT NULL AND p.category = b.category) THEN 1 ELSE 0 END AS BIGINT)
           AS is_category_halo_effect
  FROM (SELECT DISTINCT report_campaign_id, product_id, brand, category FROM {pc}) b
)"""


def _revenue_cte(name: str, pc: str, post: str) -> str:
    rev = "CASE WHEN r.campaign_id IS NOT NULL THEN p.total_discount_price ELSE p.total_price END"
    return f"""
{name} AS (
  SELECT r.*, b.total_price AS baseline_revenue, b.total_cost AS baseline_cost, {rev} AS campaign_revenue,
         p.total_cost AS campaign_cost, r.estimated_sales_increase / 100 * b.total_price AS estimated_revenue,
         {rev} - b.total_price AS incremental_revenue
  FROM {pc} r
  LEFT JOIN ps b ON b.report_campaign_id = r.report_campaign_id AND b.product_id = r.product_id AND b.period = 'baseline'
  LEFT JOIN {post} p ON p.report_campaign_id = r.report_campaign_id AND p.product_id = r.product_id AND p.period = 'post'
)"""


HALO_COST_CTE = """
hc AS (
  SELECT report_campaign_id, brand, category,
         """ + ",\n         ".join(
    f"avg(CASE WHEN campaign_id IS NOT NULL AND brand IS NOT NULL AND category IS NOT NULL THEN {c} END) AS halo_{c}"
    for c in _SIX
) + """
  FROM pc GROUP BY report_campaign_id, brand, category
)"""

_REPORT_CTES = (
    _REPORT_BASE + "," + _product_cost_cte("pc", "campaign") + "," + _flags_cte("flags", "pc") + "," + HALO_COST_CTE
    + "," + _revenue_cte("rev", "pc", "ps")
)

REVENUE_NAMES = "baseline_revenue, baseline_cost, campaign_revenue, campaign_cost, estimated_revenue, incremental_revenue"
HALO_NAMES = ", ".join(f"halo_{c}" for c in _SIX)


def _product_report_select(fill: bool) -> str:
    def v(c: str, src: str) -> str:
        return f"coalesce({src}.{c}, 0) AS {c}" if fill else f"{src}.{c}"

    measures = [v(c, "r") for c in _SIX] + [v(c.strip(), "r") for c in REVENUE_NAMES.split(",")]
    halos = [v(f"halo_{c}", "h") for c in _SIX]
    return f"""
SELECT r.report_campaign_id, r.product_id, r.product_name, r.brand, f.is_brand_halo_effect, r.category,
       f.is_category_halo_effect, r.is_included_in_campaign, coalesce(r.campaign_id, r.report_campaign_id) AS campaign_id,
       r.campaign_name, r.campaign_type, r.start_date, r.end_date, r.estimated_budget, r.approved_budget,
       r.real_spent_budget, r.discount, r.count_product, {", ".join(measures)}, {", ".join(halos)}
FROM rev r
LEFT JOIN flags f ON f.report_campaign_id = r.report_campaign_id AND f.product_id = r.product_id
LEFT JOIN hc h ON h.report_campaign_id = r.report_campaign_id AND h.brand = r.brand AND h.category = r.category"""


PRODUCT_REPORT_SQL = _REPORT_CTES + _product_report_select(False)
PRODUCT_REPORT_FILLED_SQL = _REPORT_CTES + _product_report_select(True)
CAMPAIGN_WINDOWS_SQL = WINDOWS_SQL
PERIOD_SALES_SQL = _REPORT_CTES + "\nSELECT * FROM ps"
PRODUCT_CAMPAIGN_COST_SQL = _REPORT_CTES + "\nSELECT * FROM pc"
HALO_FLAGS_SQL = _REPORT_CTES + "\nSELECT * FROM flags"
HALO_COST_SQL = _REPORT_CTES + "\nSELECT * FROM hc"
PRODUCT_INCREMENTAL_REVENUE_SQL = (
    _REPORT_CTES + "\nSELECT report_campaign_id, product_id, campaign_id, is_included_in_campaign, discount, "
    + REVENUE_NAMES + " FROM rev"
)
TOP_PRODUCTS_BY_LIFT_SQL = (
    "WITH report AS (" + PRODUCT_REPORT_SQL + """),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY report_campaign_id ORDER BY round(incremental_revenue, 6) DESC,
                 product_id ASC, is_included_in_campaign DESC, discount ASC NULLS FIRST) AS BIGINT) AS rank
  FROM report WHERE incremental_revenue IS NOT NULL
)
SELECT report_campaign_id, rank, product_id, product_name, is_included_in_campaign, baseline_revenue,
       campaign_revenue, incremental_revenue
FROM ranked WHERE rank <= 10"""
)


def _summary_sql(period: str) -> str:
    sums = ", ".join(f"sum({c}) AS {c}" for c in _SIX)
    header = (
        "campaign_id, campaign_name, campaign_type, start_date, end_date, estimated_budget, approved_budget, "
        "real_spent_budget, count_product"
    )
    return (
        _REPORT_BASE + "," + _product_cost_cte("rc_cost", period) + "," + _flags_cte("rc_flags", "rc_cost")
        + "," + _revenue_cte("rc_rev", "rc_cost", "ps_own") + f""",
rows AS (
  SELECT r.*, f.is_brand_halo_effect, f.is_category_halo_effect FROM rc_rev r
  JOIN rc_flags f ON f.report_campaign_id = r.report_campaign_id AND f.product_id = r.product_id
),
scoped AS (
  SELECT '0' AS is_halo_effect, * FROM rows WHERE campaign_id = report_campaign_id
  UNION ALL SELECT '1', * FROM rows WHERE is_brand_halo_effect = 1 OR is_category_halo_effect = 1
  UNION ALL SELECT 'all', * FROM rows
),
agg AS (
  SELECT report_campaign_id, is_halo_effect, avg(discount) AS discount_avg, {sums},
         sum(baseline_revenue) AS baseline_revenue, sum(baseline_cost) AS baseline_cost,
         sum(campaign_revenue) AS campaign_revenue, sum(campaign_cost) AS campaign_product_cost,
         sum(estimated_revenue) AS estimated_incremental_revenue, sum(incremental_revenue) AS incremental_revenue
  FROM scoped GROUP BY report_campaign_id, is_halo_effect
),
header AS (
  SELECT report_campaign_id, {", ".join(f"max({c.strip()}) AS {c.strip()}" for c in header.split(","))}
  FROM rc_cost WHERE campaign_id = report_campaign_id GROUP BY report_campaign_id
)
SELECT a.report_campaign_id, a.is_halo_effect, {", ".join("h." + c.strip() for c in header.split(","))},
       a.discount_avg, {", ".join("a." + c for c in _SIX)}, a.baseline_revenue, a.baseline_cost, a.campaign_revenue,
       a.campaign_product_cost, a.estimated_incremental_revenue, a.incremental_revenue
FROM agg a JOIN header h ON h.report_campaign_id = a.report_campaign_id"""
    )


CAMPAIGN_SUMMARY_SQL = _summary_sql("post")
CAMPAIGN_SUMMARY_PER_PRODUCT_SQL = _summary_sql("campaign")

CAMPAIGN_ROI_SQL = (
    "WITH s AS (" + CAMPAIGN_SUMMARY_SQL + """),
own AS (SELECT * FROM s WHERE is_halo_effect = '0'),
halo AS (SELECT report_campaign_id, incremental_revenue FROM s WHERE is_halo_effect = '1')
SELECT o.report_campaign_id AS campaign_id, o.approved_budget, o.real_spent_budget,
       """ + " + ".join(f"coalesce(o.{c}, 0)" for c in _SIX) + """ AS marketing_spend,
       o.incremental_revenue AS own_incremental_revenue, h.incremental_revenue AS halo_incremental_revenue,
       CASE WHEN (""" + " + ".join(f"coalesce(o.{c}, 0)" for c in _SIX) + """) <> 0
            THEN o.incremental_revenue / (""" + " + ".join(f"coalesce(o.{c}, 0)" for c in _SIX) + """) END AS roi
FROM own o LEFT JOIN halo h ON h.report_campaign_id = o.report_campaign_id"""
)

CAMPAIGN_DAILY_TREND_SQL = (
    "WITH w AS (" + WINDOWS_SQL + "),"
    + _d.SALES_DETAIL_CTE + """,
days AS (
  SELECT campaign_id AS rc, campaign_start, campaign_end,
         CAST(unnest(generate_series(baseline_start, post_end, INTERVAL 1 DAY)) AS DATE) AS date FROM w
),
promoted AS (SELECT DISTINCT campaign_id AS rc, unnest(product_ids) AS product_id FROM campaigns)
SELECT d.rc AS report_campaign_id, d.date,
       CASE WHEN d.date < d.campaign_start THEN 'baseline' WHEN d.date <= d.campaign_end THEN 'campaign' ELSE 'post' END AS period,
       CAST(coalesce((SELECT sum(s.number_of_items) FROM sd s WHERE s.date = d.date AND s.purchase_type = 'instore'
                      AND s.product_id IN (SELECT product_id FROM promoted p WHERE p.rc = d.rc AND p.product_id IS NOT NULL)), 0) AS BIGINT) AS promoted_items,
       coalesce((SELECT sum(s.total_price) FROM sd s WHERE s.date = d.date AND s.purchase_type = 'instore'
                 AND s.product_id IN (SELECT product_id FROM promoted p WHERE p.rc = d.rc AND p.product_id IS NOT NULL)), 0.0) AS promoted_revenue,
       coalesce((SELECT sum(s.total_price) FROM sd s WHERE s.date = d.date AND s.purchase_type = 'instore'
                 AND s.product_id NOT IN (SELECT product_id FROM promoted p WHERE p.rc = d.rc AND p.product_id IS NOT NULL)), 0.0) AS other_revenue
FROM days d"""
)

PROMOTED_CHANNEL_MIX_SQL = (
    "WITH w AS (" + WINDOWS_SQL + "),"
    + _d.SALES_DETAIL_CTE + """,
days AS (
  SELECT campaign_id AS rc, campaign_start, campaign_end,
         CAST(unnest(generate_series(baseline_start, post_end, INTERVAL 1 DAY)) AS DATE) AS date FROM w
),
labelled AS (
  SELECT rc, date, CASE WHEN date < campaign_start THEN 'baseline' WHEN date <= campaign_end THEN 'campaign'
                        ELSE 'post' END AS period FROM days
),
promoted AS (SELECT DISTINCT campaign_id AS rc, unnest(product_ids) AS product_id FROM campaigns),
rows AS (
  SELECT l.rc, l.period, s.purchase_type, s.number_of_items, s.total_price
  FROM labelled l LEFT JOIN (
    SELECT p.rc, s.* FROM sd s JOIN promoted p ON p.product_id = s.product_id
    WHERE s.purchase_type IN ('instore', 'online')
  ) s ON l.date = s.date AND l.rc = s.rc
),
sums AS (
  SELECT rc AS report_campaign_id, period,
         CAST(coalesce(sum(number_of_items) FILTER (WHERE purchase_type = 'instore'), 0) AS BIGINT) AS instore_items,
         CAST(coalesce(sum(number_of_items) FILTER (WHERE purchase_type = 'online'), 0) AS BIGINT) AS online_items,
         coalesce(sum(total_price) FILTER (WHERE purchase_type = 'instore'), 0.0) AS instore_revenue,
         coalesce(sum(total_price) FILTER (WHERE purchase_type = 'online'), 0.0) AS online_revenue
  FROM rows GROUP BY rc, period
)
SELECT *, CASE WHEN instore_revenue + online_revenue <> 0
               THEN online_revenue / (instore_revenue + online_revenue) END AS online_share
FROM sums"""
)
