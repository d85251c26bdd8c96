"""Campaign measurement: windows, period sales, product cost, halo effects and lift.

Every operator measures all campaigns at once and carries
``report_campaign_id``, the campaign being measured (which differs from a
row's own ``campaign_id``: that may be null or another campaign). The
campaign windows are a small table exploded to (campaign, period, day), and each
product-day row is matched to the campaigns measuring it by a join on ``date``;
nothing is collected and the plan does not grow with the number of campaigns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolift.session import materialize
from promolift.operators.warehouse import OFFLINE_COSTS

WINDOW_LEN = 7
RC = "report_campaign_id"
SIX_COSTS = [*OFFLINE_COSTS, "cost_ad_total"]
HALO_COSTS = [f"halo_{c}" for c in SIX_COSTS]
CAMPAIGN_GROUP = [
    "campaign_id", "campaign_name", "campaign_type", "start_date", "end_date",
    "estimated_budget", "approved_budget", "real_spent_budget", "discount",
    "estimated_sales_increase",
]
PRODUCT_COST_COLUMNS = [
    RC, "product_id", "product_name", "brand", "category", "is_included_in_campaign",
    *CAMPAIGN_GROUP, "count_product", *SIX_COSTS,
]
REVENUE_COLUMNS = [
    "baseline_revenue", "baseline_cost", "campaign_revenue", "campaign_cost",
    "estimated_revenue", "incremental_revenue",
]
PRODUCT_REPORT_COLUMNS = [
    RC, "product_id", "product_name", "brand", "is_brand_halo_effect", "category",
    "is_category_halo_effect", "is_included_in_campaign", "campaign_id", "campaign_name",
    "campaign_type", "start_date", "end_date", "estimated_budget", "approved_budget",
    "real_spent_budget", "discount", "count_product", *SIX_COSTS, *REVENUE_COLUMNS, *HALO_COSTS,
]
SUMMARY_COLUMNS = [
    RC, "is_halo_effect", "campaign_id", "campaign_name", "campaign_type", "start_date",
    "end_date", "estimated_budget", "approved_budget", "real_spent_budget", "count_product",
    "discount_avg", *SIX_COSTS, "baseline_revenue", "baseline_cost", "campaign_revenue",
    "campaign_product_cost", "estimated_incremental_revenue", "incremental_revenue",
]
PERIOD_BOUNDS = {
    "campaign": ("campaign_start", "campaign_end"),
    "post": ("post_start", "post_end"),
    "baseline": ("baseline_start", "baseline_end"),
}


def campaign_windows(campaigns: DataFrame, window_len: int = WINDOW_LEN) -> DataFrame:
    """Campaign, post and baseline windows of each campaign, all inclusive.

    ``L = end - start + 1``. The post window starts with the campaign and runs
    ``window_len - 1`` days past its end (``L + w - 1`` days); the baseline is
    the ``L + w`` days before the start.
    """
    length = F.datediff("end_date", "start_date") + 1
    return campaigns.select(
        "campaign_id",
        length.cast("long").alias("campaign_length"),
        F.col("start_date").alias("campaign_start"),
        F.col("end_date").alias("campaign_end"),
        F.col("start_date").alias("post_start"),
        F.date_add("end_date", window_len - 1).alias("post_end"),
        F.date_sub(F.col("start_date"), length + window_len).alias("baseline_start"),
        F.date_sub("start_date", 1).alias("baseline_end"),
    )


def window_days(windows: DataFrame, *periods: str) -> DataFrame:
    """(report_campaign_id, period, date) for every day of the named windows."""
    parts = []
    for p in periods:
        lo, hi = PERIOD_BOUNDS[p]
        parts.append(
            windows.where(F.col(lo) <= F.col(hi)).select(
                F.col("campaign_id").alias(RC), F.lit(p).alias("period"),
                F.explode(F.sequence(F.col(lo), F.col(hi))).alias("date"),
            )
        )
    days = parts[0]
    for extra in parts[1:]:
        days = days.unionByName(extra)
    return days


def period_sales(product_daily: DataFrame, windows: DataFrame, own_campaign_only: bool = False) -> DataFrame:
    """In-store sales per (campaign, period, product) over the baseline and post windows.

    With ``own_campaign_only`` the post window counts only rows of the
    measured campaign or of no campaign.
    """
    days = window_days(windows, "baseline", "post")
    rows = product_daily.where(F.col("purchase_type") == "instore").join(days, "date")
    if own_campaign_only:
        rows = rows.where(
            (F.col("period") != "post") | F.col("campaign_id").isNull() | (F.col("campaign_id") == F.col(RC))
        )
    return rows.groupBy(RC, "period", "product_id").agg(
        F.sum("number_of_items").alias("number_of_items"),
        F.sum("total_price").alias("total_price"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("total_discount_price").alias("total_discount_price"),
        F.avg("retail_price").alias("retail_price"),
        F.avg("retail_cost").alias("retail_cost"),
        F.avg("retail_discount_price").alias("retail_discount_price"),
    )


def cost_days(product_daily: DataFrame, windows: DataFrame, period: str) -> DataFrame:
    """Distinct days of each product's campaign attributes and costs over each campaign's window, without the sales channel.

    Days without any cost add nothing to a sum or an average. They lose their
    date and become one row, so that only days with costs are moved one by one.
    """
    days = window_days(windows, period).drop("period")
    measures = ["count_product", *SIX_COSTS]
    has_costs = F.coalesce(*[F.col(c).cast("double") for c in measures]).isNotNull()
    return (
        product_daily.join(days, "date")
        .select(
            RC, F.when(has_costs, F.col("date")).alias("date"), "product_id", "product_name", "brand", "category",
            *CAMPAIGN_GROUP, *measures,
        )
        .distinct()
    )


def product_campaign_cost(product_daily: DataFrame, windows: DataFrame, period: str = "campaign") -> DataFrame:
    """Marketing cost per product and campaign attributes over each campaign's window.

    Rows are first made distinct without the sales channel, so a product sold
    both online and in store does not repeat its costs.
    """
    rows = cost_days(product_daily, windows, period)
    keys = [RC, "product_id", "product_name", "brand", "category", *CAMPAIGN_GROUP]
    return (
        rows.groupBy(*keys)
        .agg(
            F.avg("count_product").cast("long").alias("count_product"),
            *[F.sum(c).alias(c) for c in SIX_COSTS],
        )
        .withColumn("is_included_in_campaign", F.when(F.col("campaign_id").isNotNull(), 1).otherwise(0).cast("long"))
        .select(*PRODUCT_COST_COLUMNS)
    )


def halo_flags(product_cost: DataFrame) -> DataFrame:
    """Per campaign and product: does it share a brand, or a category, with a promoted product?"""
    promoted = product_cost.where(F.col("campaign_id").isNotNull())
    brands = promoted.select(RC, "brand").where(F.col("brand").isNotNull()).distinct().withColumn("_b", F.lit(1))
    cats = promoted.select(RC, "category").where(F.col("category").isNotNull()).distinct().withColumn("_c", F.lit(1))
    base = product_cost.select(RC, "product_id", "brand", "category").distinct()
    return (
        base.join(brands, [RC, "brand"], "left")
        .join(cats, [RC, "category"], "left")
        .select(
            RC, "product_id", "brand", "category",
            F.coalesce("_b", F.lit(0)).cast("long").alias("is_brand_halo_effect"),
            F.coalesce("_c", F.lit(0)).cast("long").alias("is_category_halo_effect"),
        )
    )


def halo_cost(product_cost: DataFrame) -> DataFrame:
    """Per campaign and (brand, category) cell: average cost of the promoted products in the cell."""
    valid = F.col("campaign_id").isNotNull() & F.col("brand").isNotNull() & F.col("category").isNotNull()
    return product_cost.groupBy(RC, "brand", "category").agg(
        *[F.avg(F.when(valid, F.col(c))).alias(f"halo_{c}") for c in SIX_COSTS]
    )


def with_revenues(product_cost: DataFrame, sales: DataFrame, post_sales: DataFrame | None = None) -> DataFrame:
    """Attach baseline and post revenue, goods cost, estimate and increment to each cost row.

    ``sales`` is :func:`period_sales` output; ``post_sales``, when given,
    supplies the post window instead. Nulls propagate: a missing side gives a
    null increment.
    """
    post_src = sales if post_sales is None else post_sales
    b = sales.where(F.col("period") == "baseline").select(
        RC, "product_id", F.col("total_price").alias("_b_price"), F.col("total_cost").alias("_b_cost")
    )
    p = post_src.where(F.col("period") == "post").select(
        RC, "product_id", F.col("total_price").alias("_p_price"), F.col("total_cost").alias("_p_cost"),
        F.col("total_discount_price").alias("_p_disc"),
    )
    campaign_revenue = F.when(F.col("campaign_id").isNotNull(), F.col("_p_disc")).otherwise(F.col("_p_price"))
    return (
        product_cost.join(b, [RC, "product_id"], "left")
        .join(p, [RC, "product_id"], "left")
        .withColumn("baseline_revenue", F.col("_b_price"))
        .withColumn("baseline_cost", F.col("_b_cost"))
        .withColumn("campaign_revenue", campaign_revenue)
        .withColumn("campaign_cost", F.col("_p_cost"))
        .withColumn("estimated_revenue", F.col("estimated_sales_increase") / 100 * F.col("baseline_revenue"))
        .withColumn("incremental_revenue", F.col("campaign_revenue") - F.col("baseline_revenue"))
        .drop("_b_price", "_b_cost", "_p_price", "_p_cost", "_p_disc")
    )


def product_incremental_revenue(product_daily: DataFrame, windows: DataFrame) -> DataFrame:
    """Per campaign and product cost row: baseline and post revenue, goods cost, estimate and lift."""
    pc = product_campaign_cost(product_daily, windows, "campaign")
    rev = with_revenues(pc, period_sales(product_daily, windows))
    return rev.select(RC, "product_id", "campaign_id", "is_included_in_campaign", "discount", *REVENUE_COLUMNS)


def product_report(product_daily: DataFrame, windows: DataFrame, fill_nulls: bool = False) -> DataFrame:
    """In-store result for every catalogue product of every campaign.

    Cost rows over the campaign window, halo flags, halo cost of the product's
    (brand, category) cell, and revenues. A null ``campaign_id`` becomes the
    measured campaign afterwards, so ``is_included_in_campaign`` keeps the
    original test. ``fill_nulls`` shows missing measures as zero, after the
    increment is computed.
    """
    # Cost rows feed the flags, the halo cells and the revenues: checkpoint them once.
    pc = materialize(product_campaign_cost(product_daily, windows, "campaign"))
    flags = halo_flags(pc).drop("brand", "category")
    cells = halo_cost(pc)
    rev = with_revenues(pc, period_sales(product_daily, windows))
    out = (
        rev.join(flags, [RC, "product_id"], "left")
        .join(cells, [RC, "brand", "category"], "left")
        .withColumn("campaign_id", F.coalesce(F.col("campaign_id"), F.col(RC)))
    )
    if fill_nulls:
        out = out.fillna(0, subset=[*SIX_COSTS, *HALO_COSTS, *REVENUE_COLUMNS])
    return out.select(*PRODUCT_REPORT_COLUMNS)


def _scope_labels() -> Column:
    own = F.when(F.col("campaign_id") == F.col(RC), F.lit("0"))
    halo = F.when((F.col("is_brand_halo_effect") == 1) | (F.col("is_category_halo_effect") == 1), F.lit("1"))
    return F.explode(F.array_compact(F.array(own, halo, F.lit("all"))))


def campaign_summary(product_daily: DataFrame, windows: DataFrame, one_row_per_product: bool = False) -> DataFrame:
    """Three rows per campaign: its own products ('0'), halo products ('1') and everything ('all').

    Cost rows span the post window by default, so a promoted product has a
    campaign row and a tail row; ``one_row_per_product`` takes them over the
    campaign window instead. Post sales count only rows of the measured
    campaign or of none. Scopes overlap (promoted products are their own
    halo), so each row is exploded to its labels and summed in one pass.
    """
    period = "campaign" if one_row_per_product else "post"
    rows_cost = materialize(product_campaign_cost(product_daily, windows, period))
    flags = halo_flags(rows_cost).drop("brand", "category")
    rev = with_revenues(
        rows_cost,
        period_sales(product_daily, windows),
        period_sales(product_daily, windows, own_campaign_only=True),
    ).join(flags, [RC, "product_id"], "left")
    sums = rev.select("*", _scope_labels().alias("is_halo_effect")).groupBy(RC, "is_halo_effect").agg(
        F.avg("discount").alias("discount_avg"),
        *[F.sum(c).alias(c) for c in SIX_COSTS],
        F.sum("baseline_revenue").alias("baseline_revenue"),
        F.sum("baseline_cost").alias("baseline_cost"),
        F.sum("campaign_revenue").alias("campaign_revenue"),
        F.sum("campaign_cost").alias("campaign_product_cost"),
        F.sum("estimated_revenue").alias("estimated_incremental_revenue"),
        F.sum("incremental_revenue").alias("incremental_revenue"),
    )
    header_cols = [
        "campaign_id", "campaign_name", "campaign_type", "start_date", "end_date",
        "estimated_budget", "approved_budget", "real_spent_budget", "count_product",
    ]
    header = (
        rows_cost.where(F.col("campaign_id") == F.col(RC))
        .groupBy(RC)
        .agg(*[F.max(c).alias(c) for c in header_cols])
    )
    # Every campaign has all three scopes, also one that no product falls in.
    scopes = header.withColumn("is_halo_effect", F.explode(F.array(F.lit("0"), F.lit("1"), F.lit("all"))))
    return scopes.join(sums, [RC, "is_halo_effect"], "left").select(*SUMMARY_COLUMNS)


def campaign_roi(summary: DataFrame) -> DataFrame:
    """Marketing spend against incremental revenue on own and halo products, per campaign."""
    spend = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in SIX_COSTS), F.lit(0.0))
    own = F.col("is_halo_effect") == "0"
    agg = summary.groupBy(RC).agg(
        F.max(F.when(own, F.col("campaign_id"))).alias("campaign_id"),
        F.max(F.when(own, F.col("approved_budget"))).alias("approved_budget"),
        F.max(F.when(own, F.col("real_spent_budget"))).alias("real_spent_budget"),
        F.max(F.when(own, spend)).alias("marketing_spend"),
        F.max(F.when(own, F.col("incremental_revenue"))).alias("own_incremental_revenue"),
        F.max(F.when(F.col("is_halo_effect") == "1", F.col("incremental_revenue"))).alias("halo_incremental_revenue"),
        F.max(F.when(own, F.lit(1))).alias("_has_own"),
    )
    return agg.where(F.col("_has_own") == 1).select(
        F.col(RC).alias("campaign_id"), "approved_budget", "real_spent_budget", "marketing_spend",
        "own_incremental_revenue", "halo_incremental_revenue",
        F.when(F.col("marketing_spend") != 0, F.col("own_incremental_revenue") / F.col("marketing_spend")).alias("roi"),
    )


def top_products_by_lift(report: DataFrame, k: int = 10) -> DataFrame:
    """Per campaign, the ``k`` product rows with the largest incremental revenue.

    Increments are ranked to six decimals, so that noise in sums of doubles
    does not part equal ones. The rank filter is planned as a per-partition group limit before the
    shuffle, so only ``k`` rows per campaign and task move.
    """
    w = Window.partitionBy(RC).orderBy(
        F.round("incremental_revenue", 6).desc(), F.col("product_id").asc(),
        F.col("is_included_in_campaign").desc(), F.col("discount").asc_nulls_first(),
    )
    return (
        report.where(F.col("incremental_revenue").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select(
            RC, "rank", "product_id", "product_name", "is_included_in_campaign",
            "baseline_revenue", "campaign_revenue", "incremental_revenue",
        )
    )


def campaign_daily_trend(sales_detail: DataFrame, campaigns: DataFrame, windows: DataFrame) -> DataFrame:
    """Day-by-day in-store revenue of each campaign's promoted products and of all others.

    Sales are first summed per (day, product), then matched to the campaigns
    whose baseline-to-post span covers the day.
    """
    days = (
        windows.select(
            F.col("campaign_id").alias(RC), "campaign_start", "campaign_end",
            F.explode(F.sequence("baseline_start", "post_end")).alias("date"),
        ).select(
            RC, "date",
            F.when(F.col("date") < F.col("campaign_start"), "baseline")
            .when(F.col("date") <= F.col("campaign_end"), "campaign")
            .otherwise("post").alias("period"),
        )
    )
    promoted = (
        campaigns.select(F.col("campaign_id").alias(RC), F.explode("product_ids").alias("product_id"))
        .where(F.col("product_id").isNotNull())
        .distinct()
        .withColumn("_promoted", F.lit(True))
    )
    daily = (
        sales_detail.where(F.col("purchase_type") == "instore")
        .groupBy("date", "product_id")
        .agg(F.sum("number_of_items").alias("_items"), F.sum("total_price").alias("_revenue"))
    )
    matched = daily.join(days.select(RC, "date"), "date").join(promoted, [RC, "product_id"], "left")
    is_p = F.col("_promoted").isNotNull()
    sums = matched.groupBy(RC, "date").agg(
        F.sum(F.when(is_p, F.col("_items"))).alias("_pi"),
        F.sum(F.when(is_p, F.col("_revenue"))).alias("_pr"),
        F.sum(F.when(~is_p, F.col("_revenue"))).alias("_or"),
    )
    return days.join(sums, [RC, "date"], "left").select(
        RC, "date", "period",
        F.coalesce("_pi", F.lit(0)).cast("long").alias("promoted_items"),
        F.coalesce("_pr", F.lit(0.0)).alias("promoted_revenue"),
        F.coalesce("_or", F.lit(0.0)).alias("other_revenue"),
    )


def promoted_channel_mix(product_sales: DataFrame, campaigns: DataFrame, windows: DataFrame) -> DataFrame:
    """In-store and online units and list-price revenue of each campaign's promoted products, per period.

    Periods split each campaign's baseline-to-post span into 'baseline'
    (before the start), 'campaign' and 'post' (after the end). Sales are
    summed per (day, product, channel) before meeting the bounded window and
    promoted-product tables, so the hot flagship store never gathers in a task.
    """
    days = (
        windows.select(
            F.col("campaign_id").alias(RC), "campaign_start", "campaign_end",
            F.explode(F.sequence("baseline_start", "post_end")).alias("date"),
        ).select(
            RC, "date",
            F.when(F.col("date") < F.col("campaign_start"), "baseline")
            .when(F.col("date") <= F.col("campaign_end"), "campaign")
            .otherwise("post").alias("period"),
        )
    )
    promoted = (
        campaigns.select(F.col("campaign_id").alias(RC), F.explode("product_ids").alias("product_id"))
        .where(F.col("product_id").isNotNull())
        .distinct()
    )
    daily = (
        product_sales.where(F.col("purchase_type").isin("instore", "online"))
        .groupBy("date", "product_id", "purchase_type")
        .agg(F.sum("number_of_items").alias("_items"), F.sum("total_price").alias("_revenue"))
    )
    rows = daily.join(days, "date").join(promoted, [RC, "product_id"])
    instore = F.col("purchase_type") == "instore"
    sums = rows.groupBy(RC, "period").agg(
        F.coalesce(F.sum(F.when(instore, F.col("_items"))), F.lit(0)).cast("long").alias("instore_items"),
        F.coalesce(F.sum(F.when(~instore, F.col("_items"))), F.lit(0)).cast("long").alias("online_items"),
        F.coalesce(F.sum(F.when(instore, F.col("_revenue"))), F.lit(0.0)).alias("instore_revenue"),
        F.coalesce(F.sum(F.when(~instore, F.col("_revenue"))), F.lit(0.0)).alias("online_revenue"),
    )
    measures = [c for c in sums.columns if c not in (RC, "period")]
    sums = days.select(RC, "period").distinct().join(sums, [RC, "period"], "left").fillna(0, measures)
    total = F.col("instore_revenue") + F.col("online_revenue")
    return sums.withColumn("online_share", F.when(total != 0, F.col("online_revenue") / total))


def campaign_shopper_retention(purchases: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: buyers of its promoted products, those new to them, and new buyers who came back afterwards.

    Purchases are reduced to one row per shopper, product and day before they
    meet the campaign plans, and then to one row per campaign and shopper.
    """
    promoted = campaigns.select("campaign_id", "start_date", "end_date", F.explode("product_ids").alias("product_id")).distinct()
    bought = purchases.where("customer_id IS NOT NULL AND number_of_items > 0").select("customer_id", "product_id", "sale_date").distinct()
    during = F.col("sale_date").between(F.col("start_date"), F.col("end_date"))
    shoppers = bought.join(promoted, "product_id").groupBy("campaign_id", "customer_id").agg(
        F.max(during.cast("int")).alias("_during"),
        F.max((F.col("sale_date") < F.col("start_date")).cast("int")).alias("_before"),
        F.max((F.col("sale_date") > F.col("end_date")).cast("int")).alias("_after"),
    )
    new = (F.col("_during") == 1) & (F.col("_before") == 0)
    counts = shoppers.groupBy("campaign_id").agg(
        F.count_if(F.col("_during") == 1).alias("buyers"), F.count_if(new).alias("new_buyers"),
        F.count_if(new & (F.col("_after") == 1)).alias("kept_buyers"),
    )
    every = campaigns.select("campaign_id").join(counts, "campaign_id", "left").fillna(0)
    return every.withColumn("retention", F.when(F.col("new_buyers") != 0, F.col("kept_buyers") / F.col("new_buyers")))
