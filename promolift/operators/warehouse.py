"""Daily summary layer: sales detail, campaign cost and the dense product-day table.

All operators are pure ``DataFrame -> DataFrame`` functions over a day range and
keep ``date`` in every grouping key, so a range build is one Spark plan (not a
loop over days) and equals the union of its single-day builds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.operators.ingest import PURCHASE_COLUMNS

SALES_KEYS = ["sale_date", "product_id", "customer_id", "store_id", "order_id", "purchase_type"]

SALES_DETAIL_COLUMNS = [
    "date", "product_id", "purchase_type", "product_name", "category", "brand", "order_id",
    "number_of_items", "retail_price", "retail_cost", "total_price", "total_cost", "customer_id",
    "home_address", "customer_long", "customer_lat", "email", "age", "gender",
    "account_created_date", "is_vip_membership", "family_size", "occupation",
    "annual_salary_estimate", "ad_group", "store_id", "store_name", "store_address", "city",
    "province", "store_lat", "store_long", "city_population", "city_lat", "city_long",
]

# Offline spend activities, as written in the spend log, and the cost column each feeds.
OFFLINE_ACTIVITIES = {
    "cost_in_store": "In-store Setup",
    "cost_flyer": "Flyer Launch",
    "cost_community": "Local Community Events",
    "cost_loyalty": "Loyalty Program",
    "cost_push": "Digital Push",
}
OFFLINE_COSTS = list(OFFLINE_ACTIVITIES)

# Online ad channels, as written in the placements feed, and their column suffix.
AD_CHANNELS = {
    "search": "online-search",
    "display": "online-displays",
    "event": "online-event",
    "retargeting": "retargeting-ads",
    "email": "email-ads",
}
AD_MEASURES = {"cost": "double", "impressions": "long", "clicks": "long", "conversions": "long"}
AD_METRIC_COLUMNS = [
    f"{m}_ad_{suffix}" for m in AD_MEASURES for suffix in ["total", *AD_CHANNELS]
]

CAMPAIGN_COLUMNS = [
    "campaign_id", "campaign_name", "campaign_type", "start_date", "end_date",
    "estimated_budget", "approved_budget", "real_spent_budget", "discount",
    "estimated_sales_increase", "count_product",
]

CAMPAIGN_COST_COLUMNS = [
    "date", "campaign_id", "product_id", "campaign_name", "campaign_type", "start_date",
    "end_date", "estimated_budget", "approved_budget", "real_spent_budget", "discount",
    "estimated_sales_increase", "count_product", "agency_or_specialist", *OFFLINE_COSTS,
    "ad_group", *AD_METRIC_COLUMNS,
]

PRODUCT_DAY_SALES_COLUMNS = [
    "date", "product_id", "purchase_type", "product_name", "category", "brand",
    "number_of_items", "retail_price", "retail_cost", "total_price", "total_cost",
]

PRODUCT_DAY_COST_COLUMNS = ["date", "product_id", *CAMPAIGN_COLUMNS, *OFFLINE_COSTS, *AD_METRIC_COLUMNS]

PRODUCT_DAILY_COLUMNS = [
    "date", "product_id", "purchase_type", "product_name", "category", "brand",
    "number_of_items", "retail_price", "retail_cost", "total_price", "total_cost",
    *CAMPAIGN_COLUMNS, *OFFLINE_COSTS, *AD_METRIC_COLUMNS,
    "retail_discount_price", "total_discount_price",
]


def _d(value) -> Column:
    return F.lit(value).cast("date")


def in_range(col: str, start=None, end=None) -> Column:
    """Inclusive date-range predicate; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= _d(start))
    if end is not None:
        cond = cond & (F.col(col) <= _d(end))
    return cond


# --------------------------------------------------------------------------- sales


# A task keeps its till lines in memory several times, in about 1 kB a line.
LINES_PER_TASK = 200_000


def line_tasks(purchases: DataFrame, start=None, end=None) -> int:
    """Number of tasks for the till lines of a range. It grows with them, so that the memory of one task does not."""
    return 1 + purchases.where(in_range("sale_date", start, end)).count() // LINES_PER_TASK


def summed_lines(purchases: DataFrame, start=None, end=None, tasks: int | None = None) -> DataFrame:
    """Distinct till lines with quantities summed per (day, product, shopper, store, order, channel)."""
    lines = purchases.where(in_range("sale_date", start, end)).select(*PURCHASE_COLUMNS)
    tasks = tasks or line_tasks(purchases, start, end)
    # One shuffle on the six grouping keys serves both the duplicate removal
    # (a finer key) and the quantity sum.
    return (
        lines.repartition(tasks, *SALES_KEYS)
        .dropDuplicates(PURCHASE_COLUMNS)
        .groupBy(*SALES_KEYS)
        .agg(F.sum("number_of_items").alias("number_of_items"))
    )


def product_sales_lines(purchases: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """The product and quantity columns of the sales detail, without the shopper and store lookups.

    Same rows as :func:`sales_detail` for these columns; jobs that roll sales
    up to products use it so no shuffle join with the shopper table is paid.
    """
    summed = summed_lines(purchases, start, end)
    prod = products.select(
        F.col("product_id").alias("_pid"), "product_name", "category", "brand", "retail_price",
        F.col("cost").alias("retail_cost"),
    )
    return summed.join(prod, summed.product_id == prod._pid, "left").select(
        F.col("sale_date").alias("date"), "product_id", "purchase_type", "product_name", "category", "brand",
        "order_id", "number_of_items", "retail_price", "retail_cost",
        (F.col("number_of_items") * F.col("retail_price")).alias("total_price"),
        (F.col("number_of_items") * F.col("retail_cost")).alias("total_cost"),
        "customer_id", "store_id",
    )


# Shopper attributes carried by the sales detail, with the types they have in the shopper table.
SHOPPER_ATTRIBUTES = {
    "home_address": "string", "customer_long": "double", "customer_lat": "double", "email": "string",
    "age": "bigint", "gender": "string", "account_created_date": "date", "is_vip_membership": "bigint",
    "family_size": "bigint", "occupation": "string", "annual_salary_estimate": "bigint",
    "ad_group": "bigint",
}


def sales_detail(
    purchases: DataFrame,
    products: DataFrame,
    shoppers: DataFrame | None,
    stores: DataFrame,
    cities: DataFrame,
    start=None,
    end=None,
    by_day: bool = False,
) -> DataFrame:
    """Till quantities per (day, product, shopper, store, order, channel) with dimension attributes.

    Identical till lines count once; quantities are summed per key with nulls
    grouping together, before any lookup. The lookups carry no join hints:
    the product, store and city catalogues are small and fall under Spark's
    size-checked broadcast threshold, while the shopper table grows with the
    data and is joined by shuffle beyond it (adaptive execution splits a hot
    key such as guest lines). Shoppers come first, while the rows are short.
    Unmatched keys keep the row with null attributes.

    ``by_day`` deals the rows out by ranges of day and product, ready to be
    written by day. The store list is then sent to every task, so that its
    columns are added after the rows have moved for the last time.
    """
    tasks = line_tasks(purchases, start, end)
    summed = summed_lines(purchases, start, end, tasks)
    prod = products.select(
        F.col("product_id").alias("_pid"), "product_name", "category", "brand", "retail_price",
        F.col("cost").alias("retail_cost"),
    )
    store_dim = (
        stores.alias("s")
        .join(cities.alias("c"), F.col("s.city") == F.col("c.city"), "left")
        .select(
            F.col("s.store_id").alias("_sid"), "s.store_name", F.col("s.address").alias("store_address"),
            F.col("s.city").alias("city"), "s.province", F.col("s.lat").alias("store_lat"),
            F.col("s.long").alias("store_long"), F.col("s.population").alias("city_population"),
            F.col("c.lat").alias("city_lat"), F.col("c.long").alias("city_long"),
        )
    )
    if shoppers is not None:
        shop = shoppers.select(
            F.col("customer_id").alias("_cid"), "home_address", F.col("longitude").alias("customer_long"),
            F.col("latitude").alias("customer_lat"), "email", "age", "gender", "account_created_date",
            "is_vip_membership", "family_size", "occupation", "annual_salary_estimate", "ad_group",
        )
        joined = summed.join(shop, summed.customer_id == shop._cid, "left").drop("_cid")
    else:
        # Rollups that never read shopper attributes skip the shopper join.
        joined = summed.select("*", *[F.lit(None).cast(t).alias(c) for c, t in SHOPPER_ATTRIBUTES.items()])
    joined = joined.join(prod, joined.product_id == prod._pid, "left").drop("_pid")
    if by_day:
        joined = joined.repartitionByRange(tasks, "sale_date", "product_id")
        store_dim = F.broadcast(store_dim)
    joined = joined.join(store_dim, joined.store_id == store_dim._sid, "left")
    return joined.select(
        F.col("sale_date").alias("date"), "product_id", "purchase_type", "product_name", "category",
        "brand", "order_id", "number_of_items", "retail_price", "retail_cost",
        (F.col("number_of_items") * F.col("retail_price")).alias("total_price"),
        (F.col("number_of_items") * F.col("retail_cost")).alias("total_cost"),
        "customer_id", "home_address", "customer_long", "customer_lat", "email", "age", "gender",
        "account_created_date", "is_vip_membership", "family_size", "occupation",
        "annual_salary_estimate", "ad_group", "store_id", "store_name", "store_address", "city",
        "province", "store_lat", "store_long", "city_population", "city_lat", "city_long",
    )


def product_day_sales(sales_detail_df: DataFrame, start=None, end=None) -> DataFrame:
    """Sales per (day, product, channel): summed quantities and totals, plain-average unit prices."""
    return (
        sales_detail_df.where(in_range("date", start, end))
        .groupBy("date", "product_id", "purchase_type", "product_name", "category", "brand")
        .agg(
            F.sum("number_of_items").alias("number_of_items"),
            F.avg("retail_price").alias("retail_price"),
            F.avg("retail_cost").alias("retail_cost"),
            F.sum("total_price").alias("total_price"),
            F.sum("total_cost").alias("total_cost"),
        )
        .select(*PRODUCT_DAY_SALES_COLUMNS)
    )


# --------------------------------------------------------------------------- campaign cost


def active_campaigns(campaign_products_df: DataFrame, start, end) -> DataFrame:
    """Campaign-product rows live on each day of ``[start, end]`` with the campaign's product count.

    Each row's own interval is clipped to the range and exploded, so only live
    days are generated (no join against a calendar). A few plans make many such
    days, so these are dealt over tasks by their number.
    """
    counts = campaign_products_df.groupBy("campaign_id").agg(
        F.count_distinct("product_id").cast("long").alias("count_product")
    )
    lo = F.greatest(F.col("start_date"), _d(start))
    hi = F.least(F.col("end_date"), _d(end))
    live = campaign_products_df.where((F.col("start_date") <= _d(end)) & (F.col("end_date") >= _d(start)))
    days = live.agg(F.sum(F.size(F.sequence(lo, hi)))).first()[0] or 0
    return (
        live.join(counts, "campaign_id", "left")
        .select("*", F.explode(F.sequence(lo, hi)).alias("date"))
        .repartition(1 + days // LINES_PER_TASK, "date", "campaign_id", "product_id")
        .select(
            "date", "campaign_id", "product_id", "campaign_name", "campaign_type", "start_date",
            "end_date", "estimated_budget", "approved_budget", "real_spent_budget", "discount",
            "estimated_sales_increase", "count_product",
        )
    )


def allocate_budget(budget_rows_df: DataFrame, start=None, end=None, exact: bool = False) -> DataFrame:
    """Offline spend per (day, campaign, agency, product).

    Default: ``sum(spent of activity x) / avg(product_list_len)`` over the
    group, the list-length average taken over every activity of the group,
    which need not conserve spend. ``exact=True`` divides each row by its own
    list length before summing, so each activity's spend is conserved.
    """
    rows = budget_rows_df.where(in_range("date", start, end))
    keys = ["date", "campaign_id", "agency_or_specialist", "product_id"]
    if exact:
        share = F.col("spent") / F.col("product_list_len")
        aggs = [
            F.coalesce(
                F.sum(F.when((F.col("activity") == label) & (F.col("product_list_len") != 0), share)),
                F.lit(0.0),
            ).alias(name)
            for name, label in OFFLINE_ACTIVITIES.items()
        ]
        return rows.groupBy(*keys).agg(*aggs).select(*keys, *OFFLINE_COSTS)
    aggs = [
        F.coalesce(F.sum(F.when(F.col("activity") == label, F.col("spent"))), F.lit(0)).alias(f"_{name}")
        for name, label in OFFLINE_ACTIVITIES.items()
    ]
    aggs.append(F.avg("product_list_len").alias("_avg_len"))
    divided = [
        F.when(F.col("_avg_len") != 0, F.col(f"_{name}") / F.col("_avg_len")).alias(name)
        for name in OFFLINE_COSTS
    ]
    return rows.groupBy(*keys).agg(*aggs).select(*keys, *divided)


def ad_channel_metrics(ads: DataFrame, start=None, end=None, keys=None) -> DataFrame:
    """Ad cost, impressions, clicks and conversions in total and per channel.

    Identical placements count once. Channel sums follow ``SUM(IF(type = ch, m, 0))``;
    unlisted channels count in the total only.
    """
    keys = keys or ["date", "campaign_id", "ad_group", "product_id", "agency_or_specialist"]
    rows = ads.where(in_range("date", start, end)).dropDuplicates()
    aggs = []
    for m, typ in AD_MEASURES.items():
        zero = F.lit(0.0) if typ == "double" else F.lit(0)
        aggs.append(F.sum(m).cast(typ).alias(f"{m}_ad_total"))
        for suffix, label in AD_CHANNELS.items():
            aggs.append(
                F.sum(F.when(F.col("ads_campaign_type") == label, F.col(m)).otherwise(zero))
                .cast(typ)
                .alias(f"{m}_ad_{suffix}")
            )
    return rows.groupBy(*keys).agg(*aggs).select(*keys, *AD_METRIC_COLUMNS)


def join_campaign_costs(live: DataFrame, budget: DataFrame, ads: DataFrame, keys: list[str]) -> DataFrame:
    """Live campaign-products, their offline costs and then their ads.

    ``keys`` are the shared keys besides campaign and product (``["date"]`` for
    the daily table). Ads join on the agency of the matched budget row with
    plain equality, so ads attach only where a budget row matched. They meet the
    budget rows first, so that the longer campaign rows move only once.
    """
    on = [*keys, "campaign_id", "product_id"]
    spend = budget.join(ads, [*on, "agency_or_specialist"], "left")
    out = live.join(spend, on, "left")
    return out.select(
        *on, "campaign_name", "campaign_type", "start_date", "end_date", "estimated_budget",
        "approved_budget", "real_spent_budget", "discount", "estimated_sales_increase",
        "count_product", "agency_or_specialist", *OFFLINE_COSTS, "ad_group", *AD_METRIC_COLUMNS,
    )


def campaign_cost(
    campaign_products_df: DataFrame,
    budget_rows_df: DataFrame,
    ads: DataFrame,
    start,
    end,
) -> DataFrame:
    """Each live campaign-product per day with allocated offline spend and online ad measures."""
    live = active_campaigns(campaign_products_df, start, end)
    budget = allocate_budget(budget_rows_df, start, end)
    ad = ad_channel_metrics(ads, start, end)
    return join_campaign_costs(live, budget, ad, ["date"]).select(*CAMPAIGN_COST_COLUMNS)


def campaign_cost_trailing(
    campaign_products_df: DataFrame,
    budget_rows_df: DataFrame,
    ads: DataFrame,
    as_of: DataFrame,
    lookback_days: int = 7,
) -> DataFrame:
    """Campaign cost summed over ``[as_of - lookback, as_of]`` for each date in ``as_of``.

    ``as_of`` is a small DataFrame with one ``date`` column, so many report
    dates are measured in one plan. Campaign-products count when their
    interval contains either end of the window (a campaign lying strictly
    inside it is left out); rows are dated ``as_of``.
    """
    ends = as_of.select(F.col("date").cast("date").alias("date")).distinct().withColumn("_lo", F.date_sub("date", lookback_days))
    days = ends.select("date", F.explode(F.sequence("_lo", "date")).alias("_day"))
    edges = ends.select("date", F.explode(F.array("_lo", "date")).alias("_day"))
    cp = campaign_products_df
    intervals = cp.where("start_date <= end_date").select("start_date", "end_date").distinct()
    intervals = intervals.withColumn("_day", F.explode(F.sequence("start_date", "end_date")))
    live = cp.join(intervals.join(edges, "_day").drop("_day").distinct(), ["start_date", "end_date"])
    counts = cp.groupBy("campaign_id").agg(F.count_distinct("product_id").cast("long").alias("count_product"))
    live = live.join(counts, "campaign_id", "left")

    wanted = days.select(F.col("_day").alias("date")).distinct()
    budget = (
        allocate_budget(budget_rows_df.join(wanted, "date", "left_semi")).withColumnRenamed("date", "_day")
        .join(days, "_day")
        .groupBy("date", "campaign_id", "agency_or_specialist", "product_id")
        .agg(*[F.sum(c).alias(c) for c in OFFLINE_COSTS])
    )
    ad = (
        ad_channel_metrics(ads.join(wanted, "date", "left_semi")).withColumnRenamed("date", "_day")
        .join(days, "_day")
        .groupBy("date", "campaign_id", "ad_group", "product_id", "agency_or_specialist")
        .agg(*[F.sum(c).alias(c) for c in AD_METRIC_COLUMNS])
    )
    return join_campaign_costs(live, budget, ad, ["date"]).select(*CAMPAIGN_COST_COLUMNS)


def product_day_costs(campaign_cost_df: DataFrame, start=None, end=None) -> DataFrame:
    """Campaign costs per (day, product, campaign), summed over agencies and ad groups."""
    measures = [*OFFLINE_COSTS, *AD_METRIC_COLUMNS]
    return (
        campaign_cost_df.where(in_range("date", start, end))
        .groupBy("date", "product_id", *CAMPAIGN_COLUMNS)
        .agg(*[F.sum(c).alias(c) for c in measures])
        .select(*PRODUCT_DAY_COST_COLUMNS)
    )


# --------------------------------------------------------------------------- product daily


def spread(rows: DataFrame) -> DataFrame:
    """Deal a small table over as many tasks as a shuffle has, before each row is expanded many times."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *rows.columns[:1])


def day_spine(products: DataFrame, days: list[tuple]) -> DataFrame:
    """Every catalogue product on every day of the given inclusive ranges.

    ``days`` is a short list of ``(start, end)`` pairs (one per report window,
    or one for a backfill); each product row explodes the union of those
    ranges, so the dense grid is generated in place without a join.
    """
    seqs = [F.sequence(_d(lo), _d(hi)) for lo, hi in days]
    dates = seqs[0] if len(seqs) == 1 else F.array_distinct(F.flatten(F.array(*seqs)))
    return spread(products).select(
        "product_id", "product_name", "category", "brand",
        F.col("retail_price").alias("_list_price"), F.col("cost").alias("_list_cost"),
        F.explode(dates).alias("date"),
    )


def product_daily(
    products: DataFrame,
    sales_detail_df: DataFrame,
    campaign_cost_df: DataFrame,
    days: list[tuple],
) -> DataFrame:
    """Dense product-day table: every catalogue product on every requested day.

    Each day's sales rows per channel pair with its campaign cost rows; a
    missing side gives one all-null row. Unsold product-days show zero
    totals, list prices and a null channel. Discounted prices are null
    outside a campaign.
    """
    in_days = F.lit(False)
    for lo, hi in days:
        in_days = in_days | F.col("date").between(_d(lo), _d(hi))
    sales = (
        product_day_sales(sales_detail_df.where(in_days))
        .drop("product_name", "category", "brand")
        .withColumn("_sold", F.lit(True))
    )
    costs = product_day_costs(campaign_cost_df.where(in_days))
    # The grid grows with catalogue and days, and its tasks with it, so that the memory of one task does not.
    cells = products.count() * sum((hi - lo).days + 1 for lo, hi in days)
    spine = day_spine(products, days).repartition(1 + cells // LINES_PER_TASK, "date", "product_id")
    joined = spine.join(sales, ["date", "product_id"], "left").join(costs, ["date", "product_id"], "left")
    sold = F.col("_sold").isNotNull()
    out = joined.select(
        "date", "product_id", "purchase_type", "product_name", "category", "brand",
        F.when(sold, F.col("number_of_items")).otherwise(F.lit(0)).alias("number_of_items"),
        F.when(sold, F.col("retail_price")).otherwise(F.col("_list_price")).alias("retail_price"),
        F.when(sold, F.col("retail_cost")).otherwise(F.col("_list_cost")).alias("retail_cost"),
        F.when(sold, F.col("total_price")).otherwise(F.lit(0.0)).alias("total_price"),
        F.when(sold, F.col("total_cost")).otherwise(F.lit(0.0)).alias("total_cost"),
        *CAMPAIGN_COLUMNS, *OFFLINE_COSTS, *AD_METRIC_COLUMNS,
    )
    return out.select(
        *[c for c in PRODUCT_DAILY_COLUMNS if c not in ("retail_discount_price", "total_discount_price")],
        (F.col("retail_price") * (1 - F.col("discount"))).alias("retail_discount_price"),
        (F.col("total_price") * (1 - F.col("discount"))).alias("total_discount_price"),
    )
