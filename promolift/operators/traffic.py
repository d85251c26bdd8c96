"""Web-shop traffic: acquisition, product views, completed orders and attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolift.functions.columns import month_start, product_id_from_uri, ratio, split_part, utc_date

COMPLETE = "Complete"
PRODUCT_VIEW = "product"


def _in(day, start, end):
    return day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def user_acquisition(web_users: DataFrame, start, end) -> DataFrame:
    """Accounts created in ``[start, end]`` (UTC dates) with source, demographics and location."""
    day = utc_date("created_at")
    return web_users.where(F.col("created_at").isNotNull() & _in(day, start, end)).select(
        day.alias("traffic_day"), F.col("id").alias("user_id"), "traffic_source", "age", "gender",
        "country", "state", "city", "user_geom",
    )


def product_page_views(web_events: DataFrame, start, end) -> DataFrame:
    """Product page events in range with the product id read from the address, as text."""
    day = utc_date("created_at")
    return web_events.where((F.col("event_type") == PRODUCT_VIEW) & _in(day, start, end)).select(
        day.alias("event_day"), F.col("id").alias("event_id"), "user_id", "traffic_source", "event_type",
        "uri", split_part("uri", "/", 2).alias("product_id"),
    )


def completed_order_revenue(web_orders: DataFrame, web_order_items: DataFrame, start, end) -> DataFrame:
    """Completed-item revenue per (order day, product, user); each side filtered on its own date."""
    orders = web_orders.where(_in(utc_date("created_at"), start, end)).select(
        "order_id", "user_id", utc_date("created_at").alias("order_day")
    )
    items = web_order_items.where(
        (F.col("status") == COMPLETE) & _in(utc_date("created_at"), start, end)
    ).select(F.col("order_id").alias("_oid"), F.col("user_id").alias("_uid"), "product_id", "sale_price")
    joined = orders.join(
        items, (orders.order_id == items._oid) & (orders.user_id == items._uid), "left"
    )
    return joined.groupBy("order_day", "product_id", "user_id").agg(F.sum("sale_price").alias("revenue"))


def user_activity_trace(web_events: DataFrame, web_orders: DataFrame, web_order_items: DataFrame, user_id, product_id) -> DataFrame:
    """One user's events, items of one product and orders, in time order."""
    ev = web_events.where(F.col("user_id") == user_id).select(
        F.lit("event").alias("source"), F.col("id").alias("record_id"), "created_at",
        F.col("event_type").alias("detail"), "uri", F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("double").alias("sale_price"),
    )
    it = web_order_items.where((F.col("user_id") == user_id) & (F.col("product_id") == product_id)).select(
        F.lit("item").alias("source"), F.col("id").alias("record_id"), "created_at",
        F.col("status").alias("detail"), F.lit(None).cast("string").alias("uri"), "order_id", "sale_price",
    )
    od = web_orders.where(F.col("user_id") == user_id).select(
        F.lit("order").alias("source"), F.col("order_id").alias("record_id"), "created_at",
        F.col("status").alias("detail"), F.lit(None).cast("string").alias("uri"), "order_id",
        F.lit(None).cast("double").alias("sale_price"),
    )
    return ev.unionByName(it).unionByName(od).orderBy("created_at", "record_id")


def web_daily_traffic(web_users: DataFrame, web_events: DataFrame, web_order_items: DataFrame) -> DataFrame:
    """Events, visitors, sessions, product views, new accounts and completed revenue per (day, source).

    The three sources are pre-aggregated separately and stacked, then summed
    per key, which keeps null sources together without null-safe joins.
    """
    ev = web_events.groupBy(utc_date("created_at").alias("day"), "traffic_source").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("visitors"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.when(F.col("event_type") == PRODUCT_VIEW, F.lit(1))).alias("product_views"),
    )
    nu = web_users.groupBy(utc_date("created_at").alias("day"), "traffic_source").agg(
        F.count(F.lit(1)).alias("new_users")
    )
    per_user = (
        web_order_items.where(F.col("status") == COMPLETE)
        .groupBy(utc_date("created_at").alias("day"), "user_id")
        .agg(F.sum("sale_price").alias("_rev"))
    )
    sources = web_users.select(F.col("id").alias("user_id"), F.col("traffic_source").alias("_src"))
    rev = (
        per_user.join(sources, "user_id", "left")
        .groupBy("day", F.col("_src").alias("traffic_source"))
        .agg(F.sum("_rev").alias("completed_revenue"))
    )
    zero, zd = F.lit(0).cast("long"), F.lit(0.0)
    stacked = (
        ev.select("day", "traffic_source", "events", "visitors", "sessions", "product_views",
                  zero.alias("new_users"), zd.alias("completed_revenue"))
        .unionByName(nu.select("day", "traffic_source", zero.alias("events"), zero.alias("visitors"),
                               zero.alias("sessions"), zero.alias("product_views"), "new_users",
                               zd.alias("completed_revenue")))
        .unionByName(rev.select("day", "traffic_source", zero.alias("events"), zero.alias("visitors"),
                                zero.alias("sessions"), zero.alias("product_views"), zero.alias("new_users"),
                                F.coalesce("completed_revenue", zd).alias("completed_revenue")))
    )
    return stacked.groupBy("day", "traffic_source").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("events", "visitors", "sessions", "product_views", "new_users")],
        F.sum("completed_revenue").alias("completed_revenue"),
    )


def clean_product_views(web_events: DataFrame) -> DataFrame:
    """Product views whose address is exactly ``/product/<digits>``, with the numeric id and UTC month."""
    return web_events.where(F.col("event_type") == PRODUCT_VIEW).select(
        product_id_from_uri("uri").alias("product_id"), month_start(utc_date("created_at")).alias("month"),
        "user_id", "created_at", "traffic_source",
    ).where(F.col("product_id").isNotNull())


def product_view_conversion(products: DataFrame, web_events: DataFrame, web_order_items: DataFrame) -> DataFrame:
    """Views, viewers, completed units and revenue per catalogue product and month."""
    views = clean_product_views(web_events).groupBy("product_id", "month").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers")
    )
    items = (
        web_order_items.where(F.col("status") == COMPLETE)
        .groupBy("product_id", month_start(utc_date("created_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("units"), F.sum("sale_price").alias("_rev"))
    )
    catalogue = products.select("product_id").distinct()
    return (
        views.join(items, ["product_id", "month"], "full")
        .join(catalogue, "product_id", "left_semi")
        .select(
            "product_id", "month",
            F.coalesce("views", F.lit(0)).cast("long").alias("views"),
            F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers"),
            F.coalesce("units", F.lit(0)).cast("long").alias("units"),
            F.coalesce("_rev", F.lit(0.0)).alias("revenue"),
        )
        .withColumn("conversion", ratio("units", "views"))
    )


def web_sales_attribution(web_users: DataFrame, web_events: DataFrame, web_order_items: DataFrame) -> DataFrame:
    """Last-touch attribution of completed web revenue to traffic sources.

    Each completed item is credited to the traffic source of the buyer's
    latest page view of that product at or before the purchase; without such
    a view, to the source the buyer signed up through; with no known buyer,
    to an unknown source. The as-of step runs as a running ``last`` over each (user, product)
    timeline.
    """
    views = (
        clean_product_views(web_events)
        .where(F.col("user_id").isNotNull())
        .select("user_id", "product_id", F.col("created_at").alias("ts"), "traffic_source")
        .distinct()
        .select("user_id", "product_id", "ts", F.col("traffic_source").alias("_view_src"),
                F.lit(None).cast("double").alias("sale_price"), F.lit(None).cast("long").alias("order_id"),
                F.lit(0).alias("_is_item"))
    )
    items = web_order_items.where(F.col("status") == COMPLETE).select(
        "user_id", "product_id", F.col("created_at").alias("ts"), F.lit(None).cast("string").alias("_view_src"),
        "sale_price", "order_id", F.lit(1).alias("_is_item"),
    )
    timeline = Window.partitionBy("user_id", "product_id").orderBy("ts", "_is_item").rowsBetween(Window.unboundedPreceding, 0)
    credited = (
        views.unionByName(items)
        .withColumn("_last_view", F.last("_view_src", ignorenulls=True).over(timeline))
        .withColumn("_seen", F.max(F.when(F.col("_is_item") == 0, F.lit(1))).over(timeline))
        .where(F.col("_is_item") == 1)
    )
    signup = web_users.select(F.col("id").alias("user_id"), F.col("traffic_source").alias("_signup_src"))
    attributed = credited.join(signup, "user_id", "left").select(
        F.when(F.col("_seen") == 1, F.col("_last_view")).otherwise(F.col("_signup_src")).alias("traffic_source"),
        F.when(F.col("_seen") == 1, "product_view")
        .when(F.col("_signup_src").isNotNull(), "signup_source")
        .otherwise("unknown").alias("attribution"),
        "order_id", "sale_price",
    )
    return attributed.groupBy("traffic_source", "attribution").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("sale_price").alias("revenue"),
    )


def web_session_funnel(web_events: DataFrame) -> DataFrame:
    """Per day and traffic source: sessions, and how many viewed a product, then filled a cart, then purchased.

    A session belongs to the day and source of its first event. Steps follow
    the sequence numbers, whatever order the events arrived in. Each step is a
    minimum per session, so long sessions are reduced before the shuffle.
    """
    at = F.col("sequence_number")

    def first_after(event: str, step: str | None = None):
        hit = F.col("event_type") == event
        return F.min(F.when(hit & (at > F.col(step)) if step else hit, at))

    events = web_events.select("session_id", "sequence_number", "id", "event_type", utc_date("created_at").alias("day"), "traffic_source")
    start = events.groupBy("session_id").agg(
        F.min(F.struct("sequence_number", "id", "day", "traffic_source")).alias("_start"), first_after("product").alias("_viewed"),
    )
    later = events.where(F.col("event_type").isin("cart", "purchase"))
    carts = later.join(start, "session_id").groupBy("session_id").agg(first_after("cart", "_viewed").alias("_carted"))
    bought = later.join(carts, "session_id").groupBy("session_id").agg(first_after("purchase", "_carted").alias("_purchased"))
    steps = start.join(carts, "session_id", "left").join(bought, "session_id", "left")
    counts = steps.groupBy(F.col("_start.day").alias("day"), F.col("_start.traffic_source").alias("traffic_source")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count("_viewed").alias("viewed"),
        F.count("_carted").alias("carted"), F.count("_purchased").alias("purchased"),
    )
    return counts.withColumn("conversion", ratio("purchased", "sessions"))
