"""Web revenue shared among the traffic sources of whole journeys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SOLD, UNSOLD = "start", "sold", "unsold"


def _visits(web_events: DataFrame) -> DataFrame:
    """One row per session with a user: its first event."""
    first = F.min(F.struct("sequence_number", "id", "user_id", "created_at", "traffic_source")).alias("e")
    return web_events.groupBy("session_id").agg(first).select("e.*").where("user_id IS NOT NULL")


def _sales(web_orders: DataFrame, web_order_items: DataFrame) -> DataFrame:
    """Orders with completed items, worth what those items cost."""
    worth = web_order_items.where("status = 'Complete'").groupBy("order_id").agg(F.coalesce(F.sum("sale_price"), F.lit(0.0)).alias("worth"))
    return web_orders.where("user_id IS NOT NULL").select("order_id", "user_id", "created_at").join(worth, "order_id")


def journey_steps(web_events: DataFrame, web_orders: DataFrame, web_order_items: DataFrame) -> DataFrame:
    """Each visit and sale of a user with the source before it, and with whether anything follows.

    Users are looked at month by month, as one account may make a tenth of all
    events; each month also gets the last row before it and the first after it.
    """
    visits = _visits(web_events).select("user_id", F.struct(F.col("created_at").alias("at"), F.lit(0).alias("kind"), "id", F.col("traffic_source").alias("source")).alias("step"), F.lit(0.0).alias("worth"))
    sales = _sales(web_orders, web_order_items).select(
        "user_id", F.struct(F.col("created_at").alias("at"), F.lit(1).alias("kind"), F.col("order_id").alias("id"), F.lit(None).cast("string").alias("source")).alias("step"), "worth")
    rows = visits.union(sales).withColumn("month", F.trunc("step.at", "month"))
    months = rows.groupBy("user_id", "month").agg(F.min("step").alias("first"), F.max("step").alias("last"))
    by_month = Window.partitionBy("user_id").orderBy("month")
    borders = months.select("user_id", "month", F.lag("last").over(by_month).alias("earlier"), F.lead("first").over(by_month).alias("later"))
    within = Window.partitionBy("user_id", "month").orderBy("step")
    rows = rows.withColumn("before", F.lag("step").over(within)).withColumn("after", F.lead("step").over(within)).join(borders, ["user_id", "month"])
    return rows.select("step", "worth", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))


def chance_of_sale(steps: dict[tuple[str, str], int], removed: str | None = None) -> float:
    """The chance of getting from the start to a sale; every step into ``removed`` ends unsold."""
    places = sorted({a for a, _ in steps})
    at = {place: i for i, place in enumerate(places)}
    left = dict.fromkeys(places, 0)
    for (a, _), n in steps.items():
        left[a] += n
    moves, sold = np.eye(len(places)), np.zeros(len(places))
    for (a, b), n in steps.items():
        if b == SOLD:
            sold[at[a]] += n / left[a]
        elif b in at and b != removed:
            moves[at[a], at[b]] -= n / left[a]
    return float(np.linalg.solve(moves, sold)[at[START]])


def journey_source_credit(web_events: DataFrame, web_orders: DataFrame, web_order_items: DataFrame) -> DataFrame:
    """Per traffic source: visits, the share of sales lost without it, and the revenue credited for that.

    A user's visits up to a sale form a sold journey, those after the last sale
    an unsold one. At equal times visits come before sales, then lower ids first.
    Only the counts of steps between sources reach the driver.
    """
    spark = web_events.sparkSession
    steps = journey_steps(web_events, web_orders, web_order_items).persist()
    visit = F.col("step.kind") == 0
    begins = visit & (F.col("before").isNull() | (F.col("before.kind") == 1))
    # Sources keep a mark, so that none can be mistaken for the start or an end.
    def name(column: Column) -> Column:
        return F.concat(F.lit("/"), F.coalesce(column, F.lit("")))

    target = F.when(F.col("after").isNull(), UNSOLD).when(F.col("after.kind") == 1, SOLD).otherwise(name(F.col("after.source")))
    moves = steps.where(visit).select(name(F.col("step.source")).alias("a"), target.alias("b")).union(
        steps.where(begins).select(F.lit(START).alias("a"), name(F.col("step.source")).alias("b")))
    counts = {(r.a, r.b): r.n for r in moves.groupBy("a", "b").agg(F.count("*").alias("n")).collect()}
    worth = steps.where((F.col("step.kind") == 1) & (F.col("before.kind") == 0)).agg(F.sum("worth")).first()[0]
    steps.unpersist()
    sources = sorted({a for a, _ in counts if a != START})
    effects = [None] * len(sources)
    if worth is not None:
        every = chance_of_sale(counts)
        effects = [1 - chance_of_sale(counts, s) / every for s in sources]
    rows = [
        (s[1:], sum(n for (a, _), n in counts.items() if a == s), e, None if e is None else worth * e / sum(effects)) for s, e in zip(sources, effects)
    ]
    return spark.createDataFrame(rows, "traffic_source string, visits long, removal_effect double, revenue double")
