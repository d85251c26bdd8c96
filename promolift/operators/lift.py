"""Lift of promoted products against a control group, and how certain a campaign's lift is."""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolift.operators.campaigns import RC, WINDOW_LEN, campaign_windows, window_days

CONTROLS = 5
# Catalogue products that one task compares with a campaign's promoted products.
CONTROL_BLOCK = 5_000
# Days before a campaign from which its usual sales are learnt: twelve weeks.
HISTORY = 84
# The 2.5 % quantile of the normal distribution, with the sign of the upper bound.
NORMAL = 1.959963984540054


def _promoted(campaigns: DataFrame) -> DataFrame:
    """Each campaign's products once, with the highest discount that the plan pairs with them."""
    pairs = campaigns.select("campaign_id", F.inline(F.arrays_zip("product_ids", "discounts")))
    pairs = pairs.where("product_ids IS NOT NULL").groupBy("campaign_id", F.col("product_ids").alias("product_id"))
    return pairs.agg(F.coalesce(F.max("discounts"), F.lit(0.0)).alias("discount"))


def _in_store(purchases: DataFrame, windows: DataFrame) -> DataFrame:
    """Distinct in-store till lines of the days between the first and the last window."""
    span = windows.agg(F.min("baseline_start"), F.max("post_end")).first()
    lines = purchases.where(F.col("sale_date").between(F.lit(span[0]), F.lit(span[1])))
    return lines.where(F.col("purchase_type") == "instore")


def series(rows: pa.Table, days: int) -> np.ndarray:
    """Units sold up to each day of the window, one row per product; ``sales`` lists (day, units)."""
    out = np.zeros((len(rows), days), np.int64)
    for row, sales in zip(out, rows.column("sales").to_pylist()):
        for sale in sales or ():
            row[sale["day"]] += sale["units"]
    return out.cumsum(axis=1)


def nearest(controls: pa.Table, promoted: pa.Table) -> pa.Table:
    """For each promoted product, the controls whose sales ran closest to its own, and their distance."""
    found = []
    if len(controls) and len(promoted):
        days = promoted.column("days")[0].as_py()
        ids, sold = controls.column("product_id").to_numpy(), series(controls, days)
        for campaign, product, own in zip(promoted.column("campaign_id").to_pylist(), promoted.column("product_id").to_pylist(), series(promoted, days)):
            distance = ((sold - own) ** 2).sum(axis=1)
            found += [(campaign, product, int(ids[i]), int(distance[i])) for i in np.lexsort((ids, distance))[:CONTROLS]]
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)], ["campaign_id", "product_id", "control_id", "distance"])


def matched_product_lift(purchases: DataFrame, campaigns: DataFrame, products: DataFrame, window_len: int = WINDOW_LEN) -> DataFrame:
    """Units that each promoted product gained over what similar products without a campaign did.

    Controls are catalogue products that no campaign promotes in the measured
    windows. The nearest five by sales over the baseline count, by the squared
    distance of their running totals, then by id. A promoted product's expected
    units are its baseline units, changed as the controls' units changed.
    """
    windows = campaign_windows(campaigns, window_len)
    promoted = _promoted(campaigns).drop("discount")
    lines = _in_store(purchases, windows).dropDuplicates()
    units = lines.groupBy("product_id", F.col("sale_date").alias("date")).agg(F.coalesce(F.sum("number_of_items"), F.lit(0)).alias("units"))
    sold = units.join(window_days(windows, "baseline", "post").withColumnRenamed(RC, "campaign_id"), "date")
    sold = sold.join(windows.select("campaign_id", "baseline_start"), "campaign_id")
    sold = sold.groupBy("campaign_id", "product_id").agg(
        F.coalesce(F.sum(F.when(F.col("period") == "baseline", F.col("units"))), F.lit(0)).alias("baseline_units"),
        F.coalesce(F.sum(F.when(F.col("period") == "post", F.col("units"))), F.lit(0)).alias("post_units"),
        F.collect_list(F.when(F.col("period") == "baseline", F.struct(F.datediff("date", "baseline_start").alias("day"), "units"))).alias("sales"),
    )

    # One row per campaign plan: a short list, not data.
    every = [r[0] for r in windows.select("campaign_id").collect()]
    plans = campaigns.select(F.col("campaign_id").alias("other"), "start_date", "end_date").join(promoted.withColumnRenamed("campaign_id", "other"), "other")
    meets = (F.col("start_date") <= F.col("post_end")) & (F.col("end_date") >= F.col("baseline_start"))
    taken = windows.join(plans, meets).select("campaign_id", "product_id").distinct()
    controls = products.select("product_id", F.explode(F.array(*map(F.lit, every)).cast("array<long>")).alias("campaign_id"))
    controls = controls.join(taken, ["campaign_id", "product_id"], "left_anti").join(sold, ["campaign_id", "product_id"], "left")
    blocks = max(1, -(-products.count() // CONTROL_BLOCK))
    controls = controls.withColumn("block", F.pmod(F.xxhash64("product_id"), F.lit(blocks)))
    measured = promoted.join(sold, ["campaign_id", "product_id"], "left").fillna(0, ["baseline_units", "post_units"])
    length = windows.select("campaign_id", F.datediff("baseline_end", "baseline_start").alias("days")).withColumn("days", F.col("days") + 1)
    asked = measured.join(length, "campaign_id").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    # Both sides stem from the same sales; new column names keep them apart.
    columns = ["campaign_id", "block", "product_id", "sales", "days"]
    asked = asked.select(columns).toDF(*columns)
    near = controls.select(columns[:-1]).groupBy("campaign_id", "block").cogroup(asked.groupBy("campaign_id", "block"))
    near = near.applyInArrow(nearest, "campaign_id long, product_id long, control_id long, distance long")
    order = Window.partitionBy("campaign_id", "product_id").orderBy("distance", "control_id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= CONTROLS)
    theirs = sold.select("campaign_id", F.col("product_id").alias("control_id"), F.col("baseline_units").alias("_baseline"), F.col("post_units").alias("_post"))
    group = near.join(theirs, ["campaign_id", "control_id"], "left").groupBy("campaign_id", "product_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "control_id"))).getField("control_id").alias("control_ids"),
        F.sum("_baseline").alias("control_baseline"), F.sum("_post").alias("control_post"),
    )
    expected = F.when(F.col("control_baseline") > 0, F.col("baseline_units").cast("double") * F.col("control_post") / F.col("control_baseline"))
    return (
        measured.drop("sales").join(group, ["campaign_id", "product_id"], "left").fillna(0, ["control_baseline", "control_post"])
        .withColumn("control_ids", F.coalesce("control_ids", F.array().cast("array<long>")))
        .withColumn("expected_units", expected).withColumn("lift_units", F.col("post_units") - F.col("expected_units"))
        .select("campaign_id", "product_id", "control_ids", "baseline_units", "post_units", "control_baseline", "control_post", "expected_units", "lift_units")
    )


def discount_response(purchases: DataFrame, campaigns: DataFrame, products: DataFrame, window_len: int = WINDOW_LEN) -> DataFrame:
    """What products sold in stores at each discount of a campaign, and whether the extra sales paid for it.

    One row per campaign and discount, 0 where the plan names none; a product
    that a plan lists twice has its highest discount. Units and margins are per
    day, over the baseline at list price and over the campaign at the discounted
    price. Products without a price or cost count as units only, and products
    missing from the catalogue not at all. ``extra_share`` is null if nothing was
    sold before.
    """
    windows = campaign_windows(campaigns, window_len).select("campaign_id", "campaign_length", "baseline_start", "campaign_start", "campaign_end", "post_end")
    offers = _promoted(campaigns).join(products.select("product_id", "retail_price", "cost"), "product_id").join(windows, "campaign_id")
    lines = _in_store(purchases, windows).join(offers.select("product_id").distinct(), "product_id", "left_semi").dropDuplicates()
    daily = lines.groupBy("product_id", "sale_date").agg(F.sum("number_of_items").alias("units"))
    during = F.col("sale_date") >= F.col("campaign_start")
    sold = daily.join(offers, "product_id").where("sale_date BETWEEN baseline_start AND campaign_end").groupBy("campaign_id", "product_id").agg(
        F.sum(F.when(~during, F.col("units"))).alias("before"), F.sum(F.when(during, F.col("units"))).alias("during"),
    )
    rows = offers.join(sold, ["campaign_id", "product_id"], "left").fillna(0, ["before", "during"])
    before, during = F.col("before") / (F.col("campaign_length") + window_len), F.col("during") / F.col("campaign_length")
    return rows.groupBy("campaign_id", "discount").agg(
        F.count("*").alias("products"), F.sum(before).alias("units_before"), F.sum(during).alias("units_during"),
        F.when(F.sum("before") > 0, F.sum(during) / F.sum(before) - 1).alias("extra_share"),
        F.coalesce(F.sum(before * (F.col("retail_price") - F.col("cost"))), F.lit(0.0)).alias("margin_before"),
        F.coalesce(F.sum(during * (F.col("retail_price") * (1 - F.col("discount")) - F.col("cost"))), F.lit(0.0)).alias("margin_during"),
    )


def campaign_lift_interval(purchases: DataFrame, campaigns: DataFrame, products: DataFrame, window_len: int = WINDOW_LEN) -> DataFrame:
    """Daily in-store revenue that each campaign's products gained, with a 95 % interval over its baskets.

    The interval is what redrawing all baskets of both windows with replacement
    would give in the limit. It needs no draws: a sum of independent draws is
    described by the sums of the first four powers of the baskets' values, from
    which the Cornish-Fisher expansion gives its quantiles. Sales in the campaign
    count at the discounted price. Bounds are rounded to six decimals, as sums
    of doubles depend on the order of rows.
    """
    windows = campaign_windows(campaigns, window_len).where("campaign_start <= campaign_end")
    span = windows.agg(F.min("baseline_start"), F.max("post_end")).first()
    days = window_days(windows, "baseline", "post").select(F.col(RC).alias("campaign_id"), F.col("date").alias("sale_date"))
    orders = purchases.where(F.col("sale_date").between(F.lit(span[0]), F.lit(span[1]))).select("sale_date", "order_id").distinct()
    drawn = orders.groupBy("sale_date").agg(F.count("*").alias("n")).join(days, "sale_date").groupBy("campaign_id").agg(F.sum("n").alias("n"))

    plans = _promoted(campaigns).join(windows, "campaign_id").join(products.select("product_id", "retail_price"), "product_id", "left")
    lines = _in_store(purchases, windows).join(plans, "product_id").where("sale_date BETWEEN baseline_start AND post_end")
    lines = lines.dropDuplicates(["campaign_id", *purchases.columns])
    price = F.col("retail_price") * F.when(F.col("sale_date").between(F.col("campaign_start"), F.col("campaign_end")), 1 - F.col("discount")).otherwise(1.0)
    share = F.when(F.col("sale_date") < F.col("campaign_start"), -1 / (F.datediff("baseline_end", "baseline_start") + 1)).otherwise(
        1 / (F.datediff("post_end", "post_start") + 1))
    value = F.coalesce(F.col("number_of_items") * price, F.lit(0.0)) * share
    baskets = lines.groupBy("campaign_id", "sale_date", "order_id").agg(F.sum(value).alias("v"))
    sums = baskets.groupBy("campaign_id").agg(F.count("*").alias("baskets"), *[F.sum(F.pow("v", F.lit(k))).alias(f"s{k}") for k in (1, 2, 3, 4)])
    rows = sums.join(drawn, "campaign_id").selectExpr("campaign_id", "baskets", "n", "s1", "s1 / n AS m1", "s2 / n AS m2", "s3 / n AS m3", "s4 / n AS m4")
    rows = rows.selectExpr(
        "*", "greatest(m2 - m1 * m1, 0D) AS var", "m3 - 3 * m1 * m2 + 2 * pow(m1, 3) AS c3", "m4 - 4 * m1 * m3 + 6 * m1 * m1 * m2 - 3 * pow(m1, 4) AS c4",
    ).selectExpr("*", "IF(var > 0, c3 / pow(var, 1.5) / sqrt(n), 0D) AS skew", "IF(var > 0, (c4 / (var * var) - 3) / n, 0D) AS tail")

    def bound(z: float) -> str:
        quantile = f"({z} + {(z**2 - 1) / 6} * skew + {(z**3 - 3 * z) / 24} * tail - {(2 * z**3 - 5 * z) / 36} * skew * skew)"
        return f"round(s1 + sqrt(n * var) * {quantile}, 6)"

    rows = rows.selectExpr("campaign_id", "baskets", "s1 AS daily_lift", f"{bound(-NORMAL)} AS a", f"{bound(NORMAL)} AS b")
    rows = rows.selectExpr("campaign_id", "baskets", "daily_lift", "least(a, b) AS low", "greatest(a, b) AS high")
    return campaigns.select("campaign_id").join(rows, "campaign_id", "left").fillna(0)


def calendar_weights(windows: DataFrame, holidays: DataFrame, first: _dt.date, last: _dt.date, history: int = HISTORY) -> DataFrame:
    """What each day before a campaign counts for in the sales to expect during its post window.

    The least-squares fit of a level per weekday and one holiday effect is linear
    in the sales, and all products of a campaign share its days. So the units to
    expect over the whole window are one weighted sum of earlier days' units.
    ``surplus`` is a day's holiday flag less its weekday's usual one, and
    ``surplus_squares`` the sum of its squares over the history.
    """
    days = windows.select("campaign_id", "campaign_start", F.greatest(F.date_sub("campaign_start", history), F.lit(first)).alias("lo"), F.least("post_end", F.lit(last)).alias("hi"))
    days = days.where("lo <= hi").select("campaign_id", "campaign_start", F.explode(F.sequence("lo", "hi")).alias("date"))
    days = days.join(holidays.select("date").distinct().withColumn("closed", F.lit(1.0)), "date", "left").fillna(0.0, ["closed"])
    days = days.select("campaign_id", "date", F.weekday("date").alias("weekday"), "closed", (F.col("date") >= F.col("campaign_start")).alias("measured"))
    alike, every = Window.partitionBy("campaign_id", "weekday"), Window.partitionBy("campaign_id")
    before, during = F.when(~F.col("measured"), 1), F.when(F.col("measured"), 1)
    days = days.withColumns({"seen": F.count(before).over(alike), "asked": F.count(during).over(alike), "usual": F.avg(before * F.col("closed")).over(alike)})
    days = days.withColumn("surplus", F.col("closed") - F.col("usual"))
    days = days.withColumns({"surplus_squares": F.sum(before * F.pow("surplus", F.lit(2))).over(every), "to_come": F.sum(during * F.col("surplus")).over(every)})
    from_holidays = F.when(F.col("surplus_squares") > 0, F.col("surplus") * F.coalesce("to_come", F.lit(0.0)) / F.col("surplus_squares")).otherwise(0.0)
    return days.withColumn("weight", F.when(~F.col("measured"), F.col("asked") / F.col("seen") + from_holidays)).drop("closed", "usual", "to_come", "asked")


def calendar_adjusted_lift(purchases: DataFrame, campaigns: DataFrame, holidays: DataFrame, window_len: int = WINDOW_LEN, history: int = HISTORY) -> DataFrame:
    """In-store units that promoted products sold beyond what their weekdays and holidays let expect.

    A plain comparison of two windows mistakes an extra Saturday or a closed
    holiday for a campaign's effect. Here the twelve weeks before the start give
    each product a level per weekday and a holiday effect, and these the units to
    expect on the days of the post window. Days outside the sales data do not
    count, and days without sales are zero. ``lift_error`` is the standard error
    of the lift if days vary independently.

    ``expected_units`` is null if a weekday of the window does not occur in the
    history. Without a holiday in the history, holidays count as ordinary days.
    """
    first, last = purchases.agg(F.min("sale_date"), F.max("sale_date")).first()
    promoted = _promoted(campaigns).select("campaign_id", "product_id")
    if first is None:  # No sales: a span without days.
        first, last = _dt.date(1970, 1, 2), _dt.date(1970, 1, 1)
    days = calendar_weights(campaign_windows(campaigns, window_len).where("post_start <= post_end"), holidays, first, last, history)
    span = days.agg(F.min("date"), F.max("date")).first()
    lines = purchases.where((F.col("purchase_type") == "instore") & F.col("sale_date").between(F.lit(span[0]), F.lit(span[1])))
    lines = lines.join(promoted.select("product_id").distinct(), "product_id", "left_semi").dropDuplicates()
    units = lines.groupBy("product_id", F.col("sale_date").alias("date")).agg(F.coalesce(F.sum("number_of_items"), F.lit(0)).alias("units"))

    earlier = F.when(~F.col("measured"), F.col("units"))
    # Lengths of the sales' projections on the weekdays and on the holiday surplus: what the fit explains.
    levels = [F.sum(F.when(F.col("weekday") == k, earlier / F.sqrt("seen"))).alias(f"level_{k}") for k in range(7)]
    sold = units.join(promoted, "product_id").join(days, ["campaign_id", "date"]).groupBy("campaign_id", "product_id").agg(
        F.sum(F.when(F.col("measured"), F.col("units"))).alias("actual_units"), F.sum(earlier * F.col("weight")).alias("expected_units"),
        F.sum(earlier * F.col("units")).alias("squares"), *levels,
        F.sum(F.when(F.col("surplus_squares") > 0, earlier * F.col("surplus") / F.sqrt("surplus_squares"))).alias("holiday"),
    )
    plans = days.groupBy("campaign_id").agg(
        F.count_if("measured").alias("days"), F.sum(F.pow("weight", F.lit(2))).alias("spread"), F.min(F.when(F.col("measured"), F.col("seen"))).alias("least_seen"),
        (F.count_if(~F.col("measured")) - F.count_distinct(F.when(~F.col("measured"), F.col("weekday"))) - F.max(F.when(F.col("surplus_squares") > 0, 1).otherwise(0))).alias("freedom"),
    )
    rows = promoted.join(plans, "campaign_id", "left").join(sold, ["campaign_id", "product_id"], "left").fillna(0, [c for c in sold.columns if c not in promoted.columns] + ["days"])
    left_over = F.col("squares") - sum((F.pow(f"level_{k}", F.lit(2)) for k in range(7)), F.pow("holiday", F.lit(2)))
    error = F.when(F.col("freedom") > 0, F.round(F.sqrt(F.greatest(left_over, F.lit(0.0)) / F.col("freedom") * (F.col("days") + F.col("spread"))), 6))
    known = F.col("least_seen") > 0
    return rows.select(
        "campaign_id", "product_id", "days", "actual_units", F.when(known, F.col("expected_units")).alias("expected_units"),
        F.when(known, F.col("actual_units") - F.col("expected_units")).alias("lift_units"), F.when(known, error).alias("lift_error"),
    )
