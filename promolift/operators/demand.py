"""Demand forecasts per product from weekday, holiday and trend."""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 28
# Smaller forecasts are shown as none.
LEAST_UNITS = 0.001


def _design(days: list[_dt.date], middle: float, holidays: set[_dt.date]) -> np.ndarray:
    """One row per day: trend, one column per weekday from Monday, holiday."""
    return np.array([[d.toordinal() - middle, *(float(d.weekday() == k) for k in range(7)), float(d in holidays)] for d in days])


def forecast_product_demand(purchases: DataFrame, products: DataFrame, holidays: DataFrame, as_of: _dt.date | None = None, horizon: int = HORIZON) -> DataFrame:
    """Units of each product on each day after ``as_of``: the least-squares fit beside what was sold.

    The fit has a trend, a level per weekday and one holiday effect. All products
    share the same days, so the fit needs only nine sums per product: each
    forecast is a fixed weighting of them. Days without sales count as zero.
    ``as_of`` defaults to ``horizon`` days before the last sale day.
    """
    first, last = purchases.agg(F.min("sale_date"), F.max("sale_date")).first()
    columns = "product_id long, date date, forecast_units double, actual_units long"
    if first is None:
        return products.sparkSession.createDataFrame([], columns)
    as_of = as_of or last - _dt.timedelta(days=horizon)
    closed = {r[0] for r in holidays.select("date").collect()}  # A calendar, not data.
    past = [first + _dt.timedelta(days=k) for k in range((as_of - first).days + 1)]
    future = [as_of + _dt.timedelta(days=k) for k in range(1, horizon + 1)]
    middle = (first.toordinal() + as_of.toordinal()) / 2
    known = _design(past, middle, closed) if past else np.zeros((0, 9))
    weights = _design(future, middle, closed) @ np.linalg.pinv(known.T @ known)

    lines = purchases.where(F.col("sale_date") <= F.lit(future[-1])).dropDuplicates()
    units = lines.groupBy("product_id", F.col("sale_date").alias("date")).agg(F.coalesce(F.sum("number_of_items"), F.lit(0)).alias("units"))
    day = F.datediff("date", F.lit(first)) + (first.toordinal() - middle)
    in_holiday = F.col("date").isin(*closed) if closed else F.lit(False)
    terms = [day, *[(F.weekday("date") == k).cast("double") for k in range(7)], in_holiday.cast("double")]
    sums = units.where(F.col("date") <= F.lit(as_of)).groupBy("product_id").agg(*[F.sum(F.col("units") * t).alias(f"s{i}") for i, t in enumerate(terms)])
    rows = F.array(*[F.struct(F.lit(d).alias("date"), F.array(*[F.lit(float(x)) for x in w]).alias("w")) for d, w in zip(future, weights)])
    grid = products.select("product_id").join(sums, "product_id", "left").fillna(0).select("*", F.inline(rows))
    fit = sum((F.col(f"s{i}") * F.col("w")[i] for i in range(len(terms))), F.lit(0.0))
    return grid.join(units, ["product_id", "date"], "left").select(
        "product_id", "date", F.when(fit < LEAST_UNITS, 0.0).otherwise(fit).alias("forecast_units"), F.coalesce("units", F.lit(0)).alias("actual_units"),
    )
