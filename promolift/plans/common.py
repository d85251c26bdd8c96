"""Shared building blocks for the runnable jobs: derived inputs and default date spans."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.operators import ingest, warehouse
from promolift.sources.tables import Tables


class Inputs:
    """The raw tables under one root plus the unnested feeds every layer reads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root)

    def campaign_products(self) -> DataFrame:
        return ingest.campaign_products(self.t.campaigns, self.t.budget_log)

    def budget_rows(self) -> DataFrame:
        return ingest.budget_rows(self.t.budget_log)

    def sales_detail(self, start=None, end=None, by_day: bool = False) -> DataFrame:
        t = self.t
        return warehouse.sales_detail(t.purchases, t.products, t.shoppers, t.stores, t.cities, start, end, by_day)

    def store_sales(self, start=None, end=None) -> DataFrame:
        """Sales detail rows without shopper attributes (no shopper join), for store and product rollups."""
        t = self.t
        return warehouse.sales_detail(t.purchases, t.products, None, t.stores, t.cities, start, end)

    def product_sales(self, start=None, end=None) -> DataFrame:
        """Sales detail rows with product columns only, for product-level rollups."""
        t = self.t
        return warehouse.product_sales_lines(t.purchases, t.products, start, end)

    def campaign_cost(self, start, end) -> DataFrame:
        return warehouse.campaign_cost(self.campaign_products(), self.budget_rows(), self.t.ad_placements, start, end)

    def sales_span(self) -> tuple[_dt.date, _dt.date]:
        """First and last sale day of the till lines."""
        row = self.t.purchases.agg(F.min("sale_date"), F.max("sale_date")).first()
        return row[0], row[1]

    def campaign_span(self) -> tuple[_dt.date, _dt.date]:
        """First start and last end day over all campaign plans."""
        row = self.t.campaigns.agg(F.min("start_date"), F.max("end_date")).first()
        return row[0], row[1]


def resolve(span: tuple, start=None, end=None) -> tuple:
    """Fill missing range bounds from a default span."""
    lo = start if start is not None else span[0]
    hi = end if end is not None else span[1]
    return (
        lo if isinstance(lo, _dt.date) else _dt.date.fromisoformat(str(lo)),
        hi if isinstance(hi, _dt.date) else _dt.date.fromisoformat(str(hi)),
    )
