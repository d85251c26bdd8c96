"""Explicit schemas and readers for the warehouse's input tables.

Every table is read with a declared ``StructType`` so that no job depends on
schema inference, and so that column pruning and filter pushdown reach the
Parquet scan. Tables live under one root folder as ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L = T.LongType()
D = T.DoubleType()
S = T.StringType()
DT = T.DateType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("product_id", L), ("product_name", S), ("cost", D), ("category", S),
        ("brand", S), ("retail_price", D), ("sku", S),
    ),
    "shoppers": _schema(
        ("customer_id", L), ("home_address", S), ("longitude", D), ("latitude", D),
        ("email", S), ("age", L), ("gender", S), ("account_created_date", DT),
        ("is_vip_membership", L), ("family_size", L), ("occupation", S),
        ("annual_salary_estimate", L), ("ad_group", L),
    ),
    "stores": _schema(
        ("store_id", L), ("store_name", S), ("address", S), ("city", S),
        ("province", S), ("lat", D), ("long", D), ("population", L),
    ),
    "cities": _schema(("city", S), ("lat", D), ("long", D)),
    "holidays": _schema(("date", DT), ("holiday_name", S)),
    "stock_snapshots": _schema(("date", DT), ("store_id", L), ("product_id", L), ("opening_stock", L), ("restock", L)),
    "purchases": _schema(
        ("sale_date", DT), ("customer_id", L), ("order_id", L), ("store_id", L),
        ("product_id", L), ("number_of_items", L), ("purchase_type", S),
        ("ingested_at", TS),
    ),
    "campaigns": _schema(
        ("campaign_id", L), ("campaign_name", S), ("campaign_type", S),
        ("start_date", DT), ("end_date", DT), ("estimated_budget", L),
        ("approved_budget", L), ("product_ids", T.ArrayType(L, True)),
        ("discounts", T.ArrayType(D, True)), ("estimated_sales_increase", D),
    ),
    "budget_log": _schema(
        ("date", DT), ("campaign_id", L), ("activity", S), ("spent", L),
        ("product_id_list", T.ArrayType(L, True)), ("product_list_len", L),
        ("agency_or_specialist", S),
    ),
    "ad_placements": _schema(
        ("date", DT), ("ad_group", L), ("product_id", L), ("impressions", L),
        ("clicks", L), ("cpc", D), ("conversions", L), ("cost", D),
        ("campaign_id", L), ("ads_campaign_type", S), ("agency_or_specialist", S),
    ),
    "web_users": _schema(
        ("id", L), ("created_at", TS), ("traffic_source", S), ("age", L),
        ("gender", S), ("country", S), ("state", S), ("city", S), ("user_geom", S),
    ),
    "web_events": _schema(
        ("id", L), ("user_id", L), ("session_id", S), ("sequence_number", L),
        ("created_at", TS), ("traffic_source", S), ("event_type", S), ("uri", S),
    ),
    "web_orders": _schema(
        ("order_id", L), ("user_id", L), ("status", S), ("created_at", TS),
        ("num_of_item", L),
    ),
    "web_order_items": _schema(
        ("id", L), ("order_id", L), ("user_id", L), ("product_id", L),
        ("status", S), ("created_at", TS), ("sale_price", D),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
