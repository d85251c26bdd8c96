"""Small hand-built tables for worked examples. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from promolift.sources.tables import SCHEMAS


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def purchase(day: str, product: int, qty: int | None, channel: str = "instore", customer: int | None = 1,
             order: int = 1, store: int | None = 10, loaded: str | None = None) -> dict:
    return {
        "sale_date": d(day), "customer_id": customer, "order_id": order, "store_id": store, "product_id": product,
        "number_of_items": qty, "purchase_type": channel, "ingested_at": ts(loaded or f"{day} 20:00:00"),
    }
