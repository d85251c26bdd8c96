"""Late-line refresh of the sales detail: rebuild only the sale days touched since the last load.

The load time of the previous run is the watermark. Days with a till line
loaded after it are rebuilt from all of their lines and replaced; other days
are left untouched. Each run appends the newest load time it read to a
watermark log (never rewriting it), and a rerun with the same watermark
rebuilds the same days to the same rows, so it changes nothing further.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolift.operators import warehouse
from promolift.sources.sinks import replace_partitions
from promolift.sources.tables import Tables

WATERMARK_SCHEMA = T.StructType([T.StructField("watermark", T.TimestampType(), True)])


def touched_days(purchases: DataFrame, watermark: _dt.datetime) -> list[_dt.date]:
    """Sale days with at least one line loaded after the watermark (a bounded calendar list)."""
    rows = purchases.where(F.col("ingested_at") > F.lit(watermark)).select("sale_date").distinct().collect()
    return sorted(r[0] for r in rows)


def last_watermark(spark: SparkSession, state_path: str) -> _dt.datetime | None:
    """Latest watermark stored in the log, or None before the first run."""
    try:
        return spark.read.schema(WATERMARK_SCHEMA).parquet(state_path).agg(F.max("watermark")).first()[0]
    except AnalysisException:
        return None


def refresh_late_days(
    spark: SparkSession, root: str, table_path: str, watermark: _dt.datetime, state_path: str
) -> DataFrame:
    """Rebuild the sales-detail days touched after ``watermark``; return the whole table afterwards."""
    t = Tables(spark, root)
    # Lines loaded while this runs are above the limit, so the next refresh still finds them.
    limit = t.purchases.agg(F.max("ingested_at")).first()[0]
    known = t.purchases.where(F.col("ingested_at") <= F.lit(limit))
    days = touched_days(known, watermark)
    if days:
        lines = known.where(F.col("sale_date").isin(days))
        rebuilt = warehouse.sales_detail(lines, t.products, t.shoppers, t.stores, t.cities, by_day=True).select(
            *warehouse.SALES_DETAIL_COLUMNS
        )
        table = replace_partitions(rebuilt, table_path, "date", requested=days, dealt=True).table
    else:
        table = spark.read.parquet(table_path).select(*warehouse.SALES_DETAIL_COLUMNS)
    if limit is not None and limit != last_watermark(spark, state_path):
        spark.createDataFrame([(limit,)], WATERMARK_SCHEMA).write.mode("append").parquet(state_path)
    return table
