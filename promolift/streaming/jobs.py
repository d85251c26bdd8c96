"""Streaming jobs: sales detail from arriving till lines, daily web traffic, running campaign spend.

Sources are folders of Parquet files read as file streams in arrival order;
each job runs until the available input is consumed and can be started again
later (or after a stop) from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from promolift.functions.columns import product_id_from_uri, utc_date
from promolift.operators import warehouse
from promolift.sources.tables import SCHEMAS, Tables
from promolift.streaming.upsert import BATCH_COL, upsert_stream

FILES_PER_BATCH = 1
TRAFFIC_COLUMNS = ["day", "traffic_source", "events", "visitors", "sessions", "product_views"]


def _stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def stream_sales_detail(
    spark: SparkSession, source: str, dims_root: str, work_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Keep ``<work_dir>/sales_detail`` equal to the sales detail of every till line read so far.

    Lines are stored by sale day; each batch rebuilds the sale days its lines
    touch from all their stored lines, so lines of any lateness are taken in
    and duplicates across batches count once.
    """
    t = Tables(spark, dims_root)
    products, shoppers, stores, cities = t.products, t.shoppers, t.stores, t.cities

    def rebuild(lines: DataFrame) -> DataFrame:
        return warehouse.sales_detail(lines, products, shoppers, stores, cities, by_day=True).select(
            *warehouse.SALES_DETAIL_COLUMNS
        )

    return upsert_stream(
        _stream(spark, source, SCHEMAS["purchases"], files_per_batch), SCHEMAS["purchases"], "sale_date",
        f"{work_dir}/purchase_lines", f"{work_dir}/sales_detail", "date", rebuild, f"{work_dir}/_checkpoint",
        dealt=True,
    )


def sales_detail_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """The streamed sales detail table, in its column order."""
    return spark.read.parquet(f"{work_dir}/sales_detail").select(*warehouse.SALES_DETAIL_COLUMNS)


def _event_schema() -> T.StructType:
    return T.StructType([*SCHEMAS["web_events"].fields, T.StructField("day", T.DateType(), True)])


def daily_traffic_counts(events: DataFrame) -> DataFrame:
    """Events, visitors, sessions and product views per (UTC day, traffic source).

    The events of a session are counted first: Spark copies each row for every
    distinct count, and there are far fewer sessions than events.
    """
    sessions = events.groupBy("day", "traffic_source", "user_id", "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "product", F.lit(1))).alias("product_views"),
    )
    return sessions.groupBy("day", "traffic_source").agg(
        F.sum("events").alias("events"),
        F.count_distinct("user_id").alias("visitors"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum("product_views").alias("product_views"),
    ).select(*TRAFFIC_COLUMNS)


def stream_web_daily_traffic(
    spark: SparkSession, source: str, work_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Keep ``<work_dir>/web_daily_traffic`` equal to the daily counts of every event read so far."""
    events = _stream(spark, source, SCHEMAS["web_events"], files_per_batch).withColumn("day", utc_date("created_at"))
    return upsert_stream(
        events, _event_schema(), "day", f"{work_dir}/events", f"{work_dir}/web_daily_traffic", "day",
        daily_traffic_counts, f"{work_dir}/_checkpoint",
    )


def web_daily_traffic_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """The streamed daily traffic counts, in their column order."""
    return spark.read.parquet(f"{work_dir}/web_daily_traffic").select(*TRAFFIC_COLUMNS)


def campaign_spend(rows: DataFrame) -> DataFrame:
    """Spend and latest log day per campaign over distinct spend-log rows."""
    return rows.dropDuplicates().groupBy("campaign_id").agg(
        F.coalesce(F.sum("spent"), F.lit(0)).cast("long").alias("real_spent_budget"),
        F.max("date").alias("last_date"),
    )


def stream_campaign_spend(
    spark: SparkSession, source: str, work_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Keep ``<work_dir>/campaign_spend`` equal to each campaign's spend over distinct log rows read so far."""
    return upsert_stream(
        _stream(spark, source, SCHEMAS["budget_log"], files_per_batch), SCHEMAS["budget_log"], "campaign_id",
        f"{work_dir}/budget_rows", f"{work_dir}/campaign_spend", "campaign_id", campaign_spend,
        f"{work_dir}/_checkpoint",
    )


def campaign_spend_result(spark: SparkSession, work_dir: str, campaigns: DataFrame) -> DataFrame:
    """Per campaign plan: running actual spend, latest log day and budget remaining."""
    spend = spark.read.parquet(f"{work_dir}/campaign_spend")
    return campaigns.select("campaign_id", "approved_budget").join(spend, "campaign_id", "left").select(
        "campaign_id",
        F.coalesce("real_spent_budget", F.lit(0)).cast("long").alias("real_spent_budget"),
        "last_date",
        (F.col("approved_budget") - F.coalesce("real_spent_budget", F.lit(0))).cast("long").alias("remaining"),
    )


def session_carts(events: DataFrame) -> DataFrame:
    """Each session's last cart event, its latest purchase and the products it viewed."""
    kind = F.col("event_type")
    cart = F.struct("sequence_number", "id", "user_id", "traffic_source", F.col("created_at").alias("cart_at"))
    return events.groupBy("session_id").agg(
        F.max(F.when(kind == "cart", cart)).alias("cart"),
        F.max(F.when(kind == "purchase", F.col("sequence_number"))).alias("bought_at"),
        F.array_sort(F.collect_set(F.when(kind == "product", product_id_from_uri("uri")))).alias("viewed_products"),
    )


def stream_abandoned_carts(spark: SparkSession, source: str, work_dir: str, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep the carts of all web sessions current in ``<work_dir>/carts``.

    Spark keeps each session's summary as state between batches, so a batch reads
    only its own events, and events may be late by any time. Each batch stores the
    sessions that it changed; a batch that is repeated after a stop replaces them.
    """

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        changed = changed.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(f"{work_dir}/carts")

    return (
        session_carts(_stream(spark, source, SCHEMAS["web_events"], files_per_batch))
        .writeStream.outputMode("update").foreachBatch(on_batch)
        .option("checkpointLocation", f"{work_dir}/_checkpoint").trigger(availableNow=True).start()
    )


def abandoned_carts_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Sessions whose last cart no purchase follows, from the latest summary of each."""
    carts = spark.read.parquet(f"{work_dir}/carts")
    latest = carts.groupBy("session_id").agg(F.max_by(F.struct("cart", "bought_at", "viewed_products"), BATCH_COL).alias("now"))
    left = latest.select("session_id", "now.*").where("cart IS NOT NULL AND coalesce(bought_at <= cart.sequence_number, true)")
    return left.select("session_id", "cart.user_id", "cart.traffic_source", "cart.cart_at", "viewed_products")
