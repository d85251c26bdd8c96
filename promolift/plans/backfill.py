"""One backfill of all campaign reports from the stored daily tables, with a common load log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.operators import campaigns as C
from promolift.operators import segments as S
from promolift.plans.common import Inputs
from promolift.plans.daily import run_daily_layers
from promolift.plans.reports import ReportInputs, window_ranges
from promolift.session import run_dir
from promolift.sources.sinks import ensure_table, read_partitioned, replace_partitions

LOG_SCHEMA = "report string, report_campaign_id long, window_length long, rows long"


def store_window_days(spark: SparkSession, root: str, window_len: int, campaign_ids: list[int] | None, warehouse_dir: str) -> None:
    """Build the daily tables for the days that the campaigns' windows cover."""
    windows = C.campaign_windows(Inputs(spark, root).t.campaigns, window_len)
    if campaign_ids is not None:
        windows = windows.where(F.col("campaign_id").isin(campaign_ids))
    for start, end in window_ranges(windows):
        run_daily_layers(spark, root, start, end, warehouse_dir)


def backfill_campaign_reports(
    spark: SparkSession, root: str, campaign_ids: list[int] | None = None, window_len: int = C.WINDOW_LEN,
    warehouse_dir: str | None = None, reports_dir: str | None = None,
) -> DataFrame:
    """Rebuild the product report, the summary and the segment features of the named campaigns (default: all).

    Sales and daily costs come from the daily tables in ``warehouse_dir`` alone;
    without one, they are built first for the days needed. Reports are stored in
    ``reports_dir`` as ``product_report``, ``campaign_summary`` and
    ``segment_features``, partitioned by campaign. Only the named campaigns' rows
    are replaced. The log is written last, so that a run that stopped is finished
    by running it again.

    Returns the log: for each report and campaign built so far, the window length
    last used and the rows now stored.
    """
    reports_dir = reports_dir or run_dir(spark, "campaign_reports")
    schema = spark.createDataFrame([], LOG_SCHEMA).schema
    plans = Inputs(spark, root).t.campaigns.select("campaign_id").distinct()
    ids = [r[0] for r in plans.collect() if campaign_ids is None or r[0] in campaign_ids]
    if not ids:
        ensure_table(spark, f"{reports_dir}/load_log", schema, C.RC)
        return read_partitioned(spark, f"{reports_dir}/load_log", schema)
    if warehouse_dir is None:
        warehouse_dir = run_dir(spark, "daily_layers")
        store_window_days(spark, root, window_len, ids, warehouse_dir)
    r = ReportInputs(spark, root, window_len, campaign_ids=ids, warehouse_dir=warehouse_dir)
    reports = {
        "product_report": (C.product_report(r.product_daily, r.windows), ["product_id"]),
        "campaign_summary": (C.campaign_summary(r.product_daily, r.windows), None),
        "segment_features": (S.segment_features(r.sales_detail, r.product_daily, r.windows), None),
    }
    logs = []
    for name, (rows, cluster_by) in reports.items():
        counts = replace_partitions(rows, f"{reports_dir}/{name}", C.RC, ids, cluster_by).log
        logs.append(counts.select(F.lit(name).alias("report"), C.RC, F.lit(window_len).cast("long").alias("window_length"), "rows"))
    return replace_partitions(reduce(DataFrame.union, logs), f"{reports_dir}/load_log", C.RC, ids).table
