"""Partitioned Parquet tables: create if missing, replace whole partitions, log rows written.

A day table is a folder of ``<col>=<value>`` partitions. Writes use Spark's
dynamic partition overwrite, so a rebuild replaces exactly the partitions it
produces and leaves the others; requested days that come out empty are
cleared as well, which dynamic overwrite alone would not do. Every write is a
whole-partition replacement, so rerunning a job, or restarting it after a
stop, leaves the same table.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> None:
    """Create the partitioned table folder at ``path`` if it is missing.

    Appending no rows creates the folder when needed and changes nothing
    when the table is already there.
    """
    spark.createDataFrame([], schema).write.mode("append").partitionBy(partition_col).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table back in its declared column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class Written(NamedTuple):
    """A table after a write, and its rows-written log."""

    table: DataFrame
    log: DataFrame


def _partition_value(value) -> str:
    return value.isoformat() if isinstance(value, _dt.date) else str(value)


def _observed(seen: Observation) -> set:
    """The partition values of a finished write; none if Spark found its plan to be empty, as it then observes nothing."""
    try:
        return set(seen.get.get("values") or [])
    except Py4JJavaError:
        return set()


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    requested: list | None = None,
    cluster_by: list[str] | None = None,
    dealt: bool = False,
) -> Written:
    """Write ``df`` partitioned by ``partition_col``, replacing the partitions it holds.

    ``requested`` lists the partition values this build is responsible for;
    those that received no rows are cleared too. Rows are range-partitioned on
    the partition column and ``cluster_by`` before writing, so each task writes
    a contiguous slice and a large partition is spread over several tasks
    instead of landing in one. ``dealt`` says that the rows come in such ranges
    already, so they are not moved again. Returns the table as written and the
    rows-written log, one row per requested value (0 for an empty one).
    """
    spark = df.sparkSession
    schema = df.schema
    ensure_table(spark, path, schema, partition_col)
    seen = Observation(f"partitions_{partition_col}")
    keyed = df.observe(seen, F.collect_set(partition_col).alias("values"))
    order = [partition_col, *(cluster_by or [])]
    (
        (keyed if dealt else keyed.repartitionByRange(*order))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    written = _observed(seen)
    table = read_partitioned(spark, path, schema)
    if requested is not None:
        empty = [v for v in requested if v not in written]
        if empty:
            stale = [
                r[0]
                for r in table.where(F.col(partition_col).isin(empty)).select(partition_col).distinct().collect()
            ]
            data_schema = T.StructType([f for f in schema.fields if f.name != partition_col])
            for value in stale:
                (
                    spark.createDataFrame([], data_schema)
                    .write.mode("overwrite")
                    .parquet(f"{path}/{partition_col}={_partition_value(value)}")
                )
            table = read_partitioned(spark, path, schema)
    return Written(table, partition_row_counts(table, partition_col, requested))


def replace_table(df: DataFrame, path: str, partition_col: str, cluster_by: list[str] | None = None) -> Written:
    """Like ``replace_partitions``, for a build that covers everything: stored partitions that ``df`` lacks are cleared."""
    spark = df.sparkSession
    ensure_table(spark, path, df.schema, partition_col)
    stored = read_partitioned(spark, path, df.schema).select(partition_col).distinct().collect()
    written = replace_partitions(df, path, partition_col, [r[0] for r in stored], cluster_by)
    return Written(written.table, partition_row_counts(written.table, partition_col))


def partition_row_counts(table: DataFrame, partition_col: str, requested: list | None = None) -> DataFrame:
    """Rows per partition value; with ``requested``, one row per requested value and 0 for an empty one."""
    counts = table.groupBy(partition_col).agg(F.count(F.lit(1)).alias("rows"))
    if requested is None:
        return counts
    spark = table.sparkSession
    field = table.schema[partition_col]
    wanted = spark.createDataFrame([(v,) for v in requested], T.StructType([T.StructField(partition_col, field.dataType)]))
    return (
        wanted.join(counts.where(F.col(partition_col).isin(list(requested))), partition_col, "left")
        .select(partition_col, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    )


def day_list(start, end) -> list[_dt.date]:
    """Inclusive list of calendar days."""
    lo = start if isinstance(start, _dt.date) else _dt.date.fromisoformat(str(start))
    hi = end if isinstance(end, _dt.date) else _dt.date.fromisoformat(str(end))
    return [lo + _dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
