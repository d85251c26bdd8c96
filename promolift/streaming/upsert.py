"""Micro-batch upserts for streams whose rows may arrive late or twice.

Each micro-batch is first stored in a raw table partitioned by (key, batch
id); storing a batch again after a restart replaces the same partition, so
replays never double-count. The touched keys (sale days, event days,
campaigns: a bounded list) are then rebuilt from everything stored for them
and their output partitions replaced. Results are exact whatever the
lateness, and the stream's checkpoint records which source files were
consumed, so a restart neither loses nor repeats input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from promolift.sources.sinks import replace_partitions

BATCH_COL = "batch_id"


def store_batch(batch: DataFrame, batch_id: int, raw_path: str, key: str) -> list:
    """Store one micro-batch under (key, batch id) partitions; return the keys it touched."""
    touched = [r[0] for r in batch.select(key).distinct().collect()]
    if touched:
        (
            batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(key, BATCH_COL)
            .parquet(raw_path)
        )
    return touched


def read_stored(batch: DataFrame, raw_path: str, schema: T.StructType, key: str, touched: list) -> DataFrame:
    """Everything stored so far for the touched keys, without the batch column."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType(), True)])
    return (
        batch.sparkSession.read.schema(full).parquet(raw_path)
        .where(F.col(key).isin(touched))
        .drop(BATCH_COL)
        .select(*schema.fieldNames())
    )


def upsert_stream(
    source: DataFrame,
    schema: T.StructType,
    key: str,
    raw_path: str,
    out_path: str,
    out_key: str,
    rebuild: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    dealt: bool = False,
) -> StreamingQuery:
    """Run ``source`` to the end of its available input, keeping ``out_path`` equal to ``rebuild(all rows)``.

    ``rebuild`` maps the stored rows of the touched keys to output rows
    partitioned by ``out_key`` (which must equal the touched key values);
    ``dealt`` says that it has dealt them out by ranges of that key already.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            touched = store_batch(batch, batch_id, raw_path, key)
            if touched:
                rows = read_stored(batch, raw_path, schema, key, touched)
                out = rebuild(rows)
                replace_partitions(out, out_path, out_key, touched, cluster_by=[c for c in out.columns if c != out_key][:2], dealt=dealt)
        finally:
            batch.unpersist()

    return (
        source.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
