"""Spark session defaults and the shared working folder.

Jobs that write tables, models or stream progress put them under the shared
folder that the cluster names in ``spark.checkpoint.dir``. Only when that
setting is absent (a laptop or a test) is a fresh local folder made and
registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# A single machine lists a few thousand day folders faster by itself than through a listing job.
LOCAL_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "promolift", **conf) -> SparkSession:
    """Session with the defaults the jobs assume (UTC, adaptive execution, dynamic overwrite).

    ``shuffle_partitions`` holds for local masters; a cluster keeps its own setting.
    """
    builder = SparkSession.builder.master(master).appName(app)
    local = {**LOCAL_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions)} if master.startswith("local[") else {}
    settings = {**DEFAULT_CONF, **local, **conf}
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh local one only when none is set.

    Also makes sure ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.getCheckpointDir() is None and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="promolift-"))
    return (configured or sc.getCheckpointDir()).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a small intermediate result that several branches read.

    The rows are written once to the shared checkpoint folder, so the
    branches start from them instead of recomputing the lineage, and a lost
    executor rereads the files.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
