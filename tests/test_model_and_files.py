"""Segment model laws, CSV round trip and stream restarts."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import data_root
from promolift.operators import segments as S
from promolift.plans import ingest
from promolift.plans.reports import ReportInputs
from promolift.sources.csv_io import parse_json_lists
from promolift.sources.tables import SCHEMAS, Tables
from promolift.streaming import jobs


@pytest.fixture(scope="module")
def features(spark):
    r = ReportInputs(spark, data_root("sf0.01"))
    feats = S.segment_features(r.sales_detail, r.product_daily, r.windows)
    first = feats.agg(F.min(S.RC)).first()[0]
    return feats.where(F.col(S.RC) == first).persist()


def test_model_laws(spark, features, tmp_path):
    path = str(tmp_path / "model")
    model, labels = S.train_segments(features, path)
    rows = labels.collect()
    ids = {r.centroid_id for r in rows}
    assert ids <= set(range(1, 6))
    scored = model.transform(features.select(*S.FEATURE_COLUMNS)).select("_features", "_cluster").collect()
    centres = model.stages[-1].clusterCenters()
    for r in scored:
        dist = [float(np.sum((r._features.toArray() - c) ** 2)) for c in centres]
        assert dist[r._cluster] <= min(dist) + 1e-9
    again = S.score_segments(path, features).collect()
    key = lambda r: (r.age_group or "", r.is_vip_membership or -1, r.family_size or -1, r.occupation or "")
    assert [r.centroid_id for r in sorted(again, key=key)] == [r.centroid_id for r in sorted(rows, key=key)]
    assert isinstance(PipelineModel.load(S.latest_fit(spark, path).folder), PipelineModel)


def test_csv_round_trip(spark, tmp_path):
    root = data_root("odd")
    back = ingest.export_table_csv(spark, root, out_dir=str(tmp_path))
    original = Tables(spark, root).campaigns
    parsed = parse_json_lists(back, SCHEMAS["campaigns"])
    assert parsed.exceptAll(original).count() == 0 and original.exceptAll(parsed).count() == 0


def _chunks(df, col, folder, n=4):
    ranged = df.repartitionByRange(n, col).withColumn("_chunk", F.spark_partition_id()).persist()
    for k in range(n):
        ranged.where(F.col("_chunk") == k).drop("_chunk").write.parquet(f"{folder}/{k:04d}")


def test_stream_restart_gives_the_same_table(spark, tmp_path):
    root = data_root("sf0.001")
    events = Tables(spark, root).web_events
    src = str(tmp_path / "src")
    _chunks(events, "id", src)
    # A first run sees only half of the files; a restart from the checkpoint takes the rest.
    half = str(tmp_path / "half")
    for k in range(2):
        spark.read.parquet(f"{src}/{k:04d}").write.parquet(f"{half}/{k:04d}")
    work = str(tmp_path / "work")
    jobs.stream_web_daily_traffic(spark, f"{half}/*", work).awaitTermination()
    for k in range(2, 4):
        spark.read.parquet(f"{src}/{k:04d}").write.parquet(f"{half}/{k:04d}")
    jobs.stream_web_daily_traffic(spark, f"{half}/*", work).awaitTermination()
    restarted = jobs.web_daily_traffic_result(spark, work)
    once = str(tmp_path / "once")
    jobs.stream_web_daily_traffic(spark, f"{src}/*", once).awaitTermination()
    single = jobs.web_daily_traffic_result(spark, once)
    batch = jobs.daily_traffic_counts(events.withColumn("day", F.to_date("created_at")))
    assert restarted.exceptAll(single).count() == 0 and single.exceptAll(restarted).count() == 0
    assert single.exceptAll(batch).count() == 0 and batch.exceptAll(single).count() == 0


def test_training_survives_a_feature_with_no_values(spark, tmp_path):
    from promolift.plans import segments as plan

    labels = plan.train_segment_model(spark, data_root("sf0.001"), model_path=str(tmp_path / "m"))
    rows = labels.collect()
    assert rows and {r.centroid_id for r in rows} <= set(range(1, 6))
