"""The backfill of all campaign reports, reruns of jobs that write tables, and streamed carts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, rows_of
from promolift.operators import segments as S
from promolift.plans import backfill, ingest, insights
from promolift.plans.backfill import backfill_campaign_reports, store_window_days
from promolift.plans.daily import run_daily_layers
from promolift.sources.sinks import replace_table
from promolift.sources.tables import Tables
from promolift.streaming import jobs

REPORTS = ["product_report", "campaign_summary", "segment_features"]


def stored(spark, folder, campaign):
    """The stored rows of a campaign's reports, with doubles rounded as their sums depend on row order."""
    out = []
    for name in REPORTS:
        rows = rows_of(spark.read.parquet(f"{folder}/{name}").where(F.col("report_campaign_id") == campaign))
        out.append(sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in rows), key=str))
    return out


def test_backfill_of_one_campaign_equals_that_of_several(spark, tmp_path, monkeypatch):
    root = data_root("sf0.001")
    one, two, *_ = sorted(r[0] for r in Tables(spark, root).campaigns.select("campaign_id").collect())
    daily, alone, both = (str(tmp_path / name) for name in ("daily", "alone", "both"))
    store_window_days(spark, root, 7, [one, two], daily)
    log = backfill_campaign_reports(spark, root, [one], warehouse_dir=daily, reports_dir=alone)
    assert {(r.report, r.report_campaign_id, r.window_length) for r in log.collect()} == {(name, one, 7) for name in REPORTS}

    # A run that stops between reports is finished by the next one.
    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(backfill.C, "campaign_summary", stop)
        backfill_campaign_reports(spark, root, [one, two], warehouse_dir=daily, reports_dir=both)
    log = backfill_campaign_reports(spark, root, [one, two], warehouse_dir=daily, reports_dir=both)
    rows = {(r.report, r.report_campaign_id): r.rows for r in log.collect()}
    found = stored(spark, both, one)
    assert found == stored(spark, alone, one) and len(found[1]) == 3
    assert [rows[name, one] for name in REPORTS] == [len(r) for r in found]

    # Another window length replaces only the campaign named.
    before = stored(spark, both, two)
    log = backfill_campaign_reports(spark, root, [one], window_len=5, warehouse_dir=daily, reports_dir=both)
    assert {(r.report_campaign_id, r.window_length) for r in log.collect()} == {(one, 5), (two, 7)}
    assert stored(spark, both, two) == before and stored(spark, both, one) != found


def test_ingestion_drops_days_that_left_the_source(spark, tmp_path):
    ads = Tables(spark, data_root("odd")).ad_placements
    gone = ads.agg(F.max("date")).first()[0]
    campaigns = Tables(spark, data_root("odd")).campaigns
    for name, rows in (("before", ads), ("after", ads.where(F.col("date") < F.lit(gone)))):
        rows.write.parquet(f"{tmp_path}/{name}/ad_placements.parquet")
        campaigns.write.parquet(f"{tmp_path}/{name}/campaigns.parquet")
        table = ingest.ingest_ad_placements(spark, f"{tmp_path}/{name}", f"{tmp_path}/out")
        assert_same_rows(table.select(*ads.columns), data_root("odd"), f"{ingest.INGEST_AD_PLACEMENTS_SQL} AND (date < DATE '{gone}' OR {name == 'before'})")


def test_days_without_campaigns_can_be_built(spark, tmp_path):
    log = run_daily_layers(spark, data_root("sf0.001"), "2020-01-01", "2020-01-02", str(tmp_path / "daily"))
    assert {r.rows for r in log.where("layer <> 'product_daily'").collect()} == {0}


def test_a_table_keeps_no_partition_that_is_gone(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "value int, day string")
    replace_table(rows, str(tmp_path / "t"), "day")
    again = replace_table(rows.where("value = 1"), str(tmp_path / "t"), "day")
    assert [tuple(r) for r in again.table.collect()] == [(1, "a")] and [tuple(r) for r in again.log.collect()] == [("a", 1)]


def test_training_again_keeps_the_clusters_and_the_earlier_fit(spark, tmp_path):
    """Made-up segments; the name stands for the latest fit."""
    rows = [(c, age, vip, size, job, *[float(vip * 10 + size + k) for k in range(6)], 5.0 * size, 7.0 * vip, None if size == 3 else 1.0 * size)
            for c in (4,) for age in ("<19", "60+", None) for vip in (0, 1) for size in (1, 2, 3) for job in ("Chef", None)]
    features = spark.createDataFrame(rows, "report_campaign_id long, age_group string, is_vip_membership long, family_size long, occupation string, "
                                     + ", ".join(f"{c} double" for c in S.FEATURE_COLUMNS[5:]))
    path = str(tmp_path / "model")
    labels, fits = [], []
    for _ in range(2):
        labels.append(sorted(map(str, S.train_segments(features, path)[1].collect())))
        fits.append(S.latest_fit(spark, path))
    assert labels[0] == labels[1] and fits[0].folder != fits[1].folder and fits[1].campaign_id == 4
    assert sorted(map(str, S.score_segments(path, features).collect())) == labels[0]


def test_restarted_cart_stream_equals_the_batch_result(spark, tmp_path):
    root = data_root("odd")
    events = Tables(spark, root).web_events
    ids = events.approxQuantile("id", [0.3, 0.7], 0.0)
    parts = [events.where(F.col("id") <= ids[0]), events.where((F.col("id") > ids[0]) & (F.col("id") <= ids[1])), events.where(F.col("id") > ids[1])]
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{tmp_path}/source/{k}")
        if k:
            jobs.stream_abandoned_carts(spark, f"{tmp_path}/source/*", f"{tmp_path}/work").awaitTermination()
    assert_same_rows(jobs.abandoned_carts_result(spark, f"{tmp_path}/work"), root, insights.ABANDONED_CARTS_SQL)
