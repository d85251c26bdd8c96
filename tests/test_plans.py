"""Physical plans: filters reach the scan, no Python in the hot path, no unplanned pair products."""

import contextlib
import io

import pytest
from conftest import data_root, rows_of
from promolift.operators import campaigns as C
from promolift.plans.common import Inputs
from promolift.plans.daily import run_daily_layers
from promolift.plans.reports import ReportInputs, build_campaign_summary


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_date_range_reaches_the_scan(spark):
    inp = Inputs(spark, data_root("sf0.001"))
    text = plan_text(inp.sales_detail("2024-02-01", "2024-02-07"))
    assert "PushedFilters" in text and "sale_date" in text.split("PushedFilters")[1][:400]


def test_reports_stay_in_the_jvm(spark):
    r = ReportInputs(spark, data_root("sf0.001"))
    for df in (C.product_report(r.product_daily, r.windows), C.campaign_summary(r.product_daily, r.windows)):
        text = plan_text(df)
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert forbidden not in text


def test_reports_read_stored_daily_tables(spark, tmp_path):
    """One campaign measured from stored tables gives what the till lines give, without reading them."""
    root, stored = data_root("sf0.001"), str(tmp_path / "warehouse")
    chosen = Inputs(spark, root).t.campaigns.orderBy("campaign_id").first()["campaign_id"]
    raw = ReportInputs(spark, root, campaign_ids=[chosen])
    (start, end), = raw.ranges
    run_daily_layers(spark, root, start, end, stored)
    r = ReportInputs(spark, root, campaign_ids=[chosen], warehouse_dir=stored)
    assert "purchases" not in plan_text(C.product_report(r.product_daily, r.windows))
    found, expected = (
        sorted(rows_of(build_campaign_summary(spark, root, str(tmp_path / name), campaign_ids=[chosen], warehouse_dir=folder)))
        for name, folder in (("stored", stored), ("raw", None))
    )
    assert len(found) == 3 and [row[:2] for row in found] == [(chosen, scope) for scope in ("0", "1", "all")]
    for got, wanted in zip(found, expected):
        assert [round(v, 4) if isinstance(v, float) else v for v in got] == [round(v, 4) if isinstance(v, float) else v for v in wanted]
    with pytest.raises(ValueError, match="lacks"):
        ReportInputs(spark, root, window_len=9, campaign_ids=[chosen], warehouse_dir=stored)
