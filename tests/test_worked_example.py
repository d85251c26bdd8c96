"""One campaign measured end to end on a hand-built shop, with results worked out by hand.

Campaign 1 runs 2024-01-10..01-11 and promotes product 1 at a 10% discount
(estimated increase 10%). With a window of 2 days the baseline is
01-06..01-09 and the post window 01-10..01-12.
"""

import pytest
from pyspark.sql import functions as F

from builders import d, purchase, table
from promolift.operators import campaigns as C
from promolift.operators import ingest, quality, segments, warehouse

DAYS = [(d("2024-01-05"), d("2024-01-12"))]


@pytest.fixture(scope="module")
def shop(spark):
    products = table(spark, "products", [
        {"product_id": 1, "product_name": "p1", "brand": "A", "category": "Dairy", "retail_price": 10.0, "cost": 6.0},
        {"product_id": 2, "product_name": "p2", "brand": "A", "category": "Snacks", "retail_price": 20.0, "cost": 12.0},
        {"product_id": 3, "product_name": "p3", "brand": "B", "category": "Dairy", "retail_price": 5.0, "cost": 3.0},
        {"product_id": 4, "product_name": "p4", "brand": "B", "category": "Meat", "retail_price": 8.0, "cost": 4.0},
        {"product_id": 5, "product_name": "p5", "brand": "A", "category": "Dairy", "retail_price": 4.0, "cost": 2.0},
    ])
    shoppers = table(spark, "shoppers", [
        {"customer_id": 1, "age": 25, "is_vip_membership": 1, "family_size": 2, "occupation": "Retail"},
    ])
    stores = table(spark, "stores", [{"store_id": 10, "store_name": "s", "city": "X"}])
    cities = table(spark, "cities", [{"city": "X", "lat": 1.0, "long": 2.0}])
    lines = [
        ("2024-01-05", 1, 9), ("2024-01-06", 1, 3), ("2024-01-10", 1, 5), ("2024-01-12", 1, 2),
        ("2024-01-08", 2, 1), ("2024-01-11", 2, 2), ("2024-01-11", 3, 4), ("2024-01-09", 4, 2),
        ("2024-01-12", 4, 1),
    ]
    rows = [purchase(day, p, q, order=i) for i, (day, p, q) in enumerate(lines)]
    rows.append(purchase("2024-01-10", 1, 1, channel="online", order=99, store=None))
    purchases = table(spark, "purchases", rows)
    plans = table(spark, "campaigns", [{
        "campaign_id": 1, "campaign_name": "c1", "campaign_type": "t", "start_date": d("2024-01-10"),
        "end_date": d("2024-01-11"), "estimated_budget": 1000, "approved_budget": 900, "product_ids": [1],
        "discounts": [0.1], "estimated_sales_increase": 10.0,
    }])
    log = table(spark, "budget_log", [
        {"date": d("2024-01-10"), "campaign_id": 1, "activity": "Flyer Launch", "spent": 100,
         "product_id_list": [1], "product_list_len": 1, "agency_or_specialist": "ag"},
        {"date": d("2024-01-10"), "campaign_id": 1, "activity": "Online Ads", "spent": 30,
         "product_id_list": [1], "product_list_len": 1, "agency_or_specialist": "ag"},
        {"date": d("2024-01-11"), "campaign_id": 1, "activity": "In-store Setup", "spent": 40,
         "product_id_list": [1], "product_list_len": 1, "agency_or_specialist": "ag"},
    ])
    ads = table(spark, "ad_placements", [{
        "date": d("2024-01-10"), "ad_group": 1, "product_id": 1, "impressions": 1000, "clicks": 100, "cpc": 0.3,
        "conversions": 5, "cost": 30.0, "campaign_id": 1, "ads_campaign_type": "online-search",
        "agency_or_specialist": "ag",
    }])
    sd = warehouse.sales_detail(purchases, products, shoppers, stores, cities)
    cp = ingest.campaign_products(plans, log)
    cc = warehouse.campaign_cost(cp, ingest.budget_rows(log), ads, *DAYS[0])
    pd = warehouse.product_daily(products, sd, cc, DAYS).persist()
    windows = C.campaign_windows(plans, window_len=2)
    return {"pd": pd, "sd": sd, "windows": windows}


def by_product(df):
    return {r["product_id"]: r for r in df.collect()}


def test_windows(shop):
    w = shop["windows"].first()
    assert (w.baseline_start, w.baseline_end) == (d("2024-01-06"), d("2024-01-09"))
    assert (w.post_start, w.post_end) == (d("2024-01-10"), d("2024-01-12"))


def test_product_report_keeps_nulls(shop):
    rep = by_product(C.product_report(shop["pd"], shop["windows"]))
    expect = {
        1: (1, 1, 100.0, 100.0, 30.0, 45.0, 42.0, 15.0),
        2: (1, 0, None, None, 20.0, 40.0, 24.0, 20.0),
        3: (0, 1, None, None, None, 20.0, 12.0, None),
        4: (0, 0, None, None, 16.0, 8.0, 4.0, -8.0),
        5: (1, 1, None, 100.0, None, None, None, None),
    }
    for pid, exp in expect.items():
        r = rep[pid]
        got = (r.is_brand_halo_effect, r.is_category_halo_effect, r.cost_flyer, r.halo_cost_flyer,
               r.baseline_revenue, r.campaign_revenue, r.campaign_cost, r.incremental_revenue)
        assert got == pytest.approx(exp, nan_ok=False) if None not in exp else got == exp, (pid, got)
    assert all(r.campaign_id == 1 for r in rep.values())
    assert rep[2].is_included_in_campaign == 0


@pytest.mark.parametrize("per_product,expected", [
    (False, {"0": (30, 45, 42, 15), "1": (80, 175, 120, 75), "all": (96, 183, 124, 67)}),
    (True, {"0": (30, 45, 42, 15), "1": (50, 105, 78, 35), "all": (66, 113, 82, 27)}),
])
def test_campaign_summary_scopes(shop, per_product, expected):
    rows = {r.is_halo_effect: r for r in C.campaign_summary(shop["pd"], shop["windows"], per_product).collect()}
    assert set(rows) == {"0", "1", "all"}
    for scope, (base, camp, goods, inc) in expected.items():
        r = rows[scope]
        assert (r.baseline_revenue, r.campaign_revenue, r.campaign_product_cost, r.incremental_revenue) == \
            pytest.approx((base, camp, goods, inc))
        assert (r.cost_flyer, r.cost_in_store, r.cost_ad_total) == pytest.approx((100, 40, 30))
        assert r.estimated_incremental_revenue == pytest.approx(3)


def test_segment_features(shop):
    rows = segments.segment_features(shop["sd"], shop["pd"], shop["windows"]).collect()
    assert len(rows) == 2
    seg = next(r for r in rows if r.age_group == "20 - 29")
    assert (seg.total_campaign_cost, seg.baseline_revenue, seg.campaign_revenue, seg.incremental_revenue) == \
        pytest.approx((140, 66, 113, 47))
    empty = next(r for r in rows if r.age_group is None)
    assert empty.total_campaign_cost == 0 and empty.baseline_revenue is None and empty.campaign_revenue is None


def test_reconcile_day(shop):
    r = quality.reconcile_revenue(shop["pd"], shop["sd"]).where(F.col("date") == d("2024-01-10")).first()
    assert (r.discount_revenue, r.revenue, r.revenue_sale) == pytest.approx((54, 60, 60))
    assert r.agrees is True
