"""Single-operator cases worked out by hand, on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import d, purchase, table
from promolift.functions.columns import age_band, product_id_from_uri, split_part
from promolift.operators import ingest, planning, traffic, warehouse


def _log(spark, rows):
    base = {"campaign_id": 1, "agency_or_specialist": "ag", "date": d("2024-01-10")}
    return table(spark, "budget_log", [{**base, **r} for r in rows])


def test_allocation_divides_by_average_list_length(spark):
    log = _log(spark, [
        {"activity": "Flyer Launch", "spent": 100, "product_id_list": [1, 2], "product_list_len": 2},
        {"activity": "Digital Push", "spent": 80, "product_id_list": [1, 2, 3, 4], "product_list_len": 4},
    ])
    rows = ingest.budget_rows(log)
    got = {r.product_id: r for r in warehouse.allocate_budget(rows).collect()}
    assert got[1].cost_flyer == pytest.approx(100 / 3) and got[1].cost_push == pytest.approx(80 / 3)
    assert got[3].cost_flyer == 0 and got[3].cost_push == pytest.approx(20)
    total = sum(r.cost_flyer + r.cost_push for r in got.values())
    assert total == pytest.approx(160)
    exact = warehouse.allocate_budget(rows, exact=True).collect()
    assert sum(r.cost_flyer + r.cost_push for r in exact) == pytest.approx(180)


def test_ads_attach_only_through_a_budget_row_of_the_same_agency(spark):
    plans = table(spark, "campaigns", [{
        "campaign_id": 1, "campaign_name": "c", "start_date": d("2024-01-10"), "end_date": d("2024-01-10"),
        "estimated_budget": 10, "product_ids": [1], "discounts": [0.1],
    }])
    log = _log(spark, [{"activity": "Flyer Launch", "spent": 100, "product_id_list": [1], "product_list_len": 1}])
    ad = {"date": d("2024-01-10"), "product_id": 1, "impressions": 10, "clicks": 1, "cpc": 1.0, "conversions": 0,
          "cost": 1.0, "campaign_id": 1, "ads_campaign_type": "online-search"}
    ads = table(spark, "ad_placements", [
        {**ad, "ad_group": 1, "agency_or_specialist": "ag"},
        {**ad, "ad_group": 2, "agency_or_specialist": "ag"},
        {**ad, "ad_group": 3, "agency_or_specialist": "other"},
    ])
    cc = warehouse.campaign_cost(ingest.campaign_products(plans, log), ingest.budget_rows(log), ads,
                                 "2024-01-10", "2024-01-10").collect()
    assert sorted(r.ad_group for r in cc) == [1, 2]
    assert all(r.cost_flyer == 100 for r in cc)


def test_trailing_cost_skips_campaign_inside_the_window(spark):
    plans = table(spark, "campaigns", [{
        "campaign_id": 1, "campaign_name": "c", "start_date": d("2024-01-05"), "end_date": d("2024-01-07"),
        "estimated_budget": 10, "product_ids": [1], "discounts": [0.1],
    }])
    log = _log(spark, [{"activity": "Flyer Launch", "spent": 1, "product_id_list": [1], "product_list_len": 1}])
    ads = table(spark, "ad_placements", [])
    as_of = spark.createDataFrame([(d("2024-01-10"),)], "date date")
    out = warehouse.campaign_cost_trailing(ingest.campaign_products(plans, log), ingest.budget_rows(log), ads, as_of)
    assert out.count() == 0


def test_sales_detail_sums_repeated_lines_and_keeps_unknown_products(spark):
    purchases = table(spark, "purchases", [
        purchase("2024-01-10", 77, 2, loaded="2024-01-10 10:00:00"),
        purchase("2024-01-10", 77, 3, loaded="2024-01-10 11:00:00"),
        purchase("2024-01-10", 77, 3, loaded="2024-01-10 11:00:00"),
    ])
    empty = {n: table(spark, n, []) for n in ("products", "shoppers", "stores", "cities")}
    rows = warehouse.sales_detail(purchases, empty["products"], empty["shoppers"], empty["stores"], empty["cities"]).collect()
    assert len(rows) == 1
    assert rows[0].number_of_items == 5 and rows[0].retail_price is None and rows[0].total_price is None


def test_sales_detail_without_shoppers_keeps_the_schema(spark):
    purchases = table(spark, "purchases", [purchase("2024-01-10", 77, 2)])
    dims = {n: table(spark, n, []) for n in ("products", "shoppers", "stores", "cities")}
    full = warehouse.sales_detail(purchases, dims["products"], dims["shoppers"], dims["stores"], dims["cities"])
    slim = warehouse.sales_detail(purchases, dims["products"], None, dims["stores"], dims["cities"])
    assert slim.schema.simpleString() == full.schema.simpleString()
    assert slim.collect()[0].number_of_items == 2


def test_age_band_edges(spark):
    df = spark.createDataFrame([(19,), (20,), (59,), (60,), (None,)], "age long")
    assert [r[0] for r in df.select(age_band("age")).collect()] == ["<19", "20 - 29", "40 - 59", "60+", None]


def test_uri_parsing(spark):
    df = spark.createDataFrame([("/product/123",), ("/product/123?x=1",), ("/product/",), ("/cart",), ("/Product/9",)], "uri string")
    assert [r[0] for r in df.select(split_part("uri", "/", 2)).collect()] == ["123", "123?x=1", "", None, "9"]
    assert [r[0] for r in df.select(product_id_from_uri("uri")).collect()] == [123, None, None, None, None]


def test_order_without_complete_item(spark):
    when = dt.datetime(2024, 1, 10, 12)
    orders = table(spark, "web_orders", [{"order_id": 1, "user_id": 5, "status": "Shipped", "created_at": when}])
    items = table(spark, "web_order_items", [
        {"id": 1, "order_id": 1, "user_id": 5, "product_id": 9, "status": "Shipped", "created_at": when, "sale_price": 3.0},
    ])
    rows = traffic.completed_order_revenue(orders, items, "2024-01-01", "2024-01-31").collect()
    assert len(rows) == 1 and rows[0].product_id is None and rows[0].revenue is None


def test_budget_burndown(spark):
    plans = table(spark, "campaigns", [{"campaign_id": 1, "campaign_name": "c", "estimated_budget": 100,
                                        "start_date": d("2024-01-01"), "end_date": d("2024-01-09"),
                                        "product_ids": [1], "discounts": [0.1]}])
    log = table(spark, "budget_log", [
        {"date": d(f"2024-01-0{i}"), "campaign_id": 1, "activity": "Flyer Launch", "spent": 40, "product_id_list": [1]}
        for i in (1, 2, 3)
    ])
    rows = planning.budget_burndown(plans, log).orderBy("date").collect()
    assert [r.left_budget for r in rows] == [60, 20, 0]


@pytest.mark.parametrize("budget,expected", [
    (100, [(40.0, False), (40.0, False), (20.0, False)]),
    (200, [(40.0, False), (40.0, False), (40.0, False), (40.0, False), (40.0, True)]),
])
def test_cap_ad_spend(spark, budget, expected):
    ads = table(spark, "ad_placements", [
        {"date": d("2024-01-10"), "ad_group": 1, "product_id": p, "impressions": 1, "clicks": 1, "cpc": 40.0,
         "cost": 40.0, "campaign_id": 1, "ads_campaign_type": "online-search"} for p in (1, 2, 3, 4)
    ])
    log = _log(spark, [{"activity": "Online Ads", "spent": budget, "product_id_list": [1]}])
    rows = planning.cap_ad_spend(ads, log).orderBy("is_remainder", "product_id").collect()
    assert [(r.funded, r.is_remainder) for r in rows] == expected
    if budget == 200:
        assert rows[-1].product_id == 4 and rows[-1].requested is None


def test_unequal_lists_are_quarantined(spark):
    plans = table(spark, "campaigns", [
        {"campaign_id": 1, "campaign_name": "ok", "product_ids": [1, 1], "discounts": [0.1, None]},
        {"campaign_id": 2, "campaign_name": "short", "product_ids": [1, 2], "discounts": [0.1]},
    ])
    log = table(spark, "budget_log", [])
    rows = ingest.campaign_products(plans, log).collect()
    assert sorted((r.campaign_id, str(r.discount)) for r in rows) == [(1, "0.1"), (1, "None")]
    assert all(r.real_spent_budget == 0 for r in rows)
    assert [r.campaign_id for r in ingest.quarantined_campaigns(plans).collect()] == [2]


def test_purchase_quarantine_partitions_distinct_lines(spark):
    products = table(spark, "products", [{"product_id": 1, "product_name": "p"}])
    stores = table(spark, "stores", [{"store_id": 10, "store_name": "s"}])
    purchases = table(spark, "purchases", [
        purchase("2024-01-10", 1, 1),
        purchase("2024-01-10", 1, 1),
        purchase("2024-01-10", 2, 1, order=2),
        purchase("2024-01-10", 1, -1, order=3),
        purchase("2024-01-10", 1, 1, channel="In-Store", order=4),
        purchase("2024-01-10", 1, 1, order=5, store=None),
        purchase("2024-01-10", 1, 1, channel="online", order=6, store=None),
    ])
    good, bad = ingest.split_purchases(purchases, products, stores)
    assert good.count() == 2 and bad.count() == 4
    assert good.count() + bad.count() == purchases.distinct().count()
