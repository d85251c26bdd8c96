"""How jobs deal out their rows, so that time and memory of a task keep within bounds on large tables."""

from __future__ import annotations

from builders import d, table
from promolift.operators import campaigns, ingest, planning, warehouse
from promolift.sources.tables import SCHEMAS
from promolift.streaming.jobs import daily_traffic_counts


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def till_lines(spark, n):
    return spark.range(n).selectExpr(
        "DATE'2024-01-01' + cast(id % 5 AS int) AS sale_date", "id % 7 AS customer_id", "id AS order_id", "id % 3 AS store_id",
        "id % 11 AS product_id", "id % 4 AS number_of_items", "if(id % 2 = 0, 'instore', 'online') AS purchase_type",
        "timestamp_seconds(1704067200 + id) AS ingested_at",
    ).select(*SCHEMAS["purchases"].fieldNames())


def test_more_till_lines_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "LINES_PER_TASK", 10)
    summed = warehouse.summed_lines(till_lines(spark, 300))
    assert summed.rdd.getNumPartitions() == 31
    assert summed.count() == 300


def test_stock_grid_gets_its_days_after_the_join(spark, capsys):
    lines, products = till_lines(spark, 60), table(spark, "products", [{"product_id": k} for k in (1, 1, 2, None)])
    stock = planning.inventory_position(lines, [0, 1, None], products, "2024-01-01", "2024-01-05")
    text = plan(stock, capsys)
    assert text.index("inline(") < text.index("Join")
    assert stock.count() == 4 * 3 * 5
    units = lines.where("purchase_type = 'instore' AND product_id = 2 AND store_id < 2").groupBy().sum("number_of_items").first()[0]
    assert units > 0 and stock.where("product_id = 2").groupBy().sum("sold").first()[0] == units


def test_sessions_are_counted_before_rows_are_copied_for_distinct_counts(spark, capsys):
    events = table(spark, "web_events", []).selectExpr("*", "DATE'2024-01-01' + cast(id AS int) AS day")
    assert "Aggregate" in plan(daily_traffic_counts(events), capsys).split("Expand")[1]


def test_store_columns_join_after_rows_are_dealt_by_day(spark, capsys, monkeypatch):
    monkeypatch.setattr(warehouse, "LINES_PER_TASK", 10)
    empty = [table(spark, name, []) for name in ("products", "shoppers", "stores", "cities")]
    detail = warehouse.sales_detail(till_lines(spark, 60), *empty, by_day=True)
    # The first exchange in the plan is the last to run: what stands below it has moved.
    above, _ = plan(detail, capsys).split("rangepartitioning")
    assert "Join" in above


def test_product_days_without_costs_become_one_row(spark):
    plans = table(spark, "campaigns", [{"campaign_id": 1, "start_date": d("2024-01-11"), "end_date": d("2024-01-20")}])
    # Product 1 is promoted and costs 2 a day, product 2 is not; both sell in two channels.
    costs = [f"if(product_id = 1, 2D, NULL) AS {c}" for c in campaigns.SIX_COSTS]
    others = [f"CAST(NULL AS string) AS {c}" for c in campaigns.CAMPAIGN_GROUP if c != "campaign_id"]
    daily = spark.range(120).selectExpr("DATE'2024-01-01' + cast(id % 30 AS int) AS date", "1 + id % 60 div 30 AS product_id").selectExpr(
        "*", "'p' AS product_name", "'b' AS brand", "'c' AS category", "if(product_id = 1, 1L, NULL) AS campaign_id", *others,
        "if(product_id = 1, 1L, NULL) AS count_product", *costs,
    )
    windows = campaigns.campaign_windows(plans)
    days = campaigns.cost_days(daily, windows, "campaign").groupBy("product_id").count()
    assert sorted(map(tuple, days.collect())) == [(1, 10), (2, 1)]
    cost = campaigns.product_campaign_cost(daily, windows).select("product_id", "is_included_in_campaign", "count_product", "cost_flyer")
    assert sorted(map(tuple, cost.collect())) == [(1, 1, 1, 20.0), (2, 0, None, None)]


def test_more_product_days_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "LINES_PER_TASK", 10)
    products = table(spark, "products", [{"product_id": k} for k in range(5)])
    plans, log, ads = (table(spark, name, []) for name in ("campaigns", "budget_log", "ad_placements"))
    span = d("2024-01-01"), d("2024-01-20")
    costs = warehouse.campaign_cost(ingest.campaign_products(plans, log), ingest.budget_rows(log), ads, *span)
    daily = warehouse.product_daily(products, warehouse.product_sales_lines(till_lines(spark, 60), products), costs, [span])
    assert daily.rdd.getNumPartitions() == 11
    assert daily.select("date", "product_id").distinct().count() == 100


def test_more_campaign_days_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "LINES_PER_TASK", 10)
    plan_rows = [{"campaign_id": 1, "start_date": d("2024-01-05"), "end_date": d("2024-01-20"), "product_ids": [1, 2, 3], "discounts": [0.1, 0.1, 0.2]}]
    products = ingest.campaign_products(table(spark, "campaigns", plan_rows), table(spark, "budget_log", []))
    # Three products on the ten days of the plan that lie in the range.
    live = warehouse.active_campaigns(products, d("2024-01-11"), d("2024-01-31"))
    assert live.rdd.getNumPartitions() == 4
    assert live.select("date", "product_id").distinct().count() == live.count() == 30
