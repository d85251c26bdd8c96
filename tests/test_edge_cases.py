"""Single cases that are easy to get wrong. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import d, table, ts
from promolift.functions.columns import product_id_from_uri
from promolift.operators import approx, campaigns, planning, traffic, warehouse
from promolift.plans import ingest
from promolift.sources.tables import Tables


def test_product_ids_may_have_nineteen_digits(spark):
    uris = ["/product/9223372036854775807", "/product/9223372036854775808", "/product/1/", "/product/", "/product/12\n", None]
    rows = spark.createDataFrame([(u,) for u in uris], "uri string").select(product_id_from_uri("uri")).collect()
    assert [r[0] for r in rows] == [9223372036854775807, None, None, None, None, None]


def test_noise_in_increments_does_not_part_ties(spark):
    columns = "report_campaign_id long, product_id long, product_name string, is_included_in_campaign int, discount double, "
    columns += "baseline_revenue double, campaign_revenue double, incremental_revenue double"
    rows = [(1, 2, "b", 0, None, 0.0, 0.0, 1e-13), (1, 1, "a", 0, None, 0.0, 0.0, 0.0), (1, 3, "c", 0, None, 0.0, 5.0, 5.0)]
    ranked = campaigns.top_products_by_lift(spark.createDataFrame(rows, columns)).orderBy("rank").collect()
    assert [r.product_id for r in ranked] == [3, 1, 2]


def test_a_purchase_is_credited_to_the_view_before_it(spark):
    view = {"user_id": 1, "session_id": "s", "event_type": "product", "uri": "/product/5"}
    events = table(spark, "web_events", [
        {**view, "id": 1, "sequence_number": 1, "created_at": ts("2024-01-01 10:00:00"), "traffic_source": "Email"},
        {**view, "id": 2, "sequence_number": 2, "created_at": ts("2024-01-01 12:00:00"), "traffic_source": "Email"},
    ])
    users = table(spark, "web_users", [{"id": 1, "created_at": ts("2023-01-01 00:00:00"), "traffic_source": "Search"}])
    items = table(spark, "web_order_items", [
        {"id": 1, "order_id": 1, "user_id": 1, "product_id": 5, "status": "Complete", "created_at": ts("2024-01-01 11:00:00"), "sale_price": 2.0}])
    row = traffic.web_sales_attribution(users, events, items).first()
    assert (row.traffic_source, row.attribution, row.revenue) == ("Email", "product_view", 2.0)


def test_dense_grids_are_made_by_several_tasks(spark):
    products = table(spark, "products", [{"product_id": i, "product_name": "p"} for i in range(50)]).coalesce(1)
    grid = warehouse.day_spine(products, [(d("2024-01-01"), d("2024-01-03"))])
    assert grid.count() == 150 and grid.select(F.spark_partition_id()).distinct().count() > 1
    stock = planning.spread(products.select("product_id"))
    assert stock.select(F.spark_partition_id()).distinct().count() > 1


def test_trailing_cost_has_no_nested_loop(spark, small_root):
    t = Tables(spark, small_root)
    from promolift.operators.ingest import budget_rows, campaign_products
    as_of = t.campaigns.select(F.col("end_date").alias("date"))
    out = warehouse.campaign_cost_trailing(campaign_products(t.campaigns, t.budget_log), budget_rows(t.budget_log), t.ad_placements, as_of)
    assert "NestedLoop" not in out._jdf.queryExecution().executedPlan().toString()


def test_approximate_counts_stay_within_five_percent(spark, root):
    purchases = Tables(spark, root).purchases
    exact = purchases.groupBy("sale_date", "store_id").agg(F.count_distinct("customer_id").alias("n"))
    near = approx.approx_daily_shoppers(purchases).join(exact, ["sale_date", "store_id"])
    assert near.where(F.abs(F.col("shoppers_approx") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_ingestion_can_run_twice_into_one_folder(spark, small_root, tmp_path):
    for job in (ingest.ingest_campaigns, ingest.ingest_ad_placements, ingest.ingest_purchases):
        first = sorted(map(str, job(spark, small_root, str(tmp_path / job.__name__)).collect()))
        assert sorted(map(str, job(spark, small_root, str(tmp_path / job.__name__)).collect())) == first
