"""Laws the jobs must keep on the real test tables."""

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from promolift.operators import approx, warehouse
from promolift.plans.common import Inputs
from promolift.sources.sinks import day_list, replace_partitions


@pytest.fixture(scope="module")
def inp(spark):
    return Inputs(spark, data_root("sf0.01"))


def test_ad_channels_add_up_to_total(inp):
    m = warehouse.ad_channel_metrics(inp.t.ad_placements)
    for measure in ("cost", "impressions", "clicks", "conversions"):
        parts = sum(F.col(f"{measure}_ad_{c}") for c in warehouse.AD_CHANNELS)
        bad = m.where(F.col(f"{measure}_ad_total").isNotNull() & (F.col(f"{measure}_ad_total") < parts - 1e-6))
        assert bad.count() == 0


def test_exact_allocation_conserves_spend(inp):
    rows = inp.t.budget_log.dropDuplicates().where(
        (F.size("product_id_list") > 0) & (F.col("product_list_len") == F.size("product_id_list")) & F.col("spent").isNotNull()
        & F.col("activity").isin(*warehouse.OFFLINE_ACTIVITIES.values())
    )
    exact = warehouse.allocate_budget(inp.budget_rows(), exact=True)
    allocated = exact.agg(F.sum(sum(F.col(c) for c in warehouse.OFFLINE_COSTS))).first()[0]
    listed = rows.agg(F.sum("spent")).first()[0]
    assert allocated >= listed - 1e-6


def test_range_build_is_union_of_single_days(inp):
    lo, hi = inp.campaign_span()
    days = day_list(lo, hi)[:3]
    whole = inp.campaign_cost(days[0], days[-1])
    single = None
    for day in days:
        part = inp.campaign_cost(day, day)
        single = part if single is None else single.unionByName(part)
    assert whole.exceptAll(single).count() == 0 and single.exceptAll(whole).count() == 0


def test_product_daily_is_dense(inp):
    lo, hi = inp.sales_span()
    pd = warehouse.product_daily(inp.t.products, inp.product_sales(lo, hi), inp.campaign_cost(lo, hi), [(lo, hi)])
    n_products = inp.t.products.count()
    per_day = pd.groupBy("date").agg(F.count_distinct("product_id").alias("n"))
    assert per_day.where(F.col("n") != n_products).count() == 0
    assert per_day.count() == len(day_list(lo, hi))


def test_approximate_counts_within_tolerance(inp):
    got = approx.approx_daily_shoppers(inp.t.purchases)
    exact = inp.t.purchases.groupBy("sale_date", "store_id").agg(F.count_distinct("customer_id").alias("exact"))
    cond = (got.sale_date == exact.sale_date) & got.store_id.eqNullSafe(exact.store_id)
    joined = got.join(exact, cond, "inner")
    assert joined.count() == got.count() == exact.count()
    off = joined.where(F.abs(F.col("shoppers_approx") - F.col("exact")) > 0.05 * F.col("exact"))
    assert off.count() == 0


def test_basket_quantiles_are_actual_baskets_near_rank(inp):
    q = {r.store_id: r for r in approx.approx_basket_size_quantiles(inp.t.purchases).collect()}
    baskets = (
        inp.t.purchases.where(F.col("store_id").isNotNull()).dropDuplicates()
        .groupBy("store_id", "sale_date", "order_id").agg(F.coalesce(F.sum("number_of_items"), F.lit(0)).alias("b"))
    )
    for store_id, values in baskets.groupBy("store_id").agg(F.sort_array(F.collect_list("b")).alias("v")).collect():
        r = q[store_id]
        n = len(values)
        for qq, got in ((0.5, r.p50_items), (0.9, r.p90_items)):
            assert got in values
            lo_rank = sum(1 for v in values if v < got)
            hi_rank = sum(1 for v in values if v <= got)
            assert lo_rank <= qq * n + 0.01 * n + 1 and hi_rank >= qq * n - 0.01 * n - 1


def test_partition_replace_is_idempotent_and_clears_empty_days(spark, tmp_path):
    df = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "v long, d string").select(
        "v", F.to_date("d").alias("date")
    )
    path = str(tmp_path / "t")
    days = sorted(r[0] for r in df.select("date").collect())
    first = sorted(replace_partitions(df, path, "date", days).table.collect())
    again = sorted(replace_partitions(df, path, "date", days).table.collect())
    assert first == again
    emptied = replace_partitions(df.where("v = 1"), path, "date", days)
    assert [r.v for r in emptied.table.collect()] == [1]
    assert {r.date: r.rows for r in emptied.log.collect()} == {days[0]: 1, days[1]: 0}
