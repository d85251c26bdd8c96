"""Campaign, demand, stock, shopper and web-journey questions against direct versions. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import d, purchase, table, ts
from conftest import assert_same_rows, data_root
from promolift.operators import baskets, demand, journeys, lift, reach, segments, stock
from promolift.plans import insights

DAY = dt.timedelta(days=1)


def plan(campaign: int, start: str, end: str, products: list, discounts: list) -> dict:
    return {"campaign_id": campaign, "start_date": d(start), "end_date": d(end), "product_ids": products, "discounts": discounts}


def catalogue(spark, ids, price=2.0):
    return table(spark, "products", [{"product_id": i, "product_name": f"p{i}", "retail_price": price, "brand": "b", "category": None} for i in ids])


@pytest.mark.parametrize("name", ["promoted_basket_pairs", "matched_product_lift", "discount_response"])
def test_job_matches_reference_sql(spark, name):
    root = data_root("odd")
    assert_same_rows(getattr(insights, name)(spark, root), root, getattr(insights, name.upper() + "_SQL"))


def test_pairs_of_a_basket(spark):
    """Lines without a positive quantity hold nothing, and a repeated line changes nothing."""
    lines = [purchase("2024-03-02", 1, 1), purchase("2024-03-02", 2, 3), purchase("2024-03-02", 2, 3), purchase("2024-03-02", 3, 0),
             purchase("2024-03-02", 3, None), purchase("2024-03-02", 2, 1, order=2), purchase("2024-03-09", 1, 1, order=2), purchase("2024-03-09", 2, 1, order=2)]
    plans = table(spark, "campaigns", [plan(7, "2024-03-01", "2024-03-03", [1, None, 1], [])])
    rows = baskets.promoted_basket_pairs(table(spark, "purchases", lines), plans, catalogue(spark, [1, 2])).collect()
    assert [tuple(r) for r in rows] == [(7, 1, 2, 1, 1, 2, 1.0, True, False)]


def test_planted_lift_is_found_while_all_products_rise(spark):
    """All products sell twice as much after the start; the promoted one gains ten units a day more."""
    lines, start = [], d("2024-03-20")
    for product in range(1, 12):
        for k in range(-20, 7):
            units = (10 + product % 3) * (2 if k >= 0 else 1) + (10 if product == 1 and k >= 0 else 0)
            lines.append(purchase((start + k * DAY).isoformat(), product, units, order=product))
    plans = table(spark, "campaigns", [plan(7, "2024-03-20", "2024-03-20", [1], [0.1])])
    row = lift.matched_product_lift(table(spark, "purchases", lines), plans, catalogue(spark, range(1, 13))).first()
    assert row.control_ids[:3] == [4, 7, 10] and row.post_units == 7 * (22 + 10)
    assert abs(row.lift_units - (row.post_units - row.baseline_units * row.control_post / row.control_baseline)) < 1e-9
    assert abs(row.lift_units - 70) < 2


def test_calendar_adjusted_lift_matches_least_squares(spark):
    """Sales follow weekdays and two closed holidays; one product gains 3 units a day, a second nothing, a third never sells."""
    rng, first, start = np.random.default_rng(9), d("2024-01-01"), d("2024-03-30")
    closed, lines, sold = {d("2024-02-14"), d("2024-03-06"), d("2024-04-01")}, [], {1: {}, 2: {}}
    for k in range(110):
        day = first + k * DAY
        for product in (1, 2):
            noise = int(rng.integers(0, 3)) if product == 1 else 0
            units = 2 if day in closed else 10 + 5 * (day.weekday() > 4) + noise + (3 if product == 1 and day >= start else 0)
            sold[product][day] = units
            lines.append(purchase(day.isoformat(), product, units, order=k))
    lines += lines[:9] + [purchase("2024-04-02", 1, 99, channel="online")]
    plans = [plan(7, "2024-03-30", "2024-04-02", [1, 2, 3, None, 1], []), plan(8, "2024-01-03", "2024-01-05", [2], []), plan(9, "2024-12-01", "2024-12-05", [2], [])]
    days = table(spark, "holidays", [{"date": day} for day in closed])
    found = lift.calendar_adjusted_lift(table(spark, "purchases", lines), table(spark, "campaigns", plans), days)
    rows = {(r.campaign_id, r.product_id): r for r in found.collect()}
    assert rows.keys() == {(7, 1), (7, 2), (7, 3), (8, 2), (9, 2)}

    past, window = [start - k * DAY for k in range(1, 85)], [start + k * DAY for k in range(rows[7, 1].days)]
    design = lambda dates: np.array([[*(day.weekday() == k for k in range(7)), day in closed] for day in dates], float)
    known, asked = design(past), design(window).sum(axis=0)
    for product in (1, 2):
        units = np.array([sold[product][day] for day in past])
        fit = np.linalg.lstsq(known, units, rcond=None)[0]
        variance = ((units - known @ fit) ** 2).sum() / (84 - 8)
        row = rows[7, product]
        assert row.actual_units == sum(sold[product][day] for day in window)
        assert abs(row.expected_units - asked @ fit) < 1e-6 and abs(row.lift_units - (row.actual_units - asked @ fit)) < 1e-6
        assert abs(row.lift_error - np.sqrt(variance * (len(window) + asked @ np.linalg.inv(known.T @ known) @ asked))) < 1e-5
    assert abs(rows[7, 1].lift_units - 3 * (len(window) - 1)) < 2 * rows[7, 1].lift_error
    assert (rows[7, 3].actual_units, rows[7, 3].lift_units) == (0, 0)
    # Two days of history lack most weekdays, and the last campaign starts after the last sale.
    assert rows[8, 2].expected_units is None and rows[8, 2].actual_units > 0 and rows[9, 2].lift_units is None


def test_flat_sales_give_no_calendar_adjusted_lift(spark):
    """The windows differ in length, and no holiday is known."""
    lines = [purchase((d("2024-01-01") + k * DAY).isoformat(), 1, 4, order=k) for k in range(120)]
    plans = table(spark, "campaigns", [plan(7, "2024-03-01", "2024-03-01", [1], []), plan(8, "2024-02-10", "2024-03-20", [1], [])])
    for bought in (lines, []):
        rows = lift.calendar_adjusted_lift(table(spark, "purchases", bought), plans, table(spark, "holidays", [])).collect()
        assert [r.lift_units is None if not bought else abs(r.lift_units) < 1e-9 for r in rows] == [True, True]


def test_lift_interval_matches_redrawn_baskets(spark):
    """Few large baskets among many without promoted products: sums of such draws are not normal."""
    rng, lines, values = np.random.default_rng(5), [], []
    start = d("2024-03-20")
    for order in range(600):
        day = int(rng.integers(-9, 8))
        held = rng.random() < 0.2
        units = int(rng.geometric(0.2)) if held else 1
        lines.append(purchase((start + day * DAY).isoformat(), 1 if held else 2, units, order=order))
        price = 2.0 * (0.5 if 0 <= day <= 1 else 1)
        values.append(units * price * (-1 / 9 if day < 0 else 1 / 8) if held else 0.0)
    # Repeated lines count once.
    purchases = table(spark, "purchases", lines + lines[:50])
    plans = table(spark, "campaigns", [plan(7, "2024-03-20", "2024-03-21", [1], [0.5]), plan(8, "2024-03-20", "2024-03-21", [99], [])])
    found = {r.campaign_id: r for r in lift.campaign_lift_interval(purchases, plans, catalogue(spark, [1, 2])).collect()}
    draws = [rng.choice(values, len(values)).sum() for _ in range(20_000)]
    low, high = np.quantile(draws, [0.025, 0.975])
    row = found[7]
    assert row.baskets == sum(v != 0 for v in values) and abs(row.daily_lift - sum(values)) < 1e-9
    assert max(abs(row.low - low), abs(row.high - high)) < 0.05 * (high - low)
    assert tuple(found[8]) == (8, 0, 0.0, 0.0, 0.0)


def test_forecast_is_the_least_squares_fit(spark):
    rng, first = random.Random(6), d("2024-01-01")
    closed = [first + k * DAY for k in (10, 31, 75, 90)]
    sold = defaultdict(int)
    lines = []
    for order in range(900):
        day, product, units = first + rng.randrange(100) * DAY, rng.choice([1, 1, 2]), rng.choice([1, 2, 5, -1, None])
        lines.append(purchase(day.isoformat(), product, units, order=order))
        sold[product, day] += units or 0
    lines.append(purchase("2024-04-09", 2, 0, order=-1))
    as_of = first + 71 * DAY
    table_ = demand.forecast_product_demand(table(spark, "purchases", lines + lines[:20]), catalogue(spark, [1, 2, 3]),
                                            table(spark, "holidays", [{"date": day} for day in closed]))
    rows = {(r.product_id, r.date): r for r in table_.collect()}

    def design(day):
        return [(day - first).days, *[day.weekday() == k for k in range(7)], day in closed]

    past, future = [first + k * DAY for k in range(72)], [as_of + k * DAY for k in range(1, 29)]
    assert len(rows) == 3 * 28
    for product in (1, 2, 3):
        fit = np.linalg.lstsq(np.array([design(day) for day in past], float), np.array([sold[product, day] for day in past], float), rcond=None)[0]
        for day in future:
            expected = float(np.array(design(day), float) @ fit)
            row = rows[product, day]
            assert abs(row.forecast_units - (expected if expected >= 0.001 else 0)) < 1e-6 and row.actual_units == sold[product, day]


def test_credit_follows_a_worked_case(spark):
    """Journeys A-B-sold, B-unsold and A-sold: without A nothing is sold but through B first, without B half."""
    event = {"event_type": "home", "uri": "/", "sequence_number": 1}
    visits = [(1, "A", "2024-01-01"), (1, "B", "2024-02-02"), (2, "B", "2024-01-01"), (3, "A", "2024-01-05"), (None, "C", "2024-01-01")]
    events = [{**event, "id": i, "session_id": f"s{i}", "user_id": u, "traffic_source": s, "created_at": ts(f"{t} 10:00:00")} for i, (u, s, t) in enumerate(visits)]
    # A later event of a session changes nothing.
    events.append({**events[0], "id": 99, "sequence_number": 2, "traffic_source": "B"})
    orders = [(10, 1, "2024-02-02"), (11, 3, "2024-01-05"), (12, 3, "2024-01-06"), (13, 2, "2024-03-01")]
    items = [(10, "Complete", 30.0), (10, "Returned", 99.0), (11, "Complete", 10.0), (11, "Complete", None), (12, "Complete", 50.0), (13, "complete", 7.0)]
    found = journeys.journey_source_credit(
        table(spark, "web_events", events),
        table(spark, "web_orders", [{"order_id": o, "user_id": u, "created_at": ts(f"{t} 10:00:00")} for o, u, t in orders]),
        table(spark, "web_order_items", [{"id": i, "order_id": o, "status": s, "sale_price": p} for i, (o, s, p) in enumerate(items)]),
    )
    rows = {r.traffic_source: r for r in found.collect()}
    # Steps: start-A 2, start-B 1; A-B 1, A-sold 1; B-sold 1, B-unsold 1.
    p = 2 / 3 * (1 / 2 + 1 / 2 * 1 / 2) + 1 / 3 * 1 / 2
    effects = {"A": 1 - (1 / 3 * 1 / 2) / p, "B": 1 - (2 / 3 * 1 / 2) / p}
    assert {s: r.visits for s, r in rows.items()} == {"A": 2, "B": 2}
    for source, effect in effects.items():
        assert abs(rows[source].removal_effect - effect) < 1e-12
        assert abs(rows[source].revenue - 40 * effect / sum(effects.values())) < 1e-9


def test_credit_without_sales(spark):
    event = {"id": 1, "user_id": 1, "session_id": "s", "sequence_number": 1, "created_at": ts("2024-01-01 10:00:00"), "traffic_source": "A"}
    none = [table(spark, name, []) for name in ("web_orders", "web_order_items")]
    assert [tuple(r) for r in journeys.journey_source_credit(table(spark, "web_events", [event]), *none).collect()] == [("A", 1, None, None)]


def test_reach_is_close_to_exact_counts(spark, tmp_path):
    """Late lines refresh only their days, and the merged sketches still agree with distinct counts."""
    rng = random.Random(7)
    lines = [purchase((d("2024-01-01") + rng.choice([*range(20), *range(55, 70)]) * DAY).isoformat(), 1, 1, customer=rng.choice([None, *range(3000)]),
                      store=rng.choice([1, 1, 1, 2, None]), order=i) for i in range(8000)]
    late = [{**line, "ingested_at": ts("2025-01-01 00:00:00")} for line in lines[:40]]
    path = str(tmp_path / "sketches")
    folders = []
    for name, rows in (("early", lines[40:]), ("all", lines[40:] + late)):
        folders.append(str(tmp_path / name))
        table(spark, "purchases", rows).write.parquet(f"{folders[-1]}/purchases.parquet")
    insights.shopper_reach(spark, folders[0], path).count()
    found = {(r.date, r.scope, r.store_id): (r.reach_7, r.reach_28) for r in insights.shopper_reach(spark, folders[1], path, ts("2024-12-31 00:00:00")).collect()}
    exact = defaultdict(lambda: (set(), set()))
    last = max(line["sale_date"] for line in lines)
    for line in lines:
        for age in range(28):
            if (day := line["sale_date"] + age * DAY) <= last:
                for key in ((day, "store", line["store_id"]), (day, "chain", None)):
                    for i, length in enumerate((7, 28)):
                        if age < length:
                            exact[key][i].update({line["customer_id"]} - {None})
    idle = {(day, "chain", None) for day in (d("2024-01-01") + k * DAY for k in range(70)) if day <= last} - exact.keys()
    assert found.keys() == exact.keys() | idle and idle
    for key, counts in found.items():
        assert all(abs(n - len(s)) <= 0.05 * len(s) for n, s in zip(counts, exact[key] if key in exact else ((), ())))


def test_ledger_matches_a_day_by_day_loop(spark):
    """Stock carries over, never falls below zero and restarts at counts, repeated and conflicting ones included."""
    rng, first = random.Random(8), d("2024-01-01")
    lines, counts = [], []
    for k in range(60):
        day = first + k * DAY
        for product in (1, 2, 3):
            if rng.random() < 0.5:
                lines.append(purchase(day.isoformat(), product, rng.choice([1, 4, 9, -1, None]), order=len(lines)))
            if rng.random() < 0.15 and (k > 9 or product != 3):
                counts.append({"date": day, "store_id": 10, "product_id": product, "opening_stock": rng.choice([None, 0, 5, 20]), "restock": rng.choice([None, 0, 6])})
                counts += [counts[-1]] if rng.random() < 0.3 else [{**counts[-1], "opening_stock": 7}] if rng.random() < 0.3 else []
    lines += [purchase("2024-01-05", 1, 5, channel="online"), purchase("2024-01-05", 1, 5, store=None)] + lines[:9]
    ledger = stock.stock_ledger(table(spark, "purchases", lines), table(spark, "stock_snapshots", counts)).persist()
    after = {}
    for r in ledger.collect():
        for k in range(((r.until or first + 59 * DAY) - r.date).days + 1):
            after[r.product_id, r.date + k * DAY] = r.closing
    unique_lines = {tuple(line.values()) for line in lines}
    unique_counts = {tuple(c.values()) for c in counts}
    for product in (1, 2, 3):
        now = None
        for day in (first + k * DAY for k in range(60)):
            known = [c[3] for c in unique_counts if c[0] == day and c[2] == product and c[3] is not None]
            now = min(known) if known else now
            came = sum(c[4] or 0 for c in unique_counts if c[0] == day and c[2] == product)
            went = sum(x[5] or 0 for x in unique_lines if x[0] == day and x[4] == product and x[3] == 10 and x[6] == "instore")
            now = None if now is None else max(0, now + came - went)
            assert after.get((product, day)) == now
    plans = table(spark, "campaigns", [plan(7, "2024-01-20", "2024-02-05", [1, 2, 2, 99], [])])
    rows = stock.campaign_stockouts(ledger, plans, table(spark, "stores", [{"store_id": 10}]), catalogue(spark, [1, 2, 3])).collect()
    assert {r.product_id for r in rows} == {1, 2}
    for r in rows:
        days = {day: after.get((r.product_id, day)) for day in (d("2024-01-20") + k * DAY for k in range(17))}
        empty = [day for day, left in days.items() if left == 0]
        assert (r.store_days, r.empty_days, r.first_empty) == (sum(v is not None for v in days.values()), len(empty), min(empty, default=None))
        assert r.sold == sum(x[5] or 0 for x in unique_lines if x[0] in days and x[4] == r.product_id and x[3] == 10 and x[6] == "instore")


def test_discounts_are_weighed_against_the_days_before(spark):
    """A two-day campaign has a baseline of nine days. Product 3 has no cost, 9 is unknown, and 1 keeps its better discount."""
    plans = table(spark, "campaigns", [plan(7, "2024-03-11", "2024-03-12", [1, 2, 3, 1, 9], [0.1, 0.5, 0.5, 0.2])])
    goods = table(spark, "products", [{"product_id": i, "product_name": "p", "retail_price": 10.0, "cost": None if i == 3 else 6.0} for i in (1, 2, 3)])
    lines = [purchase("2024-03-02", 1, 9), purchase("2024-03-01", 1, 50), purchase("2024-03-11", 1, 4), purchase("2024-03-11", 1, 4), purchase("2024-03-13", 1, 50),
             purchase("2024-03-10", 2, 18), purchase("2024-03-12", 2, 6), purchase("2024-03-12", 3, 2), purchase("2024-03-12", 2, 70, channel="online")]
    rows = lift.discount_response(table(spark, "purchases", lines), plans, goods).orderBy("discount").collect()
    expected = [(7, 0.2, 1, 1.0, 2.0, 1.0, 4.0, 4.0), (7, 0.5, 2, 2.0, 4.0, 1.0, 8.0, -3.0)]
    assert len(rows) == 2 and all(tuple(r) == pytest.approx(e) for r, e in zip(rows, expected))


def test_orders_cover_a_week_of_sales_while_in_stock(spark):
    """Against a day-by-day count, with shelves that stay empty for a while, late counts and returned goods."""
    rng, first, last = random.Random(21), d("2024-01-01"), d("2024-02-20")
    lines, counts = [], []
    for product in range(1, 13):
        for k in range(60):
            day = first + k * DAY
            if rng.random() < 0.4:
                lines.append(purchase(day.isoformat(), product, rng.choice([1, 2, 5, -1]), order=len(lines)))
            if rng.random() < 0.08 or (k == 3 and product != 12):
                counts.append({"date": day, "store_id": 10, "product_id": product, "opening_stock": None if product == 12 else rng.choice([0, 3, 9, 30]), "restock": None})
    ledger = stock.stock_ledger(table(spark, "purchases", lines), table(spark, "stock_snapshots", counts)).persist()
    found = {r.product_id: tuple(r)[2:] for r in stock.reorder_needs(ledger, last).collect()}
    rows, expected = {(r.product_id, r.date): r for r in ledger.collect()}, {}
    for product in range(1, 13):
        left, sold, in_stock = None, 0, 0
        for day in (first + k * DAY for k in range((last - first).days + 1)):
            row, recent = rows.get((product, day)), day > last - 28 * DAY
            in_stock += recent and (row is not None or left != 0)
            sold += row.sold if row and recent else 0
            left = row.closing if row else left
        sold = max(sold, 0)
        order = -(-sold * 7 // max(in_stock, 7)) - (left or 0)
        if left is not None and order > 0:
            expected[product] = (left, sold, in_stock, order)
    assert found == expected and 12 not in found and any(e[2] < 28 for e in expected.values())


def test_audiences_match_segments_with_nulls(spark):
    people = [{"customer_id": 1, "age": 30, "is_vip_membership": 1, "family_size": None, "occupation": "Chef"}, {"customer_id": 2, "age": None},
              {"customer_id": 3, "age": 30, "is_vip_membership": 1, "family_size": 2, "occupation": "chef"}]
    scored = spark.createDataFrame([("30 - 39", 1, None, "Chef", 4), (None, None, None, None, 2), ("30 - 39", 1, 2, "Chef", 5)],
                                   "age_group string, is_vip_membership long, family_size long, occupation string, centroid_id long")
    rows = segments.shopper_audiences(table(spark, "shoppers", people), scored).collect()
    assert {r.customer_id: r.centroid_id for r in rows} == {1: 4, 2: 2, 3: None}
