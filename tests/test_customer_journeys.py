"""Ad attribution, baskets, second purchases, refunds over time and recommendations, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from basketry import jobs
from basketry.models.recommendations import hit_rate, recommend
from basketry.operators.attribution import multi_touch_attribution, next_orders
from basketry.operators.baskets import baskets, products_bought_together
from basketry.operators.refund_triangle import refund_development
from basketry.operators.reports import orphan_references
from basketry.operators.repurchase import second_purchase_curve
from basketry.plans.warehouse import Warehouse

START = dt.datetime(2024, 1, 1)
ORDERS = "order_id bigint, customer_id string, order_date timestamp_ntz, order_month string, net_revenue decimal(38,11)"
TOUCHES = "touch_id bigint, customer_id string, touch_time timestamp_ntz, channel string, campaign string, cost decimal(14,4)"


def _orders(spark, rows):
    full = [(i, c, t, t.strftime("%Y-%m") if t else "NaT", Decimal(v)) for i, c, t, v in rows]
    return spark.createDataFrame(full, ORDERS)


def _journeys(seed: int, hours: int):
    draw = random.Random(seed)
    # One customer has most orders; whole hours make ties and exact limits likely.
    who = lambda: draw.choice(["hot"] * 6 + ["a", "b", None])
    when = lambda: None if draw.random() < 0.05 else START + dt.timedelta(hours=draw.randrange(hours))
    orders = [(i, who(), when(), draw.randrange(-50, 500)) for i in range(60)]
    touches = [(i, who(), when(), draw.choice("xy"), draw.choice(["1", None]), Decimal(draw.randrange(3))) for i in range(150)]
    return orders, touches


@pytest.mark.parametrize("hours", [48, 24 * 400])
def test_touches_lead_to_the_next_order_within_reach(spark, hours):
    orders, touches = _journeys(hours, hours)
    expected = {}
    for touch, customer, time, *_ in touches:
        later = [
            (at, order) for order, buyer, at, _ in orders
            if customer and customer == buyer and time and at and time <= at <= time + dt.timedelta(hours=720)
        ]
        if later:
            expected[touch] = min(later)[1]
    got = next_orders(spark.createDataFrame(touches, TOUCHES), _orders(spark, orders))
    assert {r.touch_id: r.order_id for r in got.collect()} == expected and expected
    assert got.count() == len(expected)


def test_the_last_second_within_reach_counts(spark):
    late = START + dt.timedelta(days=30)
    touches = [(1, "a", START, "x", None, Decimal(1)), (2, "a", START - dt.timedelta(seconds=1), "x", None, Decimal(1))]
    got = next_orders(spark.createDataFrame(touches, TOUCHES), _orders(spark, [(9, "a", late, 5)])).collect()
    assert [(r.touch_id, r.order_id) for r in got] == [(1, 9)]


def test_attributed_revenue_adds_up_and_costs_stay(spark):
    orders, touches = _journeys(3, 24 * 90)
    rows = multi_touch_attribution(_orders(spark, orders), spark.createDataFrame(touches, TOUCHES)).collect()
    assert sum(r.attributed_revenue for r in rows) == pytest.approx(sum(v for *_, v in orders))
    assert sum(r.touches for r in rows) == len(touches) and sum(r.cost for r in rows) == sum(t[5] for t in touches)
    assert len({(r.month, r.channel, r.campaign) for r in rows}) == len(rows)
    assert all((r.roas is None) == (r.cost == 0) for r in rows)
    nothing = multi_touch_attribution(_orders(spark, []), spark.createDataFrame([], TOUCHES))
    assert nothing.count() == 0


def _baskets(spark, sets):
    return spark.createDataFrame([(sorted(s),) for s in sets], "products array<string>")


def test_partners_equal_plain_pair_counting(spark):
    draw = random.Random(8)
    sets = [set(draw.choices("abcdefghijklmnop", k=draw.randrange(1, 9))) for _ in range(120)] + [set("abcdefghijklmnop")]
    together, own = Counter(), Counter(p for s in sets for p in s)
    for s in sets:
        together.update(permutations(s, 2))
    rows = products_bought_together(_baskets(spark, sets)).collect()
    partners = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.product_id, r.rank)):
        partners[r.product_id].append(r.other_product_id)
        n = together[r.product_id, r.other_product_id]
        assert (r.baskets, r.confidence) == (n, n / own[r.product_id])
        assert r.lift == pytest.approx(n * len(sets) / own[r.product_id] / own[r.other_product_id])
    for product in own:
        expected = sorted((q for p, q in together if p == product), key=lambda q: (-together[product, q], q))
        assert partners[product] == expected[:10]


def test_baskets_leave_out_what_is_no_basket(spark):
    orders = spark.createDataFrame(
        [(1, "a", None, "completed"), (2, "a", None, "cancelled"), (3, "b", None, "completed")],
        "order_id bigint, customer_id string, order_date timestamp_ntz, status string",
    )
    items = [(1, "p"), (1, "q"), (1, "p"), (2, "p"), (3, None), (None, "p"), (4, "p")]
    found = baskets(spark.createDataFrame(items, "order_id bigint, product_id string"), orders).collect()
    assert [(r.order_id, r.products) for r in found] == [(1, ["p", "q"])]


def test_second_purchases_count_recent_buyers_fairly(spark):
    def at(day, hour=0):
        return START + dt.timedelta(days=day, hours=hour)

    rows = [
        ("a", at(0, 5)), ("a", at(0, 20)),  # the same day
        ("b", at(0, 12)), ("b", at(2, 11)), ("b", at(2, 11)),  # not yet two whole days later
        ("c", at(1)), ("d", at(9)), (None, at(0)), ("e", None), ("f", at(4)), ("f", at(10)),
    ]
    orders = spark.createDataFrame(rows, "customer_id string, order_date timestamp_ntz")
    got = [tuple(r) for r in second_purchase_curve(orders).orderBy("day").collect()]
    # Waiting times: a 0, b 1, f 6; c is watched for 9 days and d for 1.
    assert [r[:3] for r in got] == [(0, 5, 1), (1, 4, 1), (6, 2, 1)]
    assert [r[4] for r in got] == pytest.approx([1 - 4 / 5, 1 - 4 / 5 * 3 / 4, 1 - 4 / 5 * 3 / 4 / 2])


def test_everyone_coming_back_on_one_day_makes_the_share_one(spark):
    rows = [(c, START + dt.timedelta(days=d)) for c in "abc" for d in (0, 7)]
    got = second_purchase_curve(spark.createDataFrame(rows, "customer_id string, order_date timestamp_ntz")).collect()
    assert [tuple(r) for r in got] == [(7, 3, 3, 1.0, 1.0)]
    assert second_purchase_curve(spark.createDataFrame([], "customer_id string, order_date timestamp_ntz")).count() == 0


def test_refunds_develop_until_they_equal_the_fact(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/odd")
    last = {}
    for r in refund_development(wh.clean_orders, wh.clean_refunds).orderBy("months_after").collect():
        last.setdefault(r.order_month, []).append(r)
    fact = wh.fact_order_lines.where("order_date IS NOT NULL").groupBy("order_month").agg(F.sum("net_revenue").alias("v"))
    assert {m: rows[-1].net_revenue for m, rows in last.items()} == {r.order_month: r.v for r in fact.collect()}
    assert all(rows[0].months_after == 0 for rows in last.values())


def test_recommendations_are_new_and_beat_best_sellers_on_hidden_purchases(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.01")
    found = baskets(wh.raw("order_items"), wh.clean_orders).where("customer_id IS NOT NULL").cache()
    # Hide one product, chosen by hash, of each customer's latest basket with several.
    latest = found.where("size(products) > 1").groupBy("customer_id").agg(F.max_by("order_id", "order_date").alias("order_id"))
    hidden = found.join(latest, ["customer_id", "order_id"]).select(
        "customer_id", F.element_at("products", (F.pmod(F.xxhash64("order_id"), F.size("products")) + 1).cast("int")).alias("product_id")
    )
    known = found.join(hidden, "customer_id", "left").select(
        "customer_id", F.filter("products", lambda p: ~p.eqNullSafe(F.col("product_id"))).alias("products")
    ).cache()
    purchases = known.select("customer_id", F.explode("products").alias("product_id")).distinct().cache()
    recommended = recommend(purchases, known).cache()
    assert recommended.join(purchases, ["customer_id", "product_id"]).count() == 0
    assert recommended.groupBy("customer_id").count().where("count > 10").count() == 0
    best = known.select(F.explode("products").alias("product_id")).groupBy("product_id").count().orderBy(F.desc("count")).limit(10)
    sellers = purchases.select("customer_id").distinct().crossJoin(best.select("product_id"))
    ours, plain = hit_rate(recommended, hidden), hit_rate(sellers, hidden)
    assert ours > 1.3 * plain > 0


def test_recommendations_leave_out_orders_without_basket_lines(spark, data_dir):
    folder = f"{data_dir}/odd"
    bought = Warehouse(spark, folder).clean_orders.where("status <> 'cancelled'").select("customer_id", "product_id")
    got = jobs.product_recommendations_job(spark, folder)
    assert got.join(bought, ["customer_id", "product_id"]).count() == 0 and got.count() > 0


def test_recommendations_move_each_customer_once_and_add_up_chances(spark):
    sets = [["a", "b"], ["a", "b", "c"], ["b", "c"], ["c", "d"]]
    bought = [("x", "a"), ("x", "b"), ("y", "d"), ("z", "alone")]
    found = spark.createDataFrame([(s,) for s in sets], "products array<string>")
    got = recommend(spark.createDataFrame(bought, "customer_id string, product_id string"), found)
    own = Counter(p for s in sets for p in s)
    together = Counter(pair for s in sets for pair in permutations(s, 2))
    expected = {}
    for who in "xyz":
        has = {p for c, p in bought if c == who}
        score = {p: sum(together[h, p] / (own[h] + 10) for h in has if h in own) for p in own if p not in has}
        for rank, p in enumerate(sorted(score, key=lambda p: (-score[p], -own[p], p)), 1):
            expected[who, p] = rank, pytest.approx(score[p], abs=1e-9)
    assert {(r.customer_id, r.product_id): (r["rank"], r.score) for r in got.collect()} == expected
    # Offers are scored where the customer's rows are, not dealt again by product.
    assert "LeftAnti" not in got._jdf.queryExecution().executedPlan().toString()


def test_orphans_are_counted_without_joining_the_tables(spark):
    def table(columns, *rows):
        return spark.createDataFrame(list(rows), columns)

    orders = table("order_id bigint, customer_id string, product_id string", (1, "a", "p"), (2, " a", None), (3, " a", "q"))
    paid = table("order_id bigint", (1,), (7,), (7,), (None,))
    got = orphan_references(orders, table("customer_id string", ("a",), ("a",), (None,)), table("product_id string", ("p",)), paid, paid)
    assert sorted(map(tuple, got.collect())) == [
        ("orders", "customer_id", " a", 2), ("orders", "product_id", "q", 1), ("payments", "order_id", "7", 2), ("refunds", "order_id", "7", 2),
    ]
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()
