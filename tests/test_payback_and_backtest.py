"""Forecast backtest, channel payback and payment latency against plain Python, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from basketry.operators.backtest import forecast_backtest
from basketry.operators.capture_latency import payment_capture_latency
from basketry.operators.payback import channel_payback

FACT = "customer_id string, order_date timestamp_ntz, gross_profit decimal(38,11)"
CUSTOMERS = "customer_id string, signup_date timestamp_ntz, acquisition_channel string"
SPEND = "spend_date timestamp_ntz, channel string, spend decimal(14,4)"


def test_backtest_never_sees_later_revenue(spark):
    start = dt.date(2024, 1, 1)
    # Revenue jumps on the last day; a forecast that saw it would not miss by 90.
    days = [(start + dt.timedelta(days=d), Decimal(v)) for d, v in ((0, 10), (1, 10), (4, 100))]
    rows = {r.horizon: r for r in forecast_backtest(spark.createDataFrame(days, "date date, revenue decimal(38,11)")).collect()}
    assert {h: r.forecasts for h, r in rows.items()} == {1: 1, 3: 1, 4: 1}
    assert rows[1].mean_error == 0 and rows[3].mean_error == rows[4].mean_error == -90
    assert rows[3].relative_error == pytest.approx(0.9)


def test_backtest_without_days_or_revenue(spark):
    schema = "date date, revenue decimal(38,11)"
    assert forecast_backtest(spark.createDataFrame([], schema)).count() == 0
    zero = [(dt.date(2024, 1, d), Decimal(0)) for d in (1, 2)]
    assert forecast_backtest(spark.createDataFrame(zero, schema)).first().relative_error is None


def test_payback_is_the_first_month_that_covers_the_spend(spark):
    at = lambda month: dt.datetime(2024, month, 15)
    customers = [("a", at(1), "ads"), ("a", at(1), "ads"), ("b", at(1), "ads"), ("c", at(1), "mail"), ("d", None, "ads"), ("e", at(2), "ads")]
    fact = [
        ("a", at(1), 30), ("b", at(3), 70), ("b", at(4), -50), ("a", None, 999), ("c", at(2), 5), ("d", at(1), 999),
        ("e", at(1), 999), ("e", at(5), None),
    ]
    spend = [(at(1), "ads", 60), (at(1), "ads", 40), (at(2), "ads", 1), (at(3), "tv", 1)]
    money = lambda rows: [(*r[:2], None if r[2] is None else Decimal(r[2])) for r in rows]
    got = channel_payback(
        spark.createDataFrame(money(fact), FACT), spark.createDataFrame(customers, CUSTOMERS), spark.createDataFrame(money(spend), SPEND)
    )
    assert {(r.cohort_month, r.channel): tuple(r)[2:] for r in got.collect()} == {
        ("2024-01", "ads"): (2, 100, 50, 2),
        ("2024-01", "mail"): (1, 0, 5, None),
        ("2024-02", "ads"): (1, 1, 0, None),
    }


def test_latency_quantiles_keep_their_rank_error(spark):
    draw = random.Random(4)
    start = dt.datetime(2024, 3, 1)
    orders = [(i, start + dt.timedelta(minutes=draw.randrange(40_000)), draw.choice(["completed"] * 9 + ["cancelled"])) for i in range(4000)]
    orders.append((9999, None, "completed"))
    payments = [
        (i, draw.randrange(4200), start + dt.timedelta(minutes=draw.randrange(60_000)) if draw.random() < 0.95 else None,
         draw.choice(["card", "card", "cash", None]), draw.choice(["captured", "captured", "failed"]))
        for i in range(9000)
    ] + [(9001, 9999, start, "card", "captured"), (9002, None, start, "card", "captured")]
    first = {}
    for payment, order, paid, method, status in payments:
        if paid and status == "captured":
            first[order] = min(first.get(order, (dt.datetime.max, 0, None)), (paid, payment, method), key=lambda p: p[:2])
    hours = defaultdict(list)
    for order, placed, status in orders:
        if placed and status != "cancelled" and order in first:
            paid, _, method = first[order]
            hours[placed.strftime("%Y-%m"), method].append((paid - placed).total_seconds() / 3600)
    got = payment_capture_latency(
        spark.createDataFrame(orders, "order_id bigint, order_date timestamp_ntz, status string"),
        spark.createDataFrame(payments, "payment_id bigint, order_id bigint, payment_date timestamp_ntz, payment_method string, status string"),
    ).collect()
    assert {(r.order_month, r.payment_method): r.orders for r in got} == {k: len(v) for k, v in hours.items()}
    for row in got:
        values = sorted(hours[row.order_month, row.payment_method])
        n = len(values)
        assert row.mean_hours == pytest.approx(sum(values) / n)
        for q, answer in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            low, high = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert values[low - 1] - 1e-9 <= answer <= values[high - 1] + 1e-9
