"""Values of the cohort matrix, the written marts, the SQL layer and the approximate reports."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from basketry import jobs
from basketry.operators import approx
from basketry.plans.batch import build_marts_run
from basketry.plans.sql_models import MODELS, sql_model, sql_models_build
from basketry.plans.warehouse import MART_RESULTS, Warehouse


@pytest.fixture
def shop(raw_folder):
    order = lambda i, who, day, status="completed": (i, who, "P1", day, "2", "10", "0.1", "DE", status)
    return raw_folder(
        orders=[
            order(1, "a", "2024-01-10"), order(2, "a", "2024-03-01"), order(3, "b", "2024-02-02"),
            order(4, "c", "2024-02-20"), order(5, "c", "2024-03-20", "cancelled"),
        ],
        customers=[("a", "2024-01-01", "mail", "DE"), ("b", "2024-01-20", "ads", "DE"), ("c", "2024-02-01", "ads", "FR")],
        products=[("P1", "s", "Mug", "home", "b", "4")],
        refunds=[(1, 3, "2024-02-10", "5", "broken")],
        marketing_spend=[("2024-01-03", "ads", "x", "20")],
    )


def test_cohort_matrix_fills_empty_cells_with_zero(spark, shop):
    rows = jobs.cohort_matrix_job(spark, shop)
    assert rows.columns == ["cohort_month", "0", "1", "2"]
    assert [tuple(r) for r in rows.collect()] == [("2024-01", 0.5, 0.5, 0.5), ("2024-02", 1.0, 0.0, 0.0)]


def test_written_marts_hold_the_rows_of_each_result(spark, shop, tmp_path):
    out = str(tmp_path / "marts")
    counts = {r["result"]: r["row_count"] for r in build_marts_run(spark, shop, out).collect()}
    assert counts == {
        "fact_order_lines": 4, "daily_revenue": 4, "customer_ltv": 3, "cohort_retention": 4, "product_profitability": 1,
        "marketing_roi": 4, "rfm_segments": 3,
    }
    for name in MART_RESULTS:
        expected = Warehouse(spark, shop).result(name)
        written = spark.read.parquet(f"{out}/{name}")
        assert written.columns == expected.columns
        assert sorted(map(str, written.collect())) == sorted(map(str, expected.collect())), name
    value = {r["customer_id"]: r["ltv"] for r in spark.read.parquet(f"{out}/customer_ltv").collect()}
    assert value == {"a": Decimal(36), "b": Decimal(13), "c": Decimal(18)}


def test_sql_layer_counts_the_rows_of_each_model(spark, shop):
    counts = {r["model"]: r["row_count"] for r in sql_models_build(spark, shop).collect()}
    assert counts["stg_orders"] == 5 and counts["mart_cohort_retention"] == 4
    assert counts == {model: sql_model(spark, shop, model).count() for model in MODELS}


def test_approximate_reports_stay_within_their_errors(spark):
    draw = random.Random(8)
    days = [dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)]
    # One product has about half of the orders.
    rows = [
        (draw.choice(days), f"c{draw.randrange(3000)}", draw.choice(["hot"] * 100 + [f"p{i}" for i in range(120)]), Decimal(draw.randrange(10_000)))
        for _ in range(12_000)
    ]
    fact = spark.createDataFrame(
        [(*r, r[0].strftime("%Y-%m")) for r in rows],
        "order_date timestamp_ntz, customer_id string, product_id string, gross_revenue decimal(38,11), order_month string",
    )
    buyers, values = defaultdict(set), defaultdict(list)
    for day, customer, _, value in rows:
        buyers[day.date()].add(customer)
        values[day.strftime("%Y-%m")].append(float(value))
    for r in approx.approx_daily_customers(fact).collect():
        assert r["customers_estimate"] == pytest.approx(len(buyers[r["date"]]), rel=0.05)
    for r in approx.approx_order_value_quantiles(fact).collect():
        month = sorted(values[r["order_month"]])
        for q, answer in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            rank = q * len(month)
            assert month[int(rank - 0.01 * len(month))] <= answer <= month[min(len(month) - 1, int(rank + 0.01 * len(month)))]
    products = Counter(r[2] for r in rows)
    assert {r["product_id"]: r["order_estimate"] for r in approx.approx_top_products(fact).collect()} == {
        p: n for p, n in products.items() if n >= 0.01 * len(rows)
    }
