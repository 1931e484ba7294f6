"""Learned models: k-means fixed point, seasonal forecast recovery, churn labels and AUC."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from basketry.models.forecast import learned_revenue_forecast
from basketry.models.kmeans import customer_kmeans_segments
from basketry.plans.warehouse import Warehouse


def _rfm(spark, rows):
    schema = "customer_id string, recency_days long, frequency long, monetary decimal(38,11), _seq long"
    return spark.createDataFrame(rows, schema)


def _points(rows):
    pts = np.array(
        [[math.log1p(r), math.log1p(f), math.log1p(max(float(m), 0.0))] for _, r, f, m, _ in rows]
    )
    sd = pts.std(axis=0)
    return np.where(sd > 0, (pts - pts.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)


def test_kmeans_is_a_lloyd_fixed_point(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(300):
        group = i % 3
        rows.append((f"C{i}", int(5 + 200 * group + rng.integers(0, 20)), int(1 + 4 * group + rng.integers(0, 2)),
                     Decimal(int(50 + 900 * group + rng.integers(-40, 40))), i))
    rows += [("C0", rows[0][1], rows[0][2], rows[0][3], 1000), ("CN", 999, 0, Decimal(-5), 1001)]
    got = customer_kmeans_segments(_rfm(spark, rows)).collect()
    assert len(got) == len(rows)
    points = _points(rows)
    labels = np.array([r["cluster"] for r in got])
    # Output rows follow the input rows one to one; match them by customer and position.
    order = {}
    for idx, r in enumerate(rows):
        order.setdefault(r[0], []).append(idx)
    index = np.array([order[r["customer_id"]].pop(0) for r in got])
    pts = points[index]
    k = labels.max() + 1
    assert k == 5 and set(labels) == set(range(5))
    centroids = np.array([pts[labels == j].mean(axis=0) for j in range(k)])
    dists = np.linalg.norm(pts[:, None, :] - centroids[None, :, :], axis=2)
    own = dists[np.arange(len(pts)), labels]
    assert np.all(own <= dists.min(axis=1) * (1 + 1e-9) + 1e-12)
    reported = np.array([r["distance"] for r in got])
    assert np.allclose(reported, own, rtol=1e-6, atol=1e-9)


def test_kmeans_uses_fewer_clusters_than_distinct_points(spark):
    rows = [("A", 1, 1, Decimal(10), 1), ("B", 1, 1, Decimal(10), 2), ("C", 30, 4, Decimal(500), 3)]
    got = customer_kmeans_segments(_rfm(spark, rows)).collect()
    assert sorted({r["cluster"] for r in got}) == [0, 1]
    assert all(r["distance"] == pytest.approx(0.0, abs=1e-12) for r in got)


def test_seasonal_forecast_recovers_an_exact_signal(spark):
    start = dt.date(2023, 1, 1)

    def signal(t):
        return 1000 + 2.5 * t + 80 * math.sin(2 * math.pi * t / 7) + 300 * math.cos(2 * math.pi * t / 365.25)

    history = [(start + dt.timedelta(days=t), Decimal(str(round(signal(t), 6)))) for t in range(800)]
    daily = spark.createDataFrame(history, "date date, revenue decimal(38,11)")
    got = learned_revenue_forecast(daily, periods=14).orderBy("date").collect()
    assert len(got) == 14
    for step, row in enumerate(got, start=1):
        assert row["date"] == dt.datetime.combine(start + dt.timedelta(days=799 + step), dt.time())
        assert row["forecast_revenue"] == pytest.approx(signal(799 + step), rel=1e-6)
    assert learned_revenue_forecast(daily, periods=0).count() == 0


@pytest.fixture(scope="module")
def sample_warehouse(spark, data_dir):
    return Warehouse(spark, os.path.join(data_dir, "sf0.01"))


def test_churn_labels_follow_the_cutoff_and_the_model_ranks_well(spark, sample_warehouse):
    from basketry.models.churn import churn_propensity

    fact = sample_warehouse.table("fact_order_lines")
    customers = sample_warehouse.table("clean_customers")
    scored = churn_propensity(fact, customers)
    rows = scored.collect()
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    # Brute force the labels from the collected order dates.
    orders = fact.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()).select(
        "customer_id", "order_date"
    ).collect()
    end = max(o["order_date"] for o in orders)
    cutoff = end - dt.timedelta(days=90)
    known = {r["customer_id"] for r in customers.select("customer_id").collect()}
    before = {o["customer_id"] for o in orders if o["order_date"] < cutoff} & known
    after = {o["customer_id"] for o in orders if cutoff <= o["order_date"] <= end}
    expected = {c: 0 if c in after else 1 for c in before}
    assert {r["customer_id"]: r["label"] for r in rows} == expected
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.65


def test_predicted_ltv_extends_historical_value(spark, sample_warehouse):
    from basketry.models.lifetime_value import predicted_ltv

    ltv = sample_warehouse.table("customer_ltv")
    got = predicted_ltv(sample_warehouse.table("fact_order_lines"), ltv).collect()
    assert len(got) == ltv.count()
    assert all(r["predicted_revenue"] >= 0 for r in got)
    assert all(r["predicted_ltv"] == pytest.approx(r["historical_ltv"] + r["predicted_revenue"]) for r in got)
