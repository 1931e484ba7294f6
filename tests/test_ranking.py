"""Exact distributed rank, quantile bins and RFM scoring."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.operators.ranking import exact_rank, quantile_bin
from basketry.operators.rfm import rfm_segments


@pytest.mark.parametrize(
    "n, expected", [(1, "3"), (2, "12"), (7, "1123455"), (12, "111223344555"), (5, "12345")]
)
def test_quantile_bins_follow_rank_based_qcut(spark, n, expected):
    df = spark.range(1, n + 1).withColumnRenamed("id", "rank")
    got = "".join(str(r[0]) for r in df.orderBy("rank").select(quantile_bin("rank", n)).collect())
    assert got == expected


@pytest.mark.parametrize("rows", [1, 7, 500])
def test_exact_rank_matches_a_global_row_number(spark, rows):
    rng = random.Random(3)
    data = [(i, rng.choice([0, 1, 1, 2, 5, 5, 5, 9])) for i in range(rows)]
    df = spark.createDataFrame(data, "seq long, v long")
    n = len(data)
    ranked = exact_rank(df, [-F.col("v"), F.col("seq")], name="r")
    expected = df.withColumn("e", F.row_number().over(Window.orderBy(F.desc("v"), "seq")))
    mismatches = ranked.join(expected, ["seq", "v"]).filter(F.col("r") != F.col("e")).count()
    assert ranked.count() == n and mismatches == 0


def _ltv(spark, rows):
    schema = (
        "customer_id string, acquisition_channel string, orders long, revenue decimal(38,11), "
        "last_order_date timestamp_ntz, _seq long"
    )
    return spark.createDataFrame(rows, schema)


def test_best_customers_score_111_by_default_and_555_when_reversed(spark):
    base = dt.datetime(2025, 4, 1)
    data = [
        (f"C{i}", "organic", 10 - i, Decimal(1000 - 100 * i), base - dt.timedelta(days=i), i) for i in range(5)
    ]
    ltv = _ltv(spark, data)
    default = {r["customer_id"]: r["rfm_score"] for r in rfm_segments(ltv, order="_seq").collect()}
    high = {r["customer_id"]: r["rfm_score"] for r in rfm_segments(ltv, order="_seq", best_is_high=True).collect()}
    assert default["C0"] == "111" and default["C4"] == "555"
    assert high["C0"] == "555" and high["C4"] == "111"


def test_recency_is_floor_of_elapsed_days_and_999_without_orders(spark):
    last = dt.datetime(2025, 3, 1, 23, 0)
    ltv = _ltv(spark, [("C1", "email", 1, Decimal(10), last, 1), ("C2", "email", 0, Decimal(0), None, 2)])
    ref = last + dt.timedelta(hours=26)
    got = {r["customer_id"]: r["recency_days"] for r in rfm_segments(ltv, reference_date=ref, order="_seq").collect()}
    assert got == {"C1": 1, "C2": 999}
    default = {r["customer_id"]: r["recency_days"] for r in rfm_segments(ltv, order="_seq").collect()}
    assert default == {"C1": 1, "C2": 999}


def test_segment_rules_first_match_wins(spark):
    from basketry.operators.rfm import segment_rule

    cases = [
        ((5, 5, 5, 3), "Champions"), ((1, 4, 3, 3), "Loyal Customers"), ((3, 1, 4, 1), "Big Spenders"),
        ((2, 1, 3, 1), "At Risk"), ((4, 1, 1, 1), "New Customers"), ((3, 3, 3, 2), "Regular"),
    ]
    df = spark.createDataFrame([c for c, _ in cases], "r int, f int, m int, freq long")
    got = [r[0] for r in df.select(segment_rule(F.col("r"), F.col("f"), F.col("m"), F.col("freq"))).collect()]
    assert got == [s for _, s in cases]


def test_rfm_scores_match_a_plain_sort_with_many_ties(spark):
    rng = random.Random(9)
    base = dt.datetime(2025, 4, 1)
    data = [
        (f"C{i % 90}", "email", rng.choice([0, 1, 1, 2, 3]), Decimal(rng.choice([0, 10, 10, 25, 40])),
         None if rng.random() < 0.1 else base - dt.timedelta(days=rng.randint(0, 30)), i)
        for i in range(240)
    ]
    rows = {r["_seq"]: r for r in rfm_segments(_ltv(spark, data), order="_seq").collect()}
    n = len(data)
    for measure, score, sign in (("recency_days", "r_score", 1), ("frequency", "f_score", -1), ("monetary", "m_score", -1)):
        for rank, seq in enumerate(sorted(rows, key=lambda q: (sign * rows[q][measure], q))):
            assert rows[seq][score] == max(1, (5 * rank + n - 2) // (n - 1)), (measure, seq)
