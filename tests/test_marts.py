"""Fact table, marts and analytics on small hand-built exports with worked answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from basketry.operators import analytics
from basketry.plans import sql_models
from basketry.plans.warehouse import Warehouse


def order(oid, cust="C1", prod="P1", date="2025-01-05 10:00:00", qty="1", price="100", disc="0", status="completed"):
    return (oid, cust, prod, date, qty, price, disc, "DE", status)


def customer(cid, signup="2025-01-01", channel="organic", country="DE"):
    return (cid, signup, channel, country)


PRODUCT = ("P1", "S1", "Mug", "home", "Acme", "40")


def rows(df, key=None):
    out = [r.asDict() for r in df.collect()]
    return sorted(out, key=lambda r: r[key]) if key else out


def test_refunds_raise_margin_and_net_revenue_falls(spark, raw_folder):
    folder = raw_folder(
        orders=[order(1)], customers=[customer("C1")], products=[PRODUCT],
        refunds=[(1, 1, "2025-02-01", "20", "damaged"), (2, 1, None, "30", None)],
    )
    wh = Warehouse(spark, folder)
    fact = rows(wh.result("fact_order_lines"))
    assert len(fact) == 1
    f = fact[0]
    assert (f["gross_revenue"], f["cogs"], f["gross_profit"], f["refund_amount"], f["net_revenue"]) == (
        Decimal("100"), Decimal("40"), Decimal("60"), Decimal("50"), Decimal("50"),
    )
    assert (f["order_month"], f["order_week"]) == ("2025-01", "2024-12-30/2025-01-05")
    product = rows(wh.result("product_profitability"))[0]
    assert product["gross_margin"] == pytest.approx(1.2) and product["refund_rate"] == pytest.approx(1.0)
    daily = rows(wh.result("daily_revenue"))[0]
    assert daily["revenue"] == Decimal("50") and daily["gross_margin"] == pytest.approx(1.2)


def test_fully_refunded_order_gives_null_mart_margin_and_zero_kpi_margin(spark, raw_folder):
    folder = raw_folder(orders=[order(1)], customers=[customer("C1")], products=[PRODUCT], refunds=[(1, 1, None, "100", None)])
    wh = Warehouse(spark, folder)
    assert rows(wh.result("daily_revenue"))[0]["gross_margin"] is None
    kpi = rows(wh.result("kpi_summary"))[0]
    assert kpi["gross_margin"] == 0.0 and kpi["refund_rate"] == 0.0


def test_sql_daily_revenue_is_before_refunds(spark, raw_folder):
    folder = raw_folder(orders=[order(1)], customers=[customer("C1")], products=[PRODUCT], refunds=[(1, 1, None, "20", None)])
    assert rows(Warehouse(spark, folder).result("daily_revenue"))[0]["revenue"] == Decimal("80")
    sql = rows(sql_models.sql_model(spark, folder, "mart_daily_revenue"))
    assert sql[0]["revenue"] == Decimal("100")


def test_unknown_product_and_unknown_customer(spark, raw_folder):
    folder = raw_folder(
        orders=[order(1, prod="PX"), order(2, cust="CX", date="2025-01-06")],
        customers=[customer("C1")], products=[PRODUCT],
    )
    wh = Warehouse(spark, folder)
    fact = rows(wh.result("fact_order_lines"), "order_id")
    assert fact[0]["gross_profit"] is None and fact[0]["cogs"] is None
    daily = rows(wh.result("daily_revenue"), "date")
    assert daily[0]["gross_profit"] == Decimal("0")
    assert [p["product_id"] for p in rows(wh.result("product_profitability"))] == ["P1"]
    ltv = rows(wh.result("customer_ltv"))
    assert [(r["customer_id"], r["orders"]) for r in ltv] == [("C1", 1)]
    sql_ltv = {r["customer_id"] for r in rows(sql_models.sql_model(spark, folder, "mart_customer_ltv"))}
    assert sql_ltv == {"C1", "CX"}
    assert all(r["channel"] == "organic" for r in rows(wh.result("marketing_roi")))


def test_undated_order_counts_in_ltv_and_as_nat_month(spark, raw_folder):
    folder = raw_folder(orders=[order(1, date="2024-02-30")], customers=[customer("C1")], products=[PRODUCT])
    wh = Warehouse(spark, folder)
    assert rows(wh.result("daily_revenue")) == []
    assert rows(wh.result("cohort_retention")) == []
    assert rows(wh.result("customer_ltv"))[0]["revenue"] == Decimal("100")
    months = {(r["month"], r["channel"]): r for r in rows(wh.result("marketing_roi"))}
    assert months[("NaT", "organic")]["revenue"] == Decimal("100")


def test_cohort_periods_are_calendar_months(spark, raw_folder):
    folder = raw_folder(
        orders=[
            order(1, date="2024-12-31 23:00:00"), order(2, date="2025-01-01 00:00:01"),
            order(3, date="2025-03-31"), order(4, cust="C2", date="2025-01-20"),
        ],
        customers=[customer("C1", "2025-01-15"), customer("C2", "2025-01-02"), customer("C3", "2025-01-30"), customer("C4", None)],
        products=[PRODUCT],
    )
    cells = rows(Warehouse(spark, folder).result("cohort_retention"), "period_number")
    assert [(c["cohort_month"], c["period_number"], c["active_customers"], c["cohort_size"]) for c in cells] == [
        ("2025-01", 0, 2, 3), ("2025-01", 2, 1, 3),
    ]
    assert cells[0]["retention_rate"] == pytest.approx(2 / 3)


def test_marketing_roi_cells_with_one_measure(spark, raw_folder):
    folder = raw_folder(
        orders=[order(1, cust="C1", date="2025-02-10")],
        customers=[customer("C1", "2025-01-01", "email"), customer("C2", "2025-03-05", "social")],
        products=[PRODUCT],
        marketing_spend=[("2025-04-01", "display", "d1", "50")],
    )
    cells = {(r["month"], r["channel"]): (r["roas"], r["cac"]) for r in rows(Warehouse(spark, folder).result("marketing_roi"))}
    assert cells[("2025-04", "display")] == (0.0, None)
    assert cells[("2025-02", "email")] == (None, None)
    assert cells[("2025-03", "social")] == (None, 0.0)
    assert cells[("2025-01", "email")] == (None, 0.0)


def test_channel_ranking_is_an_unweighted_mean(spark, raw_folder):
    folder = raw_folder(
        orders=[order(1, cust="C1", price="10", date="2025-01-10"), order(2, cust="C1", price="300", date="2025-02-10")],
        customers=[customer("C1", "2025-01-01", "email")],
        products=[PRODUCT],
        marketing_spend=[("2025-01-01", "email", "n", "10"), ("2025-02-01", "email", "n", "100")],
    )
    ranking = rows(Warehouse(spark, folder).result("channel_roas_ranking"))
    assert ranking[0]["channel"] == "email" and ranking[0]["mean_roas"] == pytest.approx(2.0) and ranking[0]["rank"] == 1


def test_growth_skips_gaps_and_forecast_uses_rows(spark, raw_folder):
    folder = raw_folder(
        orders=[order(1, date="2025-01-05", price="100"), order(2, date="2025-03-05", price="150"), order(3, date="2025-03-07", price="50")],
        customers=[customer("C1")], products=[PRODUCT],
    )
    wh = Warehouse(spark, folder)
    growth = rows(wh.result("monthly_growth"), "month")
    assert [g["month"] for g in growth] == ["2025-01", "2025-03"]
    assert growth[1]["revenue_mom_change"] == pytest.approx(1.0)
    latest = rows(wh.result("latest_month_change"))
    assert [r["month"] for r in latest] == ["2025-03"]
    forecast = rows(wh.result("revenue_forecast"), "date")
    assert len(forecast) == 14 and forecast[0]["date"] == dt.datetime(2025, 3, 8)
    assert forecast[0]["forecast_revenue"] == pytest.approx(100.0)
    assert rows(analytics.revenue_forecast(wh.table("daily_revenue"), periods=0)) == []
    with pytest.raises(ValueError):
        analytics.revenue_forecast(wh.table("daily_revenue"), periods=-1)


def test_latest_month_change_needs_two_months(spark, raw_folder):
    folder = raw_folder(orders=[order(1)], customers=[customer("C1")], products=[PRODUCT])
    assert rows(Warehouse(spark, folder).result("latest_month_change")) == []


def test_empty_orders_give_empty_forecast_and_findings_without_optional_rows(spark, raw_folder):
    folder = raw_folder(customers=[customer("C1")], products=[PRODUCT])
    wh = Warehouse(spark, folder)
    assert rows(wh.result("revenue_forecast")) == []
    topics = [r["topic"] for r in rows(wh.result("business_findings"), "position")]
    assert topics == ["revenue_concentration", "repeat_purchase"]
    recs = rows(wh.result("recommendations"), "position")
    assert [r["area"] for r in recs] == ["Retention", "Marketing ROI", "Gross Margin", "Executive KPI"]
    assert recs[1]["value"] is None and recs[2]["value"] is None


def test_refund_latency_by_reason(spark, raw_folder):
    folder = raw_folder(
        orders=[order(1, date="2025-01-01 00:00:00"), order(2, date="2025-01-10 12:00:00"), order(3, status="cancelled")],
        customers=[customer("C1")], products=[PRODUCT],
        refunds=[
            (1, 1, "2025-01-03", "1", "damaged"), (2, 2, "2025-01-11", "1", "damaged"),
            (3, 2, "2025-01-09 12:00:00", "1", "late_delivery"), (4, 3, "2025-01-20", "1", "damaged"),
            (5, 1, None, "1", None),
        ],
    )
    from basketry.operators import reports

    wh = Warehouse(spark, folder)
    got = {r["reason"]: r for r in reports.refund_latency_by_reason(wh.table("clean_refunds"), wh.table("fact_order_lines")).collect()}
    assert set(got) == {"damaged", "late_delivery", None}
    assert (got["damaged"]["refunds"], got["damaged"]["dated_refunds"]) == (2, 2)
    assert got["damaged"]["median_days"] in (0.5, 2.0) and got["damaged"]["p90_days"] == 2.0
    assert got["late_delivery"]["refunds_before_order"] == 1 and got["late_delivery"]["median_days"] == -1.0
    assert got[None]["dated_refunds"] == 0 and got[None]["median_days"] is None
