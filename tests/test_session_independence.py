"""Results do not depend on the session's time zone or ANSI setting."""

from __future__ import annotations

import pytest

from basketry.plans.warehouse import Warehouse

RESULTS = ("clean_orders", "fact_order_lines", "daily_revenue", "customer_ltv", "cohort_retention", "rfm_segments", "kpi_summary")


def _snapshot(spark, folder):
    wh = Warehouse(spark, folder)
    return {name: sorted(repr(tuple(r)) for r in wh.result(name).collect()) for name in RESULTS}


@pytest.mark.parametrize("zone, ansi", [("America/Los_Angeles", "false"), ("Asia/Kolkata", "true")])
def test_results_ignore_time_zone_and_ansi_mode(spark, raw_folder, zone, ansi):
    folder = raw_folder(
        orders=[
            (1, "C1", "P1", "2024-03-10 02:30:00", "2", "10.005", "0.1", "DE", "completed"),
            (2, "C1", "P1", "2024-11-03 01:30:00", "1", "abc", "0", "DE", "completed"),
            (3, "C2", "P1", "2024-12-31 23:59:59", "1", "5", "N/A", "DE", " Shipped "),
            (4, "C2", "PX", "2025-01-01", "3", "7.5", "0.05", "DE", "completed"),
        ],
        customers=[("C1", "2024-03-01", "email", "DE"), ("C2", "2024-12-31 23:00:00", "social", "US")],
        products=[("P1", "S1", "Mug", "home", "Acme", "4")],
        refunds=[(1, 1, "2024-03-11", "5", "damaged")],
    )
    baseline = _snapshot(spark, folder)
    before = (spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled"))
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        assert _snapshot(spark, folder) == baseline
    finally:
        spark.conf.set("spark.sql.session.timeZone", before[0])
        spark.conf.set("spark.sql.ansi.enabled", before[1])
