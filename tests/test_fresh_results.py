"""Results follow the files that are there, and written tables hold published columns only."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketry import jobs
from basketry.operators.insights import business_findings, recommendations
from basketry.plans.batch import clean_all_run
from basketry.plans.warehouse import CLEAN_RESULTS, Warehouse
from tests.conftest import RAW_SCHEMAS

ORDER = (1, "C1", "P1", "2024-01-05", "1", "10", "0", "DE", "completed")


def _order(order_id: int, price: str, **cells: str) -> tuple:
    row = dict(zip([c for c, _ in RAW_SCHEMAS["shop_orders"]], ORDER), order_id=order_id, unit_price=price, **cells)
    return tuple(row.values())


def test_new_files_change_the_next_answer_in_the_same_session(spark, raw_folder):
    folder = raw_folder(
        customers=[("C1", "2024-01-01", "email", "DE")], products=[("P1", "s", "Mug", "home", "b", "4")]
    )
    orders = os.path.join(folder, "shop_orders.parquet")
    os.remove(orders)  # made by this test
    os.makedirs(orders)
    columns = RAW_SCHEMAS["shop_orders"]

    def land(name: str, *rows: tuple) -> None:
        arrays = [pa.array([r[i] for r in rows], type=t) for i, (_, t) in enumerate(columns)]
        pq.write_table(pa.table(dict(zip([c for c, _ in columns], arrays))), os.path.join(orders, name))

    def answers() -> tuple[float, float, float]:
        kpi = jobs.kpi_summary_job(spark, folder).first()["revenue"]
        rfm = jobs.rfm_segments_job(spark, folder).first()["monetary"]
        ltv = jobs.sql_customer_ltv_job(spark, folder).first()["ltv"]
        return float(kpi), float(rfm), float(ltv)

    land("part-0.parquet", _order(1, "10"))
    assert answers() == (10.0, 10.0, 10.0)
    land("part-1.parquet", _order(2, "15"), _order(3, "5"))
    assert answers() == (30.0, 30.0, 30.0)


def test_written_clean_tables_have_the_published_columns(spark, raw_folder, tmp_path):
    folder = raw_folder(orders=[ORDER], customers=[("C1", "2024-01-01", "email", "DE")])
    out = str(tmp_path / "out")
    clean_all_run(spark, folder, out)
    wh = Warehouse(spark, folder)
    for name in CLEAN_RESULTS:
        written, expected = spark.read.parquet(f"{out}/{name}"), wh.result(name)
        assert written.columns == expected.columns
        assert written.collect() == expected.collect()


def test_sql_models_read_text_as_stored(spark, raw_folder):
    folder = raw_folder(orders=[_order(1, "10", status="N/A")], customers=[("C1", "2024-01-01", "N/A", "NA")])
    customer = jobs.sql_stg_customers_job(spark, folder).first()
    assert (customer["acquisition_channel"], customer["country"]) == ("n/a", "NA")
    assert jobs.sql_stg_orders_job(spark, folder).first()["status"] == "n/a"
    assert float(jobs.sql_daily_revenue_job(spark, folder).first()["revenue"]) == 10.0


def test_findings_and_recommendations_state_their_facts(spark):
    change = spark.createDataFrame([("2024-03", 0.125, 0.4)], "month string, revenue_mom_change double, gross_margin double")
    channels = spark.createDataFrame([("paid_search", 3.456, 1)], "channel string, mean_roas double, rank int")
    share = spark.createDataFrame([(0.625,)], "share double")
    product = spark.createDataFrame([("P7", "Blue Mug", "home goods", 0.051)], "product_id string, name string, category string, gross_margin double")
    kpis = spark.createDataFrame([(0.25, 1234567.0, 0.333)], "repeat_purchase_rate double, revenue double, gross_margin double")
    findings = business_findings(change, channels, share, product, kpis)
    rows = findings.orderBy("position").collect()
    assert [(r["topic"], r["subject"], r["value"]) for r in rows] == [
        ("monthly_change", "2024-03", 0.125), ("best_channel", "Paid_Search", 3.456), ("revenue_concentration", None, 0.625),
        ("lowest_margin_product", "P7", 0.051), ("repeat_purchase", None, 0.25),
    ]
    for row, words in zip(rows, (("2024-03", "12.5%"), ("Paid_Search", "3.46"), ("62.5%",), ("P7", "Home Goods", "5.1%"), ("25.0%",))):
        assert all(word in row["finding"] for word in words), row["finding"]
    advice = recommendations(findings, channels, product, kpis).orderBy("position").collect()
    assert [r["area"] for r in advice] == ["Retention", "Marketing ROI", "Gross Margin", "Executive KPI"]
    assert [r["value"] for r in advice] == [0.25, 3.456, 0.051, pytest.approx(1234567.0)]
    assert "1,234,567" in advice[3]["finding"] and "33.3%" in advice[3]["finding"]
