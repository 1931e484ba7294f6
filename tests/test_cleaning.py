"""Loading and cleaning raw exports: file order, tokens, defaults and rejected rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from basketry.operators import cleaning, publish, quality
from basketry.operators.dedupe import keep_first
from basketry.sources.raw import MissingInputError, RawSource, load_raw_tables, raw_row_counts, read_raw_table


def order(oid, cust="C1", prod="P1", date="2025-01-05", qty="1", price="10", disc="0", country="DE", status="completed"):
    return (oid, cust, prod, date, qty, price, disc, country, status)


def test_loader_reports_rows_and_maps_missing_tokens(spark, raw_folder):
    folder = raw_folder(
        orders=[order(1), order(1)],
        customers=[("C1", "2025-01-01", "N/A", "NA"), ("C2", None, "#N/A", "de")],
    )
    raw = load_raw_tables(spark, folder)
    counts = dict(raw_row_counts(raw).collect())
    assert counts["shop_orders"] == 2 and counts["shop_customers"] == 2 and counts["shop_refunds"] == 0
    cust = raw["customers"].orderBy("customer_id").collect()
    assert cust[0]["acquisition_channel"] is None and cust[0]["country"] is None
    kept = read_raw_table(spark, RawSource(folder, missing_tokens=()), "customers").orderBy("customer_id").collect()
    assert kept[0]["acquisition_channel"] == "N/A"


def test_loader_names_missing_table_and_column(spark, raw_folder, tmp_path):
    folder = raw_folder()
    (tmp_path / "raw" / "shop_refunds.parquet").unlink()
    with pytest.raises(MissingInputError, match="refunds"):
        load_raw_tables(spark, folder)
    import pyarrow as pa
    import pyarrow.parquet as pq

    pq.write_table(pa.table({"refund_id": pa.array([1], pa.int64())}), str(tmp_path / "raw" / "shop_refunds.parquet"))
    with pytest.raises(MissingInputError, match="order_id"):
        read_raw_table(spark, folder, "refunds")


def test_keep_first_follows_file_order_and_groups_null_keys(spark, raw_folder):
    folder = raw_folder(
        customers=[("C2", "x", "a", "1"), ("C1", "y", "b", "2"), ("C2", "z", "c", "3"), (None, "n1", "d", "4"), (None, "n2", "e", "5")]
    )
    raw = read_raw_table(spark, RawSource(folder, missing_tokens=()), "customers")
    rows = {r["customer_id"]: r["signup_date"] for r in publish(keep_first(raw, ["customer_id"])).collect()}
    assert rows == {"C2": "x", "C1": "y", None: "n1"}


def test_bad_first_copy_removes_the_order(spark, raw_folder):
    # The first copy has price 0, the second is valid: cleaning keeps neither.
    folder = raw_folder(orders=[order(7, price="0"), order(7, price="10"), order(8, status="Completed"), order(8, status="Completed")])
    clean = cleaning.clean_orders(read_raw_table(spark, folder, "orders"))
    rows = clean.collect()
    assert [r["order_id"] for r in rows] == [8]
    assert rows[0]["status"] == "completed"
    rejected = {(r["order_id"], r["copy_number"]): r["reason"] for r in quality.quarantine_rejected_orders(read_raw_table(spark, folder, "orders")).collect()}
    assert rejected == {(7, 1): "bad_price", (7, 2): "duplicate", (8, 2): "duplicate"}


def test_bad_numbers_and_labels(spark, raw_folder):
    folder = raw_folder(
        orders=[
            order(1, qty="abc"), order(2, disc="abc"), order(3, status=None), order(4, status=" cancelled\t"),
            order(5, date="2024-02-30"), order(6, qty="-1"),
        ]
    )
    rows = {r["order_id"]: r for r in cleaning.clean_orders(read_raw_table(spark, folder, "orders")).collect()}
    assert set(rows) == {2, 3, 4, 5}
    assert rows[2]["discount_pct"] == Decimal("0")
    assert rows[3]["status"] == "completed"
    assert rows[4]["status"] == "cancelled"
    assert rows[5]["order_date"] is None


def test_customers_are_deduped_before_ids_are_stripped(spark, raw_folder):
    folder = raw_folder(
        customers=[("C1", "2025-01-01", " Organic ", "na"), (" C1\t", "2025-02-01", None, None), ("C1", "2025-03-01", "email", "US")]
    )
    rows = cleaning.clean_customers(read_raw_table(spark, folder, "customers")).orderBy("signup_date").collect()
    assert [(r["customer_id"], r["acquisition_channel"], r["country"]) for r in rows] == [
        ("C1", "organic", "NA"), ("C1", "unknown", "UNKNOWN"),
    ]
    assert rows[0]["signup_date"] == dt.datetime(2025, 1, 1)


def test_products_payments_refunds_and_spend(spark, raw_folder):
    folder = raw_folder(
        products=[("P1", "S1", "Mug", " HOME ", " Brand ", "abc"), ("P1", "S2", "Mug 2", "toys", "b", "5")],
        payments=[(1, 10, "2025-01-02 10:00:00", "12.5", " eur ", "card", None), (1, 10, "x", "1", "USD", "card", "failed")],
        refunds=[(1, 10, "2025-01-09", "-3", "damaged"), (2, None, None, "N/A", None)],
        marketing_spend=[("2025-01-01", " Paid_Search ", "c1", "10"), ("2025-01-01", " Paid_Search ", "c1", "10"), (None, None, None, "abc")],
    )
    raw = load_raw_tables(spark, folder)
    prod = cleaning.clean_products(raw["products"]).collect()
    assert [(p["category"], p["brand"], p["unit_cost"]) for p in prod] == [("home", "Brand", Decimal("0"))]
    pay = cleaning.clean_payments(raw["payments"]).collect()
    assert [(p["currency"], p["status"], p["amount"]) for p in pay] == [("EUR", "captured", Decimal("12.5"))]
    ref = {r["refund_id"]: r["amount"] for r in cleaning.clean_refunds(raw["refunds"]).collect()}
    assert ref == {1: Decimal("-3"), 2: Decimal("0")}
    spend = cleaning.clean_marketing_spend(raw["marketing_spend"]).collect()
    assert sorted(s["channel"] for s in spend) == ["paid_search", "paid_search", "unknown"]


def test_csv_exports_keep_file_order_across_splits(spark, tmp_path):
    import csv

    folder = tmp_path / "csv"
    folder.mkdir()
    header = ["customer_id", "signup_date", "acquisition_channel", "country"]
    rows = [(f"C{i % 700}", f"2024-01-{1 + i % 28:02d}", "email", "DE") for i in range(4000)]
    for name, cols, data in [
        ("shop_customers", header, rows),
        ("shop_orders", ["order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price",
                         "discount_pct", "shipping_country", "status"], []),
    ]:
        with open(folder / f"{name}.csv", "w", newline="") as fh:
            writer = csv.writer(fh)
            writer.writerow(cols)
            writer.writerows(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        raw = read_raw_table(spark, RawSource(str(folder), fmt="csv"), "customers")
        assert raw.rdd.getNumPartitions() > 1
        kept = {r["customer_id"]: r["signup_date"] for r in publish(keep_first(raw, ["customer_id"])).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first = {}
    for cid, signup, _, _ in rows:
        first.setdefault(cid, signup)
    assert kept == first
