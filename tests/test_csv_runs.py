"""Runs from CSV exports: quoted line breaks, file order and sorted marts. The rows are made up for these tests."""

from __future__ import annotations

import csv
import glob

import pytest

from basketry.plans import warehouse
from basketry.plans.batch import csv_batch_run, export_raw_csv, full_batch_run
from basketry.plans.warehouse import Warehouse
from basketry.sources.raw import MissingInputError, RawSource, read_raw_table

ODD_TEXT = 'Mug, "large"\r\nblue\n\n'


@pytest.fixture
def odd_raw(raw_folder):
    orders = [(i, "C1", f"P{i % 3}", f"2024-0{1 + i % 4}-05", "1", str(10 + i), "0", ' "DE"\n', "completed") for i in range(1, 30)]
    return raw_folder(
        orders=orders + [(1, "C1", "P1", "2024-01-05", "1", "999", "0", None, "completed")],
        customers=[(" C1", "2024-01-01", "e-mail\n", "DE"), ("C1", "2024-01-02", None, "")],
        products=[(f"P{i}", " s ", ODD_TEXT, "home", "\\", "4") for i in range(3)],
        payments=[(1, 1, "2024-01-05", "11", "EUR", "card\rold", "captured")],
        refunds=[(1, 2, "2024-02-06", "3", 'broken, "very"')],
        marketing_spend=[("2024-01-01", "e-mail", "a\nb", "5")],
    )


def test_csv_run_equals_the_direct_run(spark, odd_raw, tmp_path):
    exports, from_csv, direct = (str(tmp_path / name) for name in ("exports", "from_csv", "direct"))
    export_raw_csv(spark, odd_raw, exports)
    got = {r.result: r for r in csv_batch_run(spark, exports, from_csv).collect()}
    expected = full_batch_run(spark, odd_raw, direct).collect()
    assert {name: r.row_count for name, r in got.items()} == {r.result: r.row_count for r in expected}
    for name in got:
        ours, theirs = spark.read.parquet(f"{from_csv}/{name}"), spark.read.parquet(f"{direct}/{name}")
        assert ours.schema == theirs.schema
        assert sorted(map(str, ours.collect())) == sorted(map(str, theirs.collect())), name
    assert got["daily_revenue"].revenue == got["kpi_summary"].revenue > 0 and got["rfm_segments"].revenue is None
    assert {r["name"] for r in spark.read.parquet(f"{from_csv}/clean_products").collect()} == {ODD_TEXT}

    rows = []
    for part in sorted(glob.glob(f"{from_csv}/exports/product_profitability.csv/part-*")):
        with open(part, newline="") as file:
            rows += csv.DictReader(file)
    profits = [float(r["gross_profit"]) for r in rows]
    assert len(rows) == 3 and profits == sorted(profits, reverse=True)


def test_missing_csv_file_is_named(spark, tmp_path):
    with pytest.raises(MissingInputError, match="orders.csv"):
        csv_batch_run(spark, str(tmp_path), str(tmp_path / "out"))


def test_shared_orders_are_stored_narrow_and_only_for_several_readers(spark, odd_raw):
    alone = Warehouse(spark, odd_raw)
    alone.table("daily_revenue")
    assert alone._narrow_fact is None
    several = Warehouse(spark, odd_raw)
    kpi = several.table("kpi_summary")
    assert "unit_price" not in several._narrow_fact.columns and len(several._narrow_fact.columns) == 7
    assert "shop_orders" not in kpi._jdf.queryExecution().optimizedPlan().toString()
    assert not any("shop_orders" in path for path in kpi.inputFiles())
    findings = several.table("business_findings")
    assert findings.count() > 0


def test_full_run_reads_each_raw_table_only_to_clean_it(spark, odd_raw, tmp_path, monkeypatch):
    readers = []

    def recorded(write):
        def call(df, name):
            if any("/shop_" in path for path in df.inputFiles()):
                readers.append(name.rsplit("/", 1)[-1])
            return write(df, name)

        return call

    monkeypatch.setattr(warehouse, "stored", recorded(warehouse.stored))
    monkeypatch.setattr(warehouse, "write_table", recorded(warehouse.write_table))
    full_batch_run(spark, odd_raw, str(tmp_path / "out"))
    assert sorted(readers) == sorted(warehouse.CLEAN_RESULTS)


@pytest.mark.parametrize("split", ["16", "128m"])
def test_a_line_break_after_a_stray_quote_stays_in_its_cell(spark, tmp_path, split):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    (tmp_path / "customers.csv").write_text('customer_id,signup_date,acquisition_channel,country\n5",2024-01-01,"a\nb",6"\n"C2","","e""m,1",DE\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = read_raw_table(spark, RawSource(str(tmp_path), "csv", {"customers": "customers.csv"}), "customers").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r)[:4] for r in rows] == [('5"', "2024-01-01", "a\nb", '6"'), ("C2", None, 'e"m,1', "DE")]


def test_a_run_writes_orders_once(spark, odd_raw, tmp_path, monkeypatch):
    written = []
    store, write = warehouse.stored, warehouse.write_table
    monkeypatch.setattr(warehouse, "stored", lambda df, name: written.append(name) or store(df, name))
    monkeypatch.setattr(warehouse, "write_table", lambda df, path: written.append(path.rsplit("/", 1)[-1]) or write(df, path))
    full_batch_run(spark, odd_raw, str(tmp_path / "out"))
    assert written.count("clean_orders") == written.count("clean_payments") == 1
