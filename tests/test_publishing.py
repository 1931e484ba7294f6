"""Publishing: JSON records read back equal, and snapshots switch only when committed."""

from __future__ import annotations

from decimal import Decimal

from basketry.plans.batch import api_results_snapshot, committed_snapshots, read_snapshot
from basketry.plans.warehouse import Warehouse
from basketry.sources.sinks import read_json_records, write_json_records


def order(oid, cust="C1", date="2025-01-05 10:00:00", price="100"):
    return (oid, cust, "P1", date, "1", price, "0", "DE", "completed")


PRODUCT = ("P1", "S1", "Mug", "home", "Acme", "40")


def test_json_records_read_back_equal_with_explicit_nulls(spark, raw_folder, tmp_path):
    folder = raw_folder(orders=[order(1)], customers=[("C1", None, "email", "DE"), ("C2", "2025-01-01", None, "  ")], products=[PRODUCT])
    ltv = Warehouse(spark, folder).result("customer_ltv")
    path = str(tmp_path / "ltv")
    write_json_records(ltv, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert all('"first_order_date":' in line for line in lines)
    back = read_json_records(spark, path, ltv.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, ltv.collect()), key=repr)


def test_readers_switch_to_a_snapshot_only_after_its_commit(spark, raw_folder, tmp_path):
    root = str(tmp_path / "published")
    first = raw_folder(orders=[order(1)], customers=[("C1", "2025-01-01", "email", "DE")], products=[PRODUCT])
    api_results_snapshot(spark, first, root)
    schema = Warehouse(spark, first).result("daily_revenue").schema
    assert [r["revenue"] for r in read_snapshot(spark, root, "daily_revenue", schema).collect()] == [Decimal("100")]
    # A snapshot folder without a commit (a run that stopped half-way) is invisible.
    spark.createDataFrame([("{}",)], "value string").write.text(f"{root}/snapshots/99999999T999999999999Z-halfway/daily_revenue")
    assert len(committed_snapshots(spark, root)) == 1
    assert [r["revenue"] for r in read_snapshot(spark, root, "daily_revenue", schema).collect()] == [Decimal("100")]
    second = str(tmp_path / "raw2")
    from tests.conftest import write_raw

    write_raw(second, orders=[order(1), order(2, price="50")], customers=[("C1", "2025-01-01", "email", "DE")], products=[PRODUCT])
    manifest = dict(api_results_snapshot(spark, second, root).collect())
    assert manifest["daily_revenue"] == 1 and len(manifest) == 11
    assert [r["revenue"] for r in read_snapshot(spark, root, "daily_revenue", schema).collect()] == [Decimal("150")]
