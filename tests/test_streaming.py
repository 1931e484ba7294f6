"""Streaming and incremental jobs: files land in waves, batches of one file, a restart in between.

Whatever the batching and restarts, each job must end with exactly the rows
the batch job computes over all files read so far, in file order.
"""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketry.operators import publish
from basketry.plans.batch import full_batch_run
from basketry.plans.warehouse import Warehouse
from basketry.streaming.incremental import incremental_batch_refresh
from tests.conftest import RAW_SCHEMAS


def order(oid, cust, date, price="10", qty="1", status="completed", prod="P1"):
    return (oid, cust, prod, date, qty, price, "0", "DE", status)


# Two waves of files. Wave one: a rejected first copy of order 1 and a refund of
# order 5 before order 5 exists; wave two: a good later copy of order 1 (ignored),
# order 5 arriving late with an old date, and a repeated refund id.
WAVES = [
    [
        {
            "orders": [order(1, "C1", "2025-01-02 09:00:00", price="0"), order(2, "C1", "2025-01-02 10:30:00")],
            "customers": [("C1", "2024-12-01", "email", "DE")],
            "products": [("P1", "S1", "Mug", "home", "Acme", "4"), ("P2", "S2", "Lamp", "home", "Acme", "9")],
            "refunds": [(1, 5, "2025-01-20", "3", "damaged")],
            "payments": [(1, 5, "2025-01-01 10:00:00", "20", "USD", "card", "captured")],
            "marketing_spend": [("2025-01-01", "email", "c", "50")],
        },
        {
            "orders": [order(3, " C2", "2025-01-03 11:00:00", status="cancelled"), order(4, "C2", "2025-01-03 11:10:00", price="7")],
            "customers": [("C2", "2025-01-02", "social", "FR")],
            "payments": [(2, 4, "2025-01-03 12:00:00", "7", "USD", "card", "failed")],
        },
    ],
    [
        {
            "orders": [order(1, "C1", "2025-01-02 09:00:00", price="99"), order(5, "C3", "2025-01-01 08:00:00", price="20", prod="P2")],
            "customers": [("C3", "2024-11-30", "email", "US"), ("C1", "2023-01-01", "organic", "US")],
            "refunds": [(1, 5, "2025-01-20", "3", "damaged"), (2, 2, None, "1", "late_delivery")],
        },
        {
            "orders": [order(6, "C3", "2025-01-02 10:05:00", qty="2")],
            "payments": [(2, 4, "2025-01-03 12:00:00", "7", "USD", "card", "failed"), (3, 6, None, "20", "USD", "card", "captured")],
        },
    ],
]


def _write_file(folder: str, table: str, rows: list[tuple], name: str) -> None:
    columns = RAW_SCHEMAS[f"shop_{table}"]
    arrays = [pa.array([r[i] for r in rows], type=t) for i, (_, t) in enumerate(columns)]
    path = os.path.join(folder, f"shop_{table}", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.Table.from_arrays(arrays, schema=pa.schema(columns)), path)


def land(folder: str, wave: int) -> None:
    """Write one wave of files, each later than every file before it."""
    for i, files in enumerate(WAVES[wave]):
        for table in RAW_SCHEMAS:
            short = table.removeprefix("shop_")
            _write_file(folder, short, files.get(short, []), f"part-{wave}{i}.parquet")
        time.sleep(0.05)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def landing(tmp_path):
    folder = str(tmp_path / "landing")
    land(folder, 0)
    return folder


def test_incremental_refresh_equals_a_full_run(spark, tmp_path, landing):
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    incremental_batch_refresh(spark, landing, state, out, max_files_per_trigger=1)
    land(landing, 1)
    manifest = incremental_batch_refresh(spark, landing, state, out, max_files_per_trigger=1)
    full = full_batch_run(spark, landing, str(tmp_path / "full"))
    assert _rows(manifest) == _rows(full)
    for name in ("daily_revenue", "customer_ltv", "rfm_segments", "kpi_summary", "business_findings"):
        got = publish(spark.read.parquet(f"{out}/{name}"))
        want = publish(spark.read.parquet(f"{tmp_path / 'full'}/{name}"))
        assert _rows(got) == _rows(want.select(*got.columns)), name


def test_a_first_refresh_in_one_batch_equals_a_full_run(spark, tmp_path, landing):
    incremental_batch_refresh(spark, landing, str(tmp_path / "state"), str(tmp_path / "out"))
    full = Warehouse(spark, landing)
    for name in ("daily_revenue", "customer_ltv"):
        got = spark.read.parquet(str(tmp_path / "out" / name))
        assert _rows(got) == _rows(full.result(name).select(*got.columns)), name
