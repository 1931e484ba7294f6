"""Incremental batch refresh: rerun as new raw files land, reading each file once.

Every run is a Structured Streaming query over the six raw tables with an
``availableNow`` trigger: it processes exactly the files that arrived since the
previous run (the stream checkpoint remembers the rest) and stops. Each batch
merges new clean rows into the clean state (first seen wins, so an order id
seen in an earlier file is ignored later, even when its first copy was
rejected) and upserts daily revenue for the affected days and lifetime value
for the affected customers. After the stream, every published result is
written again from the merged state, so it equals a full run over all files
read so far.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketry.plans.batch import _manifest, _write_all
from basketry.plans.warehouse import ANALYTIC_RESULTS, CLEAN_RESULTS, MART_RESULTS, Warehouse
from basketry.sources.raw import TABLES
from basketry.streaming.pipeline import (
    CleanState,
    UpsertTable,
    _finish,
    _live_orders,
    customer_ltv_table,
    daily_revenue_table,
    refresh_customer_ltv,
    refresh_daily_revenue,
    run_stream,
)


class StateWarehouse(Warehouse):
    """A warehouse whose clean tables, daily revenue and lifetime value come from merged state."""

    def __init__(self, spark: SparkSession, raw_dir: str, state: CleanState, daily: UpsertTable, ltv: UpsertTable, **options) -> None:
        super().__init__(spark, raw_dir, **options)
        self.state = state
        self._daily = daily
        self._ltv = ltv

    def _clean(self, table: str) -> DataFrame:
        return self.state.clean[table].read().drop("batch")

    @cached_property
    def clean_customers(self) -> DataFrame:
        return self._clean("customers")

    @cached_property
    def clean_products(self) -> DataFrame:
        return self._clean("products")

    @cached_property
    def clean_orders(self) -> DataFrame:
        return self._clean("orders")

    @cached_property
    def clean_payments(self) -> DataFrame:
        return self._clean("payments")

    @cached_property
    def clean_refunds(self) -> DataFrame:
        return self._clean("refunds")

    @cached_property
    def clean_marketing_spend(self) -> DataFrame:
        return self._clean("marketing_spend")

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return self._daily.current()

    @cached_property
    def customer_ltv(self) -> DataFrame:
        return self._ltv.current()


def incremental_batch_refresh(
    spark: SparkSession, raw_dir: str, state_root: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process the raw files not read before, then rewrite all results; returns the manifest."""
    root = state_root.rstrip("/")
    state = CleanState(spark, root, raw_dir, TABLES)
    products_so_far = state.clean["products"].read().drop("batch")
    daily = daily_revenue_table(spark, root, state, products_so_far)
    ltv = customer_ltv_table(spark, root, state, products_so_far)

    def handle(batch: Mapping[str, DataFrame], batch_id: int) -> None:
        new = {t: state.ingest(t, batch[t], batch_id) for t in TABLES}
        products = state.table("products", batch_id)
        orders = state.table("orders", batch_id)
        # Orders whose product became known in this batch change cost and profit too.
        product_orders = _live_orders(orders).join(new["products"].select("product_id"), "product_id", "left_semi")
        touched = new["orders"].unionByName(product_orders)
        refresh_daily_revenue(daily, state, products, batch_id, touched, new["refunds"])
        refresh_customer_ltv(ltv, state, products, batch_id, new["customers"], touched, new["refunds"])

    _finish(run_stream(spark, raw_dir, TABLES, root, handle, max_files_per_trigger=max_files_per_trigger))
    wh = StateWarehouse(spark, raw_dir, state, daily, ltv)
    return _manifest(spark, _write_all(wh, list(CLEAN_RESULTS) + list(MART_RESULTS) + list(ANALYTIC_RESULTS), out_dir))
