"""The warehouse: every table of one run, built lazily and shared.

A :class:`Warehouse` names each layer (raw, clean, fact, marts, analytics) once.
Asking for a table builds its plan from the tables it depends on, so a job that
needs only daily revenue never touches payments or marketing spend. With an
output folder, :meth:`Warehouse.materialize` writes a table and swaps in the
written copy, so later steps read it from storage instead of recomputing the
whole lineage, and a lost executor costs a re-read rather than a rebuild.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import analytics, cleaning, facts, insights, marts, publish, rfm
from basketry.session import stored
from basketry.sources.raw import MISSING_TOKENS, RawSource, read_raw_table
from basketry.sources.sinks import read_table, write_table

CLEAN_RESULTS = {
    "clean_customers": "customers",
    "clean_products": "products",
    "clean_orders": "orders",
    "clean_payments": "payments",
    "clean_refunds": "refunds",
    "clean_marketing_spend": "marketing_spend",
}

MART_RESULTS = (
    "fact_order_lines", "daily_revenue", "customer_ltv", "cohort_retention",
    "product_profitability", "marketing_roi", "rfm_segments",
)

# The tables that each result is built from, as far as several results may share them.
READS = {
    "fact_order_lines": ("clean_orders", "clean_products", "clean_refunds"),
    "daily_revenue": ("fact_order_lines",),
    "customer_ltv": ("fact_order_lines", "clean_customers"),
    "cohort_retention": ("fact_order_lines", "clean_customers"),
    "product_profitability": ("fact_order_lines",),
    "channel_revenue_and_spend": ("fact_order_lines", "clean_customers"),
    "marketing_roi": ("fact_order_lines", "clean_customers"),
    "rfm_segments": ("customer_ltv",),
    "rfm_segments_best_high": ("customer_ltv",),
    "kpi_summary": ("daily_revenue", "customer_ltv", "marketing_roi"),
    "monthly_growth": ("daily_revenue",),
    "revenue_forecast": ("daily_revenue",),
    "latest_month_change": ("monthly_growth",),
    "channel_roas_ranking": ("marketing_roi",),
    "revenue_concentration": ("customer_ltv",),
    "lowest_margin_product": ("product_profitability",),
    "rfm_segment_summary": ("rfm_segments",),
    "business_findings": (
        "latest_month_change", "channel_roas_ranking", "revenue_concentration", "lowest_margin_product", "kpi_summary",
    ),
    "recommendations": ("business_findings", "channel_roas_ranking", "lowest_margin_product", "kpi_summary"),
}

# The columns of the fact that each mart reads.
_CHANNEL_COLUMNS = ("customer_id", "order_month", "net_revenue", "gross_profit")
FACT_COLUMNS = {
    "daily_revenue": ("order_date", "customer_id", "quantity", "refund_amount", "net_revenue", "gross_profit"),
    "customer_ltv": ("order_date", "customer_id", "refund_amount", "net_revenue", "gross_profit"),
    "cohort_retention": ("order_date", "customer_id"),
    "product_profitability": (
        "product_id", "name", "category", "brand", "quantity", "refund_amount", "net_revenue", "gross_profit",
    ),
    "channel_revenue_and_spend": _CHANNEL_COLUMNS,
    "marketing_roi": _CHANNEL_COLUMNS,
}

# Written tables whose rows are ranked later, with ties broken by the internal position column.
RANKED = ("clean_customers", "customer_ltv")

ANALYTIC_RESULTS = (
    "kpi_summary", "monthly_growth", "revenue_forecast", "business_findings", "recommendations",
)


class Warehouse:
    """Lazily built tables of one run over one raw folder."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        fmt: str = "parquet",
        missing_tokens: tuple[str, ...] = MISSING_TOKENS,
        reference_date: dt.datetime | None = None,
        forecast_periods: int = 14,
        table_names: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.source = RawSource(raw_dir, fmt, table_names, tuple(missing_tokens))
        self.reference_date = reference_date
        self.forecast_periods = forecast_periods
        self._raw: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame] = {}
        self._narrow_fact: DataFrame | None = None
        self._stored: set[str] = set()
        self._shared: set[str] = set()

    # ---- storage -----------------------------------------------------------------

    def materialize(self, name: str, path: str) -> DataFrame:
        """Write table ``name`` as published to ``path`` and return the written rows.

        Later steps read the written copy too, or, if they need the table's internal
        columns, a stored copy with those.
        """
        published = publish(self.table(name)).columns
        if name in RANKED and published != self.table(name).columns:
            self._store(name)
        write_table(self._tables[name].select(*published), path)
        written = read_table(self.spark, path)
        if name not in self._stored:
            self._tables[name] = written
            self._stored.add(name)
        return written

    def _store(self, name: str) -> DataFrame:
        """Compute a table once, into the shared checkpoint folder.

        Unlike a cached table, the copy belongs to this run alone: another run over
        the same folder reads the files that are there by then.
        """
        if name not in self._stored:
            self._tables[name] = stored(self._plan(name), name)
            self._stored.add(name)
        return self._tables[name]

    def _plan(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = getattr(self, name)
        return self._tables[name]

    def share(self, names: Iterable[str], written: Collection[str] = ()) -> None:
        """Store each table that building ``names`` reads more than once, before its first reader.

        Of the fact, only the columns that its readers need are stored, unless it is
        itself among ``names``. Tables in ``written`` are left out: the run writes them
        anyway, and later steps read what it wrote. With such tables, the others are stored
        only when they are first asked for, and are then built from what is written by then.
        """
        readers: dict[str, list[str]] = {}
        order: list[str] = []

        def visit(name: str) -> None:
            if name in order:
                return
            if name not in self._tables:
                for read in READS.get(name, ()):
                    visit(read)
                    readers.setdefault(read, []).append(name)
            order.append(name)

        asked = Counter(names)
        for name in asked:
            visit(name)
        for name in order:
            if len(readers.get(name, ())) + asked[name] < 2 or name in self._stored or name in written:
                continue
            if name == "fact_order_lines" and name not in asked:
                columns = dict.fromkeys(c for reader in readers[name] for c in FACT_COLUMNS[reader])
                self._narrow_fact = stored(self._plan(name).select(*columns), "order-measures")
            elif written:
                self._shared.add(name)
            else:
                self._store(name)

    def _fact_for(self, mart: str) -> DataFrame:
        """The columns of the fact that a mart reads, from the shared copy if it has them."""
        columns = FACT_COLUMNS[mart]
        if self._narrow_fact is not None and set(columns) <= set(self._narrow_fact.columns):
            return self._narrow_fact.select(*columns)
        return self.table("fact_order_lines").select(*columns)

    def table(self, name: str) -> DataFrame:
        """Any table of the run by result name, internal columns included.

        What several of the tables behind it read is stored first; see :meth:`share`.
        """
        self.share([name])
        return self._store(name) if name in self._shared else self._plan(name)

    def result(self, name: str) -> DataFrame:
        """A table as published: internal columns dropped."""
        return publish(self.table(name))

    # ---- raw and clean ---------------------------------------------------------

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_raw_table(self.spark, self.source, table)
        return self._raw[table]

    @cached_property
    def clean_customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw("customers"))

    @cached_property
    def clean_products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("products"))

    @cached_property
    def clean_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("orders"))

    @cached_property
    def clean_payments(self) -> DataFrame:
        return cleaning.clean_payments(self.raw("payments"))

    @cached_property
    def clean_refunds(self) -> DataFrame:
        return cleaning.clean_refunds(self.raw("refunds"))

    @cached_property
    def clean_marketing_spend(self) -> DataFrame:
        return cleaning.clean_marketing_spend(self.raw("marketing_spend"))

    # ---- fact and marts --------------------------------------------------------

    @cached_property
    def fact_order_lines(self) -> DataFrame:
        # Adaptive execution can split a popular product's orders only if the products come straight from storage.
        return facts.fact_order_lines(
            self.table("clean_orders"), self._store("clean_products"), self.table("clean_refunds")
        )

    @cached_property
    def order_revenue(self) -> DataFrame:
        return facts.order_revenue(self.table("clean_orders"), self.table("clean_refunds"))

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return marts.daily_revenue(self._fact_for("daily_revenue"))

    @cached_property
    def customer_ltv(self) -> DataFrame:
        return marts.customer_ltv(self._fact_for("customer_ltv"), self.table("clean_customers"))

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return marts.cohort_retention(self._fact_for("cohort_retention"), self.table("clean_customers"))

    @cached_property
    def product_profitability(self) -> DataFrame:
        return marts.product_profitability(self._fact_for("product_profitability"))

    @cached_property
    def channel_revenue_and_spend(self) -> DataFrame:
        return marts.channel_revenue_and_spend(
            self._fact_for("channel_revenue_and_spend"), self.table("clean_customers"), self.table("clean_marketing_spend")
        )

    @cached_property
    def marketing_roi(self) -> DataFrame:
        return marts.marketing_roi(
            self._fact_for("marketing_roi"), self.table("clean_customers"), self.table("clean_marketing_spend")
        )

    @cached_property
    def rfm_segments(self) -> DataFrame:
        return rfm.rfm_segments(self.table("customer_ltv"), self.reference_date)

    @cached_property
    def rfm_segments_best_high(self) -> DataFrame:
        return rfm.rfm_segments(self.table("customer_ltv"), self.reference_date, best_is_high=True)

    # ---- analytics ---------------------------------------------------------------

    @cached_property
    def kpi_summary(self) -> DataFrame:
        return analytics.kpi_summary(
            self.table("daily_revenue"), self.table("customer_ltv"), self.table("marketing_roi")
        )

    @cached_property
    def monthly_growth(self) -> DataFrame:
        return analytics.monthly_growth(self.table("daily_revenue"))

    @cached_property
    def revenue_forecast(self) -> DataFrame:
        return analytics.revenue_forecast(self.table("daily_revenue"), self.forecast_periods)

    @cached_property
    def latest_month_change(self) -> DataFrame:
        return analytics.latest_month_change(self.table("monthly_growth"))

    @cached_property
    def channel_roas_ranking(self) -> DataFrame:
        return analytics.channel_roas_ranking(self.table("marketing_roi"))

    @cached_property
    def revenue_concentration(self) -> DataFrame:
        return analytics.revenue_concentration(self.table("customer_ltv"))

    @cached_property
    def lowest_margin_product(self) -> DataFrame:
        return analytics.lowest_margin_product(self.table("product_profitability"))

    @cached_property
    def rfm_segment_summary(self) -> DataFrame:
        return analytics.rfm_segment_summary(self.table("rfm_segments"))

    @cached_property
    def business_findings(self) -> DataFrame:
        return insights.business_findings(
            self.table("latest_month_change"),
            self.table("channel_roas_ranking"),
            self.table("revenue_concentration"),
            self.table("lowest_margin_product"),
            self.table("kpi_summary"),
        )

    @cached_property
    def recommendations(self) -> DataFrame:
        return insights.recommendations(
            self.table("business_findings"),
            self.table("channel_roas_ranking"),
            self.table("lowest_margin_product"),
            self.table("kpi_summary"),
        )
