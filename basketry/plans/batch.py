"""Batch runs that write many tables and report a manifest of row counts.

Every run takes an input folder and an output folder. Tables are written with
overwrite semantics, so running twice on the same input leaves the same tables.
Downstream steps read the written copies, which cuts the lineage at each layer.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from basketry.operators.facts import REVENUE
from basketry.plans.warehouse import ANALYTIC_RESULTS, CLEAN_RESULTS, MART_RESULTS, Warehouse
from basketry.sources.raw import SEQ, TABLES, RawSource, read_raw_table
from basketry.sources.sinks import read_json_records, read_table, write_csv, write_json_records

MANIFEST_SCHEMA = StructType(
    [StructField("result", StringType(), False), StructField("row_count", LongType(), False)]
)


def _manifest(spark: SparkSession, counts: Iterable[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(list(counts), MANIFEST_SCHEMA)


def _write_all(wh: Warehouse, names: Iterable[str], out_dir: str) -> list[tuple[str, int]]:
    names = list(names)
    wh.share(names, written=names)
    counts = []
    for name in names:
        written = wh.materialize(name, f"{out_dir.rstrip('/')}/{name}")
        counts.append((name, written.count()))
    return counts


def validate_inputs(wh: Warehouse, tables: Iterable[str] = TABLES) -> None:
    """Fail, naming the table and the missing part, unless every raw input is readable."""
    for t in tables:
        wh.raw(t)


def clean_all_run(spark: SparkSession, raw_dir: str, out_dir: str, **options) -> DataFrame:
    """Clean all six raw tables, write them under ``out_dir`` and return their row counts."""
    wh = Warehouse(spark, raw_dir, **options)
    validate_inputs(wh)
    return _manifest(spark, _write_all(wh, CLEAN_RESULTS, out_dir))


def build_marts_run(spark: SparkSession, raw_dir: str, out_dir: str, **options) -> DataFrame:
    """Write the fact and the six marts; the fact and customer values are shared by all marts."""
    wh = Warehouse(spark, raw_dir, **options)
    return _manifest(spark, _write_all(wh, MART_RESULTS, out_dir))


def full_batch_run(spark: SparkSession, raw_dir: str, out_dir: str, **options) -> DataFrame:
    """Load, validate, clean, build the fact and marts, derive KPIs and findings; write everything."""
    wh = Warehouse(spark, raw_dir, **options)
    validate_inputs(wh)
    counts = _write_all(wh, list(CLEAN_RESULTS) + list(MART_RESULTS) + list(ANALYTIC_RESULTS), out_dir)
    return _manifest(spark, counts)


# Marts exported as CSV, with the columns that order their rows and whether they ascend.
SORTED_EXPORTS = {
    "daily_revenue": {"date": True},
    "cohort_retention": {"cohort_month": True, "period_number": True},
    "product_profitability": {"gross_profit": False, "product_id": True},
    "marketing_roi": {"month": True, "channel": True},
}


def export_raw_csv(spark: SparkSession, raw_dir: str, csv_dir: str) -> None:
    """Write the six raw tables as ``orders.csv``, ``customers.csv`` and so on, rows in input order, text unchanged."""
    source = RawSource(raw_dir, missing_tokens=())
    for table in TABLES:
        write_csv(read_raw_table(spark, source, table), f"{csv_dir}/{table}.csv", {SEQ: True})


def csv_batch_run(spark: SparkSession, csv_dir: str, out_dir: str, **options) -> DataFrame:
    """The full batch run over a folder of CSV exports; four marts also go out as sorted CSV.

    The folder holds ``orders.csv``, ``customers.csv``, ``products.csv``, ``payments.csv``,
    ``refunds.csv`` and ``marketing_spend.csv``, each a file or a folder of files. Results
    are below ``out_dir`` as in :func:`full_batch_run`, the sorted marts below its
    ``exports``. Returns rows and total ``revenue`` per result; null without such a column.
    """
    names = {table: f"{table}.csv" for table in TABLES}
    out_dir = out_dir.rstrip("/")
    manifest = full_batch_run(spark, csv_dir, out_dir, fmt="csv", table_names=names, **options)
    totals = []
    for (name,) in manifest.select("result").collect():
        written = read_table(spark, f"{out_dir}/{name}")
        revenue = F.sum("revenue") if "revenue" in written.columns else F.lit(None)
        totals.append(written.agg(F.count("*").alias("row_count"), revenue.cast(REVENUE).alias("revenue")).select(
            F.lit(name).alias("result"), "row_count", "revenue"))
    for name, order in SORTED_EXPORTS.items():
        write_csv(read_table(spark, f"{out_dir}/{name}"), f"{out_dir}/exports/{name}.csv", order)
    return reduce(DataFrame.unionByName, totals)


SNAPSHOT_RESULTS = (
    "kpi_summary", "monthly_growth", "recommendations", "business_findings", "revenue_forecast",
    "daily_revenue", "customer_ltv", "cohort_retention", "product_profitability", "marketing_roi",
    "rfm_segments",
)

_COMMITS = "commits"
_SNAPSHOTS = "snapshots"


def api_results_snapshot(spark: SparkSession, raw_dir: str, root: str, **options) -> DataFrame:
    """Publish every served result as JSON-record folders, switching readers atomically.

    The run writes a new snapshot folder, then commits it by writing a one-file
    manifest under ``commits``. Readers (:func:`read_snapshot`) pick the newest
    committed snapshot, so they see either the previous complete snapshot or
    the new one, never a mix.
    """
    wh = Warehouse(spark, raw_dir, **options)
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
    base = f"{root.rstrip('/')}/{_SNAPSHOTS}/{run_id}"
    wh.share(SNAPSHOT_RESULTS)
    counts = []
    for name in SNAPSHOT_RESULTS:
        result = wh.result(name)
        write_json_records(result, f"{base}/{name}")
        counts.append((name, spark.read.text(f"{base}/{name}").count()))
    manifest = _manifest(spark, counts)
    manifest.coalesce(1).write.mode("error").json(f"{root.rstrip('/')}/{_COMMITS}/{run_id}")
    return manifest


def committed_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Snapshot ids with a commit, oldest first (a handful of small manifest files)."""
    try:
        commits = spark.read.schema(MANIFEST_SCHEMA).json(f"{root.rstrip('/')}/{_COMMITS}/*")
    except AnalysisException:
        return []
    paths = commits.select(F.col("_metadata.file_path").alias("p")).distinct().collect()
    return sorted({p.rstrip("/").split("/")[-2] for (p,) in paths})


def read_snapshot(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Read result ``name`` from the newest committed snapshot."""
    ids = committed_snapshots(spark, root)
    if not ids:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return read_json_records(spark, f"{root.rstrip('/')}/{_SNAPSHOTS}/{ids[-1]}/{name}", schema)
