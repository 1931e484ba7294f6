"""basketry: e-commerce sales and retention analytics on Apache Spark.

The library turns six raw shop exports (orders, customers, products, payments,
refunds and marketing spend) into clean tables, an order-level fact table,
revenue, lifetime-value, cohort, product, marketing and RFM marts, headline
KPIs, forecasts and written findings. Every step is a lazy DataFrame
transformation, so Catalyst plans the joins, aggregations and shuffles and the
same code runs on a laptop or a large cluster.

Layout:

- ``basketry.sources``: reading raw exports and writing results.
- ``basketry.functions``: column expressions (parsing, labels, calendar labels).
- ``basketry.operators``: table operators (cleaning, fact, marts, ranking, analytics).
- ``basketry.models``: learned models (clustering, churn, lifetime value, forecast).
- ``basketry.plans``: multi-table runs (batch build, SQL layer, snapshots, increments).
- ``basketry.streaming``: Structured Streaming versions of the incremental jobs.
- ``basketry.jobs``: one ``(spark, raw_dir)`` entry point per published result.
"""

__version__ = "0.1.0"
