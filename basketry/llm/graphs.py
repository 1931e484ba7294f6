"""Connected components of large graphs, with Spark joins and no driver-side state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import scratch_path


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    A checkpoint would keep its size as estimated from the joins before it. Over many
    rounds those estimates multiply into numbers of millions of digits.
    """
    path = scratch_path(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (bigint columns ``a``, ``b``) with its component.

    Returns ``node, component``; all nodes of a component share one label, which
    is one of its nodes. Each round merges every node into the neighbour that
    comes first in a random-looking order and keeps only edges between different
    merged nodes, so the graph shrinks by a constant factor a round. Nodes with
    very many neighbours are combined before the shuffle. An empty graph gives
    an empty result; self-links are allowed.
    """
    edges = _stored(edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).distinct())
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = _stored(labels.select("node", F.col("node").alias("component")))
    edges = edges.where("a <> b")
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # The least of a node and its neighbours, in hashed order.
        target = F.least(
            F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("id"))),
            F.min(F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("id"))),
        )
        step = _stored(both.groupBy("a").agg(target["id"].alias("to")).withColumnRenamed("a", "from"))
        edges = _stored(
            edges.join(step, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
            .join(step, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
            .where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        labels = _stored(
            labels.join(step, F.col("component") == F.col("from"), "left")
            .select("node", F.coalesce("to", "component").alias("component"))
        )
    return labels
