"""Keep-first deduplication in input order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.raw import SEQ


def keep_first(df: DataFrame, keys: Sequence[str], order: str = SEQ) -> DataFrame:
    """Keep the earliest row per key, by ``order`` (file position by default).

    Null keys form one group, as in pandas' ``drop_duplicates``. The result has
    the input's columns in the input's order.

    Implemented as an aggregate of ``min(struct(order, ...))`` rather than a
    ranking window: the aggregate combines map-side before the shuffle, so a key
    that holds a large share of all rows is reduced in every input partition
    instead of being sorted whole in one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if order not in others:
        raise ValueError(f"ordering column {order!r} not in {df.columns}")
    payload = [order] + [c for c in others if c != order]
    first = df.groupBy(*keys).agg(F.min(F.struct(*payload)).alias("_first"))
    return first.select(*[F.col(k) if k in keys else F.col(f"_first.{k}").alias(k) for k in df.columns])


def copy_numbers(df: DataFrame, keys: Sequence[str], order: str = SEQ, name: str = "copy_number") -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order``; 1 marks the kept copy."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(name, F.row_number().over(w))
