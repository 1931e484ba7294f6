"""Take chosen documents out of a table without moving the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import cut_lineage

#: Up to so many keys (a few MB) are broadcast; above, documents and keys are joined by shuffle.
BROADCAST_KEYS = 200_000


def text_hash(text: str = "text") -> Column:
    """With ``doc_id``, what names a document; ids alone may repeat."""
    return F.xxhash64(F.col(text).cast("string"))


def bounded(keys: DataFrame) -> DataFrame:
    """``keys``, computed once and marked for broadcast if there are few enough."""
    keys = cut_lineage(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def pick(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` with (``left_semi``) or without (``left_anti``) those named by ``keys``: ``doc_id, text_hash``."""
    # Longer than any column of the documents, so that no name can mean two columns.
    free = "_" * max(map(len, docs.columns))
    keys = bounded(keys.select(F.col("doc_id").alias(f"{free}id"), F.col("text_hash").alias(f"{free}hash")).distinct())
    return docs.join(keys, F.col("doc_id").eqNullSafe(F.col(f"{free}id")) & (text_hash() == F.col(f"{free}hash")), how)
