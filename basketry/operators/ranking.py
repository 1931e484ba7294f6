"""Exact global ranking without a single-task sort, and rank-based quantile scores.

``row_number()`` over an unpartitioned window moves every row into one task. Here the
rows are range-partitioned by the sort keys and sorted in parallel; a row's rank is
its place in its partition plus the sizes of the partitions before it. Only those
sizes, one number per partition, are summed up in one place. Tables of every size
take this path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import cut_lineage


def exact_rank(df: DataFrame, keys: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ascending order of ``keys``.

    Keys taken together should be unique per row (add a tie-breaker); rows with
    equal keys follow each other in any order. Descending order is expressed by
    negating a numeric key. The sorted rows are stored once, so every later read
    sees the same ranks.
    """
    columns = [f"_k{i}" for i in range(len(keys))]
    keyed = df.withColumns(dict(zip(columns, keys)))
    ordered = keyed.repartitionByRange(*columns).sortWithinPartitions(*columns).drop(*columns)
    # The id holds the partition in its upper 31 bits and the row's place there in the others.
    ordered = cut_lineage(ordered.withColumn("_at", F.monotonically_increasing_id()))
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit(2**33 - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    placed = ordered.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return placed.withColumn(name, (F.col("_start") + place + 1).cast("bigint")).drop("_part", "_start", "_at")


def quantile_bin(rank: Column | str, n: Column | int, bins: int = 5) -> Column:
    """Rank-based quantile bin, 1..min(bins, n), as pandas ``qcut`` cuts ranks 1..n.

    ``score = max(1, floor((b * (rank - 1) + n - 2) / (n - 1)))`` with
    ``b = min(bins, n)``; a single row scores 3 (the middle of five bins).
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    total = F.lit(n) if isinstance(n, int) else n
    b = F.least(F.lit(bins), total)
    score = F.greatest(
        F.lit(1), F.floor((b * (r - 1) + total - 2) / (total - 1))
    )
    return F.when(total == 1, F.lit((bins + 1) // 2)).otherwise(score).cast("int")


def quantile_score(
    df: DataFrame,
    value: str,
    order: str,
    descending: bool,
    name: str,
    total: int | None = None,
    bins: int = 5,
    rank_name: str | None = None,
) -> DataFrame:
    """Score ``value`` 1..bins by unique rank; ties go to the earlier ``order`` first.

    With ``descending=True`` the largest value has rank 1 and so scores 1.
    """
    v = F.col(value)
    key = -v if descending else v
    n = df.count() if total is None else total
    tmp = rank_name or f"_rank_{name}"
    ranked = exact_rank(df, [key, F.col(order)], name=tmp)
    scored = ranked.withColumn(name, quantile_bin(tmp, n, bins))
    return scored if rank_name else scored.drop(tmp)
