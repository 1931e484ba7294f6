"""Sharding along a Hilbert curve, so that filters on several columns skip most files.

Each document's metadata (language, source and size by default) is quantised to a
few bits, which makes it a cell of a small cube. A Hilbert curve visits every cell
and neighbouring curve positions are neighbouring cells, so cutting the documents,
sorted by curve position, into equal runs gives shards that each cover a compact
part of the cube: a reader that wants one language, one source or long texts only
finds most shards' value ranges outside its filter.

Everything runs as DataFrame expressions; texts are read once to measure them and
never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import exact_rank

SHARDS = 24
BITS = 5


def category_code(value: Column, bits: int = BITS) -> Column:
    """0 for null, else a code from 1 to 2^bits - 1 that depends on the value alone."""
    code = F.pmod(F.crc32(value.cast("string").cast("binary")), F.lit(2**bits - 1)) + 1
    return F.coalesce(code, F.lit(0)).cast("int")


def magnitude_code(value: Column, bits: int = BITS) -> Column:
    """The number of binary digits of a count, at most 2^bits - 1; 0 for null and 0."""
    digits = F.when(value > 0, F.floor(F.log2(value.cast("double"))) + 1).otherwise(0)
    return F.coalesce(F.least(digits, F.lit(2**bits - 1)), F.lit(0)).cast("int")


def hilbert_index(codes: list[Column], bits: int = BITS) -> Column:
    """Position (bigint) of a cell, given by codes of ``bits`` bits, on the Hilbert curve.

    Level by level, from the highest bit, the cell's corner within its cube is
    turned into the curve's own orientation there and looked up in the order in
    which the curve visits a cube's corners.
    """
    n = len(codes)
    if not 2 <= n <= 5 or n * bits > 62:
        raise ValueError("the curve takes 2 to 5 dimensions and 62 bits in all")
    corners, full = range(2**n), 2**n - 1
    gray = [i ^ (i >> 1) for i in corners]
    ones = [(~i & (i + 1)).bit_length() - 1 for i in corners]  # trailing ones
    visit = F.array(*[F.lit(gray.index(c)) for c in corners])
    entry = F.array(*[F.lit(gray[2 * ((i - 1) // 2)] if i else 0) for i in corners])
    turn = F.array(*[F.lit((ones[i - 1] if i % 2 == 0 else ones[i]) % n if i else 0) for i in corners])

    def rotate_left(value: Column, by: Column) -> Column:
        by = F.pmod(by, F.lit(n))
        high, low = F.call_function("shiftleft", value, by), F.call_function("shiftright", value, F.lit(n) - by)
        return high.bitwiseOR(low).bitwiseAND(F.lit(full))

    def descend(state: Column, level: Column) -> Column:
        corner = F.lit(0)
        for k, code in enumerate(codes):
            bit = F.call_function("shiftright", code, level).bitwiseAND(F.lit(1))
            corner = corner + bit * F.lit(2**k)
        own = rotate_left(corner.bitwiseXOR(state["entry"]), F.lit(n - 1) - state["turn"])
        at = visit[own]
        return F.struct(
            (state["index"] * F.lit(2**n) + at).cast("bigint").alias("index"),
            state["entry"].bitwiseXOR(rotate_left(entry[at], state["turn"] + 1)).cast("int").alias("entry"),
            F.pmod(state["turn"] + turn[at] + 1, F.lit(n)).cast("int").alias("turn"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("turn"))
    return F.aggregate(F.array(*[F.lit(b) for b in reversed(range(bits))]), start, descend, lambda s: s["index"])


def hilbert_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    dimensions: Mapping[str, Column] | None = None,
    bits: int = BITS,
) -> DataFrame:
    """Put every document into one of ``shards`` runs of the curve; row counts differ by at most one.

    ``docs`` has ``doc_id`` and ``text``, and ``lang`` and ``source`` unless
    ``dimensions`` names other codes of ``bits`` bits each; further columns are
    ignored. Returns ``doc_id, size`` (UTF-8 bytes plus 8), ``text_crc32``,
    ``curve_index``, the codes, ``shard`` and ``slot`` (the place in the shard, from
    0). Null texts count as empty, null metadata as a value of its own. Rows with
    the same id are separate documents. Fewer documents than shards leave some
    shards empty; an empty table gives no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    if dimensions is None:
        dimensions = {
            "lang_code": category_code(F.col("lang"), bits),
            "source_code": category_code(F.col("source"), bits),
            "size_code": magnitude_code(F.octet_length(body), bits),
        }
    measured = docs.select(
        "doc_id", (F.octet_length(body) + F.lit(8)).cast("bigint").alias("size"), F.crc32(body).alias("text_crc32"),
        *[code.cast("int").alias(name) for name, code in dimensions.items()],
    )
    measured = measured.withColumn("curve_index", hilbert_index([F.col(c) for c in dimensions], bits))
    placed = exact_rank(measured, [F.col(c) for c in ("curve_index", "doc_id", "text_crc32")], name="_rank")
    placed = placed.withColumn("position", F.col("_rank") - 1).drop("_rank")
    total = placed.agg(F.count("*").alias("_total"))
    return (
        placed.join(F.broadcast(total))
        .withColumn("shard", F.expr(f"int(position * {shards} div _total)"))
        .withColumn("slot", F.expr(f"position - (shard * _total + {shards - 1}) div {shards}"))
        .drop("position", "_total")
    )


def shard_ranges(sharded: DataFrame, *codes: str) -> DataFrame:
    """Least and greatest code per shard: what a reader needs to skip shards."""
    return sharded.groupBy("shard").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("n_bytes"),
        *[f(c).alias(f"{name}_{c}") for c in codes for name, f in (("least", F.min), ("most", F.max))],
    )
