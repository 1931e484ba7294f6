"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.cleaning import CANCELLED

#: Partners listed per product.
PARTNERS = 10


def baskets(items: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_id, customer_id, order_date, products``: the different products of each live order, sorted.

    ``items`` has ``order_id`` and ``product_id``; ``orders`` are clean orders. Orders that
    are cancelled, unknown or without a product have no basket.
    """
    live = orders.where(F.col("status") != CANCELLED).select("order_id", "customer_id", "order_date")
    lines = items.where("order_id IS NOT NULL AND product_id IS NOT NULL")
    found = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    return live.join(found, "order_id")


def pair_counts(sets: DataFrame, products: str = "products") -> DataFrame:
    """``a, b, together``: how many sorted arrays of different products hold both, with a before b.

    Pairs are made one by one from each array and counted before they are shuffled.
    """
    first = sets.select(products, F.posexplode(products).alias("at", "a"))
    rest = F.slice(products, F.col("at") + 2, F.greatest(F.size(products) - F.col("at") - 1, F.lit(0)))
    return first.select("a", F.explode(rest).alias("b")).groupBy("a", "b").agg(F.count("*").alias("together"))


def products_bought_together(found: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """For each product, the ``partners`` others that most baskets hold with it.

    ``found`` comes from ``baskets`` and is read three times; give it from storage.
    ``confidence`` is the share of the product's baskets that hold the other one too,
    ``lift`` how much more often both meet than if they were chosen independently. Equal
    counts are ranked by the other product's id. Products always bought alone are absent.
    """
    pairs = pair_counts(found)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "together")
    order = Window.partitionBy("product_id").orderBy(F.desc("together"), "other_product_id")
    ranked = both.select(F.col("p.a").alias("product_id"), F.col("p.b").alias("other_product_id"), "together")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= partners)
    sizes = found.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("own"))
    total = found.agg(F.count("*").alias("total"))
    rated = ranked.join(sizes, "product_id").join(sizes.toDF("other_product_id", "other"), "other_product_id").join(F.broadcast(total))
    together, own, other = (F.col(c).cast("double") for c in ("together", "own", "other"))
    return rated.select(
        "product_id", "rank", "other_product_id", F.col("together").alias("baskets"), (together / own).alias("confidence"),
        (together * F.col("total") / (own * other)).alias("lift"),
    )
