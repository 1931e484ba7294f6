"""Product recommendations from what customers put into the same basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.baskets import pair_counts

#: Products recommended to each customer.
RECOMMENDED = 10
#: Partners of a product that are considered, and best sellers that fill up a customer's list.
PARTNERS, BEST_SELLERS = 20, 20
#: Added to a product's number of baskets, so that a few joint purchases of a rare product weigh little.
DOUBT = 10


def partner_scores(sets: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """``product_id, own, offers``: a product's number of baskets and the products that most of these hold.

    Each offer has its ``product_id`` and in how many baskets both are ``together``.
    ``sets`` has an array ``products`` per basket, sorted and without repeats; it is read
    twice. The result has one row per product, however popular it is.
    """
    pairs = pair_counts(sets).select(
        F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "together"
    )
    order = Window.partitionBy("product_id").orderBy(F.desc("together"), "other")
    top = pairs.select(F.col("p.a").alias("product_id"), F.col("p.b").alias("other"), "together").withColumn(
        "place", F.row_number().over(order)
    ).where(F.col("place") <= partners)
    sizes = sets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("own"))
    offers = top.groupBy("product_id").agg(F.collect_list(F.struct(F.col("other").alias("product_id"), "together")).alias("offers"))
    return offers.join(sizes, "product_id").select("product_id", "own", "offers")


def recommend(purchases: DataFrame, sets: DataFrame, count: int = RECOMMENDED) -> DataFrame:
    """``customer_id, rank, product_id, score``: up to ``count`` products that a customer has not bought yet.

    ``purchases`` has a row per different ``customer_id`` and ``product_id``; ``sets`` is
    the input of ``partner_scores``. Both are read several times; give them from storage.
    A product's score adds up the chances that it goes with each of the customer's
    products. Best sellers come after these, so customers without such partners get a list
    too. Only someone who has bought all partners and best sellers gets fewer.
    """
    sold = sets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("n"))
    best = sold.orderBy(F.desc("n"), "product_id").limit(BEST_SELLERS)
    # Below every real chance, and in order of sales.
    fill = F.struct("product_id", (F.col("n") / (F.col("n") + 1) * 1e-12).alias("score"), F.lit(False).alias("bought"))
    best = best.agg(F.collect_list(fill).alias("best"))
    # A row per purchase, and one per customer for the best sellers. All of a customer's rows are
    # brought together once, with the offers still in lists; they are scored and ranked there.
    customers = purchases.select("customer_id").distinct()
    named = purchases.where("product_id IS NOT NULL")
    rows = named.join(partner_scores(sets), "product_id", "left").unionByName(customers, allowMissingColumns=True)
    rows = rows.repartition("customer_id").join(F.broadcast(best))
    chances = F.transform("offers", lambda o: F.struct(
        o["product_id"].alias("product_id"), (o["together"] / (F.col("own") + DOUBT)).alias("score"), F.lit(False).alias("bought")
    ))
    bought = F.array(F.struct("product_id", F.lit(0.0).alias("score"), F.lit(True).alias("bought")))
    entries = F.when(F.col("product_id").isNull(), F.col("best")).otherwise(F.concat(bought, F.coalesce(chances, F.array())))
    scored = rows.select("customer_id", F.explode(entries).alias("entry")).select("customer_id", "entry.*")
    scored = scored.groupBy("customer_id", "product_id").agg(F.sum("score").alias("score"), F.max("bought").alias("bought"))
    fresh = scored.where("NOT bought")
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    ranked = fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("customer_id", "rank", "product_id", "score")


def hit_rate(recommended: DataFrame, held_out: DataFrame) -> float:
    """Share of the customers of ``held_out`` (``customer_id, product_id``) with one of these products recommended."""
    hits = held_out.join(recommended, ["customer_id", "product_id"]).agg(F.count_distinct("customer_id")).first()[0]
    return hits / max(held_out.agg(F.count_distinct("customer_id")).first()[0], 1)
