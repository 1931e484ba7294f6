"""Customer clusters from standardised log RFM values.

A data-driven alternative to the rule segments: every customer row becomes a
point ``(ln(1 + recency), ln(1 + frequency), ln(1 + max(monetary, 0)))``,
standardised by the population mean and deviation of all rows. Spark MLlib's
k-means finds the clusters; a few Lloyd steps written as DataFrame
aggregations then settle the assignment exactly, so every centroid is the mean
of its members and every point sits with its nearest centroid. Only the ``k``
centroids (at most five rows) ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import cut_lineage

FEATURES = ("_x_recency", "_x_frequency", "_x_monetary")


def rfm_points(rfm: DataFrame) -> DataFrame:
    """Standardised log recency, frequency and monetary value per customer row."""
    raw = rfm.select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("_m"),
    )
    stats = raw.agg(*[e for c in ("_r", "_f", "_m") for e in (F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd"))])

    def z(c: str) -> Column:
        sd = F.col(f"{c}_sd")
        return F.when(sd > 0, (F.col(c) - F.col(f"{c}_mean")) / sd).otherwise(F.lit(0.0))

    # One row of statistics next to every point.
    joined = raw.crossJoin(F.broadcast(stats))
    return joined.select(
        *rfm.columns, z("_r").alias(FEATURES[0]), z("_f").alias(FEATURES[1]), z("_m").alias(FEATURES[2])
    )


def _squared_distance(center: list[float]) -> Column:
    return sum((F.col(f) - F.lit(float(c))) ** 2 for f, c in zip(FEATURES, center))


def assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest centroid (ties to the lower label) and the distance to it."""
    nearest = F.least(
        *[F.struct(_squared_distance(c).alias("d"), F.lit(j).alias("c")) for j, c in enumerate(centers)]
    )
    return points.withColumn("_nearest", nearest).select(
        "*", F.col("_nearest.c").cast("int").alias("cluster"), F.sqrt(F.col("_nearest.d")).alias("distance")
    ).drop("_nearest")


def _means(assigned: DataFrame, k: int) -> tuple[list[list[float] | None], list[int]]:
    rows = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in FEATURES]).collect()
    means: list[list[float] | None] = [None] * k
    sizes = [0] * k
    for r in rows:
        means[r["cluster"]] = [r[f] for f in FEATURES]
        sizes[r["cluster"]] = r["n"]
    return means, sizes


def customer_kmeans_segments(
    rfm: DataFrame, k: int = 5, seed: int = 7, max_steps: int = 1000, tolerance: float = 1e-12
) -> DataFrame:
    """``customer_id, cluster, distance`` for every RFM row, with ``k`` (or fewer) clusters.

    ``k`` drops to the number of distinct points when there are fewer. Labels
    are ``0..k-1``; ``distance`` is the Euclidean distance to the row's centroid.
    Raises RuntimeError if the centroids still move after ``max_steps`` steps.
    """
    points = cut_lineage(rfm_points(rfm))
    distinct = points.select(*FEATURES).distinct().count()
    k = min(k, distinct)
    if k == 0:
        return points.select("customer_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=50, tol=1e-9).fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(max_steps):
        means, sizes = _means(assign(points, centers), k)
        if any(s == 0 for s in sizes):
            # Re-seed emptied clusters with the points farthest from their centroids, a different one each.
            empty = [j for j, s in enumerate(sizes) if s == 0]
            spots = assign(points, centers).groupBy(*FEATURES).agg(F.max("distance").alias("distance"))
            for j, far in zip(empty, spots.orderBy(F.desc("distance"), *FEATURES).limit(len(empty)).collect()):
                means[j] = [float(far[f]) for f in FEATURES]
        shift = max(abs(a - b) for old, new in zip(centers, means) for a, b in zip(old, new))
        centers = [list(m) for m in means]
        if shift <= tolerance:
            break
    else:
        raise RuntimeError(f"the clusters have not settled after {max_steps} steps")
    return assign(points, centers).select("customer_id", "cluster", "distance")
