"""Areas of the positions that devices report."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _areas(spots: DataFrame, centres: list[tuple[float, float]]) -> list:
    """Per centre that is nearest to any position: lines, their mean, and the farthest position."""
    away = lambda c: F.pow(F.col("latitude") - c[0], 2) + F.pow(F.col("longitude") - c[1], 2)
    nearest = F.array_min(F.array(*[F.struct(away(c).alias("d"), F.lit(i).alias("area")) for i, c in enumerate(centres)]))
    mean = lambda c: (F.sum(F.col(c) * F.col("lines")) / F.sum("lines")).alias(c)
    return (spots.withColumn("near", nearest).groupBy("near.area")
            .agg(F.sum("lines").alias("lines"), mean("latitude"), mean("longitude"),
                 F.max(F.struct("near.d", "latitude", "longitude")).alias("far")).collect())


def location_clusters(positions: DataFrame, k: int = 5, within: float = 0.005, seed: int = 7) -> DataFrame:
    """Centre and size of ``k`` areas of the ``latitude`` and ``longitude`` rows of ``positions``.

    Equal positions are counted first. k-means gives the centres, and further
    rounds move each to the mean of its positions until none moves by more than
    ``within`` degrees. A centre that lost all positions restarts at the
    position farthest from its own centre, so there are ``k`` areas unless
    there are fewer distinct positions. Only the centres reach the driver.
    """
    spark = positions.sparkSession
    spots = positions.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("lines")).persist()
    try:
        if spots.isEmpty():
            return spark.createDataFrame([], "latitude double, longitude double, lines bigint")
        vectors = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(spots)
        model = KMeans(k=max(2, k), seed=seed, weightCol="lines", maxIter=50, tol=within / 10).fit(vectors)
        centres = [(float(a), float(b)) for a, b in model.clusterCenters()][:k]
        while True:
            areas = _areas(spots, centres)
            far = max(a["far"] for a in areas)
            moved = max(max(abs(a[c] - centres[a["area"]][i]) for i, c in enumerate(("latitude", "longitude"))) for a in areas)
            grow = len(areas) < k and far["d"] > 0
            if not grow and moved <= within:
                return spark.createDataFrame([(*centres[a["area"]], a["lines"]) for a in areas],
                                             "latitude double, longitude double, lines bigint")
            centres = [(a["latitude"], a["longitude"]) for a in areas]
            if grow:
                centres.append((far["latitude"], far["longitude"]))
    finally:
        spots.unpersist()
