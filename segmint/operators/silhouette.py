"""Silhouettes from each cluster's centre and spread, without comparing customers in pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.operators.features import SCALED


def cluster_silhouette(points: DataFrame, features: Sequence[str] = SCALED) -> DataFrame:
    """``points`` with ``neighbour``, the nearest other cluster, and ``silhouette``.

    Distance is squared Euclidean.  The mean distance from a point to all points of a
    cluster is its distance to their mean plus their summed variances, which loses no
    digits where clusters are tight.  One row for each cluster comes to the driver.

    A point alone in its cluster has silhouette 0, as have all points where there is one
    cluster; ``neighbour`` is null there.
    """
    stats = points.filter("cluster IS NOT NULL").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in features],
        sum(F.var_pop(c) for c in features).alias("spread")).orderBy("cluster").collect()
    if not stats:
        return points.select("*", F.lit(None).cast("int").alias("neighbour"), F.lit(None).cast("double").alias("silhouette"))

    def from_centre(row):
        return sum((F.col(c) - F.lit(row[f"mean_{c}"])) ** 2 for c in features)

    own, others = F.lit(None).cast("double"), []
    for row in stats:
        mine, distance = F.col("cluster") == row["cluster"], from_centre(row) + F.lit(row["spread"])
        # The point itself, at distance 0, is left out of its own cluster's mean.
        if row["n"] > 1:
            own = F.when(mine, distance * F.lit(row["n"] / (row["n"] - 1))).otherwise(own)
        others.append(F.when(~mine, F.struct(distance.alias("mean"), F.lit(row["cluster"]).cast("int").alias("cluster"))))
    # array_min passes over the null of the own cluster.
    measured = points.withColumns({"_own": own, "_next": F.array_min(F.array(*others))})
    other, widest = F.col("_next.mean"), F.greatest("_own", "_next.mean")
    silhouette = F.when(F.col("_own").isNotNull() & (widest > 0), (other - F.col("_own")) / widest).otherwise(0.0)
    return measured.withColumns({"neighbour": F.col("_next.cluster"),
                                 "silhouette": F.when(other.isNull(), 0.0).otherwise(silhouette)}).drop("_own", "_next")
