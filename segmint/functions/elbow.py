"""Elbow of a decreasing cost curve (the Kneedle rule of Satopaa et al., 2011).

Over the m points of a curve in k order: scale k to x and cost to y by
min-max (0 where the range is empty) and take d = (1 - y) - x.  Every
interior point whose d is above its left neighbour's and at least its right
neighbour's is a candidate with threshold d - 1/(m - 1).  Walking the curve, a point whose d falls below the
threshold of the latest candidate before it makes that candidate the elbow;
the first such fall wins.  Without one, the elbow falls back to the largest d
(smallest k on ties) and is flagged.  Curves of fewer than three points take
their smallest k, flagged.

Written with window functions partitioned by curve, so any number of curves
is handled in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def clean_curves(curves: DataFrame, curve: str = "curve_id", k: str = "k",
                 cost: str = "cost") -> DataFrame:
    """Drop rows with a null k or cost; a repeated k keeps its lowest cost."""
    return (curves.filter(F.col(k).isNotNull() & F.col(cost).isNotNull()
                          & ~F.isnan(F.col(cost).cast("double")))
            .groupBy(curve, k).agg(F.min(F.col(cost).cast("double")).alias(cost)))


def find_elbows(curves: DataFrame, curve: str = "curve_id", k: str = "k",
                cost: str = "cost") -> DataFrame:
    """One row per curve: ``elbow_k``, ``fallback`` and ``points`` (m).

    Expects at most one row per (curve, k) with non-null cost; see
    :func:`clean_curves`.
    """
    whole = Window.partitionBy(curve)
    ordered = Window.partitionBy(curve).orderBy(k)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    kk = F.col(k).cast("double")
    cc = F.col(cost).cast("double")
    kmin, kmax = F.min(kk).over(whole), F.max(kk).over(whole)
    cmin, cmax = F.min(cc).over(whole), F.max(cc).over(whole)
    scaled = (curves
              .withColumn("_m", F.count(F.lit(1)).over(whole))
              .withColumn("_x", F.when(kmax > kmin, (kk - kmin) / (kmax - kmin)).otherwise(0.0))
              .withColumn("_y", F.when(cmax > cmin, (cc - cmin) / (cmax - cmin)).otherwise(0.0))
              .withColumn("_d", (F.lit(1.0) - F.col("_y")) - F.col("_x")))
    prev_d, next_d = F.lag("_d").over(ordered), F.lead("_d").over(ordered)
    marked = (scaled
              .withColumn("_cand", prev_d.isNotNull() & next_d.isNotNull()
                          & (F.col("_d") > prev_d) & (F.col("_d") >= next_d))
              .withColumn("_thr", F.col("_d") - F.lit(1.0) / (F.col("_m") - 1)))
    latest = F.last(F.when(F.col("_cand"), F.struct(F.col(k).alias("ck"),
                                                    F.col("_thr").alias("thr"))),
                    ignorenulls=True).over(before)
    walked = marked.withColumn("_active", latest)
    falls = walked.withColumn(
        "_fall", F.when(F.col("_active").isNotNull() & (F.col("_d") < F.col("_active.thr")),
                        F.col(k)))
    per_curve = falls.groupBy(curve).agg(
        F.first("_m").alias("points"),
        F.min(F.col(k)).alias("_kmin"),
        F.min_by(F.col("_active.ck"), F.col("_fall")).alias("_knee"),
        F.min(F.struct(-F.col("_d"), F.col(k))).alias("_best"))
    knee_ok = F.col("_knee").isNotNull() & (F.col("points") >= 3)
    return per_curve.select(
        curve,
        F.when(F.col("points") < 3, F.col("_kmin"))
        .when(knee_ok, F.col("_knee"))
        .otherwise(F.col(f"_best.{k}")).cast("int").alias("elbow_k"),
        (~knee_ok).alias("fallback"),
        F.col("points").cast("int").alias("points"))


def elbow_point(points: list[tuple[int, float]]) -> tuple[int, bool]:
    """The same rule for one small curve already on the driver (the cost curve
    of a sweep): ``(elbow_k, fallback)`` from ``[(k, cost), ...]``.

    The arithmetic follows :func:`find_elbows` operation for operation.
    """
    pts = sorted(points)
    m = len(pts)
    if m == 0:
        raise ValueError("empty curve")
    if m < 3:
        return pts[0][0], True
    ks = [float(k) for k, _c in pts]
    cs = [float(c) for _k, c in pts]
    kmin, kmax, cmin, cmax = min(ks), max(ks), min(cs), max(cs)
    d = []
    for k, c in zip(ks, cs):
        x = (k - kmin) / (kmax - kmin) if kmax > kmin else 0.0
        y = (c - cmin) / (cmax - cmin) if cmax > cmin else 0.0
        d.append((1.0 - y) - x)
    active = None
    for i in range(m):
        if active is not None and d[i] < active[1]:
            return pts[active[0]][0], False
        if 0 < i < m - 1 and d[i] > d[i - 1] and d[i] >= d[i + 1]:
            active = (i, d[i] - 1.0 / (m - 1))
    best = min(range(m), key=lambda i: (-d[i], pts[i][0]))
    return pts[best][0], True
