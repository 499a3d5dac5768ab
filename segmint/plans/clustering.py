"""Clustering of the scaled RFM values: cost curves, elbow and final labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.config import AUTO_K_RANGE, KMEANS_MAX_ITER, KMEANS_RESTARTS
from segmint.functions.elbow import elbow_point
from segmint.operators.features import SCALED, minmax_scale, range_values
from segmint.operators.kmeans import KMeansEngine, KMeansFit, Sweep, assign_clusters
from segmint.plans.rfm import KeptCustomers


def parse_k(value, high: int | None = None, text: bool = False) -> int:
    """A cluster count: an integer from 1 to ``high`` (no limit by default).

    With ``text`` a string of digits as typed by a user is read too.  Anything
    else (fractions, words, blanks, out-of-range values) raises ``ValueError``.
    """
    if text and isinstance(value, str) and value.strip().isdigit() and value.strip().isascii():
        value = int(value.strip())
    if (isinstance(value, bool) or not isinstance(value, (int, np.integer)) or value < 1
            or (high is not None and value > high)):
        raise ValueError(f"k must be an integer from 1{f' to {high}' if high else ''}, got {value!r}")
    return int(value)


@dataclass
class Clustering:
    """Scaled features with labels, plus what chose them."""

    points: DataFrame          # customer_id, recency_n, frequency_n, monetary_n, cluster
    k: int
    fallback: bool
    curve: list[tuple[int, float]]   # (k, inertia) of the sweep that chose k
    fit: KMeansFit
    ranges: dict


# Points per partition of the clustering input.
POINTS_PER_TASK = 100_000


def scaled_points(kept: KeptCustomers) -> tuple[DataFrame, dict]:
    """Kept customers' raw recency, frequency and monetary min-max scaled.

    A narrow projection of the durable customer table (the ranges enter as
    literals), so every clustering pass reads that table directly.  When the
    table has far more partitions than its size needs (many small shuffle
    partitions), it is coalesced, without a shuffle, to about
    ``POINTS_PER_TASK`` points per task, but never below one task per core.
    """
    ranges = range_values(kept.table)
    pts = minmax_scale(kept.table, ranges).select("customer_id", *SCALED)
    cores = kept.table.sparkSession.sparkContext.defaultParallelism
    parts = max(cores, -(-kept.n // POINTS_PER_TASK))
    if pts.rdd.getNumPartitions() > parts:
        pts = pts.coalesce(parts)
    # Every pass reads the points: keep the four columns in memory (a lost
    # block is rebuilt from the durable customer table).
    return pts.persist(StorageLevel.MEMORY_AND_DISK), ranges


def _engine(points: DataFrame) -> KMeansEngine:
    return KMeansEngine(points, features=SCALED, id_col="customer_id")


def curve_frame(spark: SparkSession, curve: list[tuple[int, float]]) -> DataFrame:
    return spark.createDataFrame([(int(k), float(c)) for k, c in curve], "k int, inertia double")


def elbow_of(spark: SparkSession, curve: list[tuple[int, float]]) -> tuple[int, bool]:
    """Elbow k of one sweep's cost curve and whether the fallback was used.

    The curve is a bounded summary already on the driver (at most 29
    points), so the rule is applied there rather than by a Spark job.
    """
    return elbow_point(curve)


def sweep_curve(points: DataFrame, ks, restarts: int = KMEANS_RESTARTS,
                max_iter: int = KMEANS_MAX_ITER, seed: int = 0,
                exact: bool = False) -> tuple[list, dict]:
    """Best-of-``restarts`` inertia for each k (k above the number of distinct
    points is left out) and the best fits, each run to an exact fixed point
    (``exact``) or to the usual tolerance."""
    engine = _engine(points)
    sweep: Sweep = engine.sweep([None], ks, range(seed, seed + restarts), max_iter, exact)
    best = {k: fit for (_g, k), fit in sweep.best().items()}
    curve = [(k, best[k].inertia) for k in sorted(best)]
    if 1 in best:
        # k = 1 is exactly n times the summed population variances.
        row = points.agg(*[F.var_pop(c).alias(c) for c in SCALED],
                         F.count(F.lit(1)).alias("n")).first()
        exact = row["n"] * sum(row[c] for c in SCALED)
        curve = [(k, exact if k == 1 else c) for k, c in curve]
    return curve, best


def cluster_kept(spark: SparkSession, kept: KeptCustomers, mode="auto",
                 restarts: int = KMEANS_RESTARTS, max_iter: int = KMEANS_MAX_ITER,
                 seed: int = 0, backend: str = "exact") -> Clustering:
    """Cluster kept customers with k given (``mode`` a positive int, capped at the
    number of distinct points) or found at the elbow of the k = 2..19 cost curve (``mode="auto"``).

    ``backend="mllib"`` fits with Spark MLlib's ``KMeans`` instead (one fit
    per k, k-means|| seeding); its labels may change with the partitioning of
    the input, which the default engine's do not.
    """
    auto = isinstance(mode, str) and mode.strip().lower() == "auto"
    k_wanted = None if auto else parse_k(mode)
    if backend == "mllib":
        return _cluster_with_mllib(spark, kept, k_wanted, max_iter, seed)
    if backend != "exact":
        raise ValueError(f"unknown backend {backend!r}")
    points, ranges = scaled_points(kept)
    if kept.n == 0:
        empty = points.withColumn("cluster", F.lit(None).cast("int"))
        return Clustering(empty, 0, auto, [], None, ranges)
    if auto:
        curve, best = sweep_curve(points, AUTO_K_RANGE, restarts, max_iter, seed)
        if len(curve) == 0:
            # fewer than two distinct points: everyone in one cluster
            curve1, best = sweep_curve(points, [1], restarts, max_iter, seed)
            k, fallback = 1, True
        else:
            k, fallback = elbow_of(spark, curve)
        fit = _engine(points).refine(best[k], max_iter)
    else:
        k = min(k_wanted, distinct_points(points))
        curve, best = sweep_curve(points, [k], restarts, max_iter, seed)
        k = max(best)
        # restarts stop at the usual tolerance; the best one runs on to a fixed point
        fit = _engine(points).refine(best[k], max_iter)
        fallback = False
    labelled = assign_clusters(points, fit.centers, SCALED)
    return Clustering(labelled, fit.k, fallback, curve, fit, ranges)


def distinct_points(points: DataFrame) -> int:
    """Number of distinct scaled points, the most clusters there can be."""
    return points.select(*SCALED).distinct().count()


def cluster_modes(spark: SparkSession, kept: KeptCustomers, modes,
                  restarts: int = KMEANS_RESTARTS, max_iter: int = KMEANS_MAX_ITER,
                  seed: int = 0) -> dict:
    """Cluster kept customers for several modes at once: ``{mode: Clustering}``.

    One seeding and one sweep serve every mode: the k = 2..19 curve of the
    automatic mode and each manual k share the passes, then the fits whose
    labels are used are run together to their exact fixed points.
    """
    modes = list(dict.fromkeys(modes))
    points, ranges = scaled_points(kept)
    if kept.n == 0:
        empty = points.withColumn("cluster", F.lit(None).cast("int"))
        return {m: Clustering(empty, 0, m == "auto", [], None, ranges) for m in modes}
    most = distinct_points(points)
    capped = {m: min(parse_k(m), most) for m in modes if m != "auto"}
    manual = sorted(set(capped.values()))
    ks = sorted(set(manual) | (set(AUTO_K_RANGE) if "auto" in modes else set()))
    engine = _engine(points)
    sweep = engine.sweep([None], ks, range(seed, seed + restarts), max_iter, exact=False)
    best = {k: fit for (_g, k), fit in sweep.best().items()}
    chosen: dict = {}
    auto_curve: list = []
    fallback = False
    if "auto" in modes:
        auto_curve = [(k, best[k].inertia) for k in sorted(best) if k in AUTO_K_RANGE]
        k_auto, fallback = elbow_of(spark, auto_curve) if auto_curve else (1, True)
        chosen["auto"] = k_auto
    for k in manual:
        chosen[k] = k
    need = sorted(set(chosen.values()))
    missing = [k for k in need if k not in best]
    if missing:
        more = engine.sweep([None], missing, range(seed, seed + restarts), max_iter)
        best.update({k: f for (_g, k), f in more.best().items()})
    unfinished = {(None, k, best[k].seed): best[k].centers for k in need
                  if not best[k].converged}
    if unfinished:
        for fit in engine.lloyd(unfinished, max_iter):
            best[fit.k] = fit
    out = {}
    for m in modes:
        k = chosen["auto" if m == "auto" else capped[m]]
        fit = best[k]
        curve = auto_curve if m == "auto" else [(kk, best[kk].inertia) for kk in sorted(best)]
        out[m] = Clustering(assign_clusters(points, fit.centers, SCALED), fit.k,
                            fallback if m == "auto" else False, curve, fit, ranges)
    return out


def cluster_with_curve(spark: SparkSession, kept: KeptCustomers, k, curve_ks,
                       restarts: int = KMEANS_RESTARTS, max_iter: int = KMEANS_MAX_ITER,
                       seed: int = 0) -> Clustering:
    """Cluster with a given k and report the cost curve over ``curve_ks`` from
    the same sweep; the chosen fit is then run to its exact fixed point."""
    k = parse_k(k)
    points, ranges = scaled_points(kept)
    if kept.n == 0:
        empty = points.withColumn("cluster", F.lit(None).cast("int"))
        return Clustering(empty, 0, False, [], None, ranges)
    k = min(k, distinct_points(points))
    ks = sorted(set(curve_ks) | {k})
    curve, best = sweep_curve(points, ks, restarts, max_iter, seed)
    chosen = k if k in best else max(best)
    fit = _engine(points).refine(best[chosen], max_iter)
    curve = [(kk, c) for kk, c in curve if kk in set(curve_ks)]
    return Clustering(assign_clusters(points, fit.centers, SCALED), fit.k, False, curve,
                      fit, ranges)


def _cluster_with_mllib(spark: SparkSession, kept: KeptCustomers, k: int | None,
                        max_iter: int, seed: int) -> Clustering:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from segmint.operators.kmeans import COST_SCALE, KMeansFit

    points, ranges = scaled_points(kept)
    if kept.n == 0:
        empty = points.withColumn("cluster", F.lit(None).cast("int"))
        return Clustering(empty, 0, k is None, [], None, ranges)
    vectors = VectorAssembler(inputCols=list(SCALED), outputCol="_features").transform(points)
    distinct = points.select(*SCALED).distinct().count()

    def fit(kk):
        return KMeans(k=kk, seed=seed, maxIter=max_iter, featuresCol="_features",
                      predictionCol="cluster").fit(vectors)

    fallback = False
    curve: list = []
    if k is None:
        models = {kk: fit(kk) for kk in AUTO_K_RANGE if kk <= distinct}
        curve = [(kk, m.summary.trainingCost) for kk, m in models.items()]
        k, fallback = elbow_point(curve) if curve else (1, True)
        model = models.get(k) or fit(k)
    else:
        k = min(k, distinct)
        model = fit(k)
    centers = np.array(model.clusterCenters())
    sizes = list(model.summary.clusterSizes)
    labelled = model.transform(vectors).select(
        "customer_id", *SCALED, F.col("cluster").cast("int").alias("cluster"))
    result = KMeansFit(None, len(centers), seed, centers, sizes,
                       int(round(model.summary.trainingCost * COST_SCALE)),
                       model.summary.numIter, True)
    return Clustering(labelled, result.k, fallback, curve, result, ranges)
